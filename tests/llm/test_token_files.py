from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import make_documents_df, generate_text, get_tokenizer_path
from tests.support import collect_sorted_tuples
from yardstar.llm.huffman import CanonicalCode, compute_code_lengths
from yardstar.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_code_lengths_are_optimal(counts, max_length):
    candidates = product(range(1, max_length + 1), repeat=len(counts))
    valid_lengths = [
        lengths for lengths in candidates if sum(0.5**length for length in lengths) <= 1
    ]
    actual = tuple(compute_code_lengths(np.array(counts), max_length).tolist())
    assert (
        actual in valid_lengths
        and np.dot(actual, counts) == (np.array(valid_lengths) @ counts).min()
    )


def test_rejects_too_many_symbols_for_max_code_length():
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(9, int), 3)


def test_codes_are_canonical():
    # The codes are 10, 0, 110 and 111.
    bits, checkpoints = CanonicalCode(np.array([2, 1, 3, 3])).encode(
        np.array([0, 1, 2, 3]), block=2
    )
    assert (bits, checkpoints.tolist()) == (bytes([0b10011011, 0b10000000]), [0, 3])


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 29), min_size=1, max_size=200),
    st.integers(5, 20),
    st.integers(1, 16),
)
def test_blocks_decode_independently(symbols, max_length, block_size):
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(30), max_length))
    assert code.lengths.max() == max_length
    bits, checkpoints = code.encode(np.array(symbols), block_size)
    assert (
        code.decode(bits, checkpoints, block_size)[: len(symbols)].tolist() == symbols
    )
    last_block = symbols[(len(checkpoints) - 1) * block_size :]
    assert (
        code.decode(bits, checkpoints[-1:], block_size)[: len(last_block)].tolist()
        == last_block
    )


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    path = str(tmp_path / "tokens")
    rows = [(n * 7919 % 101, generate_text(n, n)) for n in range(101)]
    rows += [
        (-1, None),
        (2**40, "Ünï <|endoftext|> 東京"),
        *[(200, "again")] * 2,
        (300, generate_text("long", 350_000)),
    ]
    write_token_files(
        make_documents_df(spark, [*rows, (None, "no id")]),
        path,
        tokenizer_path,
        end_id=1,
        longest_code=12,
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    stream = []
    expected = []
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert collect_sorted_tuples(read_token_files(spark, path)) == expected
    assert (
        collect_sorted_tuples(read_token_range(spark, path, 777, 14_000))
        == list(enumerate(stream))[777:14_000]
    )
    assert dict(
        collect_sorted_tuples(spark.read.parquet(f"{path}/code"), "token", "count")
    ) == Counter(stream)
    assert sum(
        len(bits)
        for (bits,) in collect_sorted_tuples(
            spark.read.parquet(f"{path}/frames"), "bits"
        )
    ) < 1.25 * len(stream)


def test_single_symbol_stream_round_trips(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(
        make_documents_df(spark, [(1, ""), (2, None)]),
        path,
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    assert collect_sorted_tuples(read_token_files(spark, path)) == [
        (1, 0, 1, b"\1\0\0\0"),
        (2, 1, 1, b"\1\0\0\0"),
    ]
