from __future__ import annotations

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    get_tokenizer_path,
)
from yardstar.llm.token_counts import SegmentTree, apply_edits, edit_text, index_tokens
from yardstar.llm.tokenizer import PieceEncoder

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [*" \n\t\r.,'s!1Σİ東😀́\xa0\x85 \x1c\x00"]
FRAGMENTS += [
    "  ",
    "the",
    " word",
    " Été",
    "ß",
    "ÿÐ",
    "'ll",
    "<|endoftext|>",
    " a b c" * 9,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=40).map(
    "".join
)
EDITS_SCHEMA = "array<struct<start: int, end: int, replacement: string>>"


@cache
def encoder(name: str) -> PieceEncoder:
    return PieceEncoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))


def encode_full_text(text: str, name: str = TOKENIZERS[0]) -> list[int]:
    return encoder(name).tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=300, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    encoded = encoder(name).encode(pa.array(texts))
    ids_per_text = np.split(encoded.ids, encoded.id_bounds[encoded.first_pieces][1:-1])
    assert [ids.tolist() for ids in ids_per_text] == [
        encode_full_text(text, name) for text in texts
    ]


def test_rejects_tokenizer_incompatible_with_piecewise_encoding():
    tokenizer_config = json.loads(
        Path(get_tokenizer_path(TOKENIZERS[0])).read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="pre-tokens"):
        PieceEncoder(json.dumps(tokenizer_config))


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=100, database=None)
@given(
    edits=st.lists(st.tuples(st.floats(0, 1), st.integers(0, 60), TEXTS), max_size=10)
)
def test_segment_tree_tracks_token_count_across_sequential_edits(name, edits):
    text = ""
    tree = SegmentTree.over(np.zeros((1, 2)))
    for relative_position, length, replacement in edits:
        start = int(relative_position * len(text))
        expected = text[:start] + replacement + text[start + length :]
        text, tree, _ = edit_text(
            text, tree, [(start, start + length, replacement)], encoder(name)
        )
        assert (text, tree.tokens) == (expected, len(encode_full_text(expected, name)))


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=100, database=None)
@given(
    first=TEXTS,
    batches=st.lists(
        st.lists(st.tuples(st.integers(1, 90), st.integers(0, 9), TEXTS), max_size=5)
    ),
)
def test_segment_tree_tracks_token_count_across_batched_edits(name, first, batches):
    text, tree, _ = edit_text(
        "",
        SegmentTree.over(np.zeros((1, 2))),
        [(0, 0, first + generate_text(1, 60))],
        encoder(name),
    )
    for batch in batches:
        edits, expected, offset = [], "", 0
        for gap, length, replacement in batch:
            if offset + gap <= len(text):
                edits.append((offset + gap, offset + gap + length, replacement))
                expected = expected + text[offset : offset + gap] + replacement
                offset = offset + gap + length
        expected += text[offset:]
        text, tree, _ = edit_text(text, tree, edits[::-1], encoder(name))
        assert (text, tree.tokens) == (expected, len(encode_full_text(expected, name)))


@pytest.mark.parametrize("line", ["10.0.0.1,", "10.0.0.1 came by\n"])
def test_dense_edits_reencode_each_character_at_most_once(line):
    piece_encoder = encoder(TOKENIZERS[0])
    text, tree, _ = edit_text(
        "", SegmentTree.over(np.zeros((1, 2))), [(0, 0, line * 500)], piece_encoder
    )
    edits = [(start, start + 2, "192") for start in range(0, len(text), len(line))]
    edited_text, tree, reencoded_chars = edit_text(text, tree, edits, piece_encoder)
    assert edited_text == text.replace("10", "192") and tree.tokens == len(
        encode_full_text(edited_text)
    )
    assert reencoded_chars <= len(edited_text)


def test_apply_edits_reencodes_incrementally_and_can_be_chained(spark):
    long_text = generate_text("long", 100_000)
    tokenizer_path = get_tokenizer_path(TOKENIZERS[0])
    edited_long_text = (
        f"{long_text[:5]}{long_text[6:300_000]} new words {long_text[300_004:]}"
    )
    cases = {
        1: (
            long_text,
            [(300_000, 300_004, " new words "), (5, 6, None)],
            edited_long_text,
        ),
        2: (None, [(-4, 9, "from nothing")], "from nothing"),
        3: ("all of it goes", [(0, 99, "")], ""),
        4: (
            "overlapping edits",
            [(0, 8, "A"), (4, 11, "B"), (None, 3, "ignored")],
            "AB edits",
        ),
        5: ("ties", [(2, 2, "x"), (2, 2, "y")], "tixyes"),
        6: ("left alone", None, "left alone"),
        7: ("", [], ""),
    }
    docs_df = make_documents_df(
        spark,
        [
            *((doc_id, text) for doc_id, (text, _, _) in cases.items()),
            (None, "x"),
            (5, "ties"),
        ],
    )
    edits_df = spark.createDataFrame(
        [(doc_id, case[1]) for doc_id, case in cases.items()],
        f"doc_id long, edits {EDITS_SCHEMA}",
    )
    edited_df = apply_edits(
        index_tokens(docs_df, tokenizer_path).join(edits_df, "doc_id"),
        col("edits"),
        tokenizer_path,
    )
    rows = edited_df.collect()
    assert sorted(row.doc_id for row in rows) == [1, 2, 3, 4, 5, 5, 6, 7]
    for row in rows:
        before, _, after = cases[row.doc_id]
        assert row.text == after and row.reencoded_chars < 500
        assert (row.n_tokens_before, row.n_tokens) == (
            len(encode_full_text(before or "")),
            len(encode_full_text(after)),
        )

    reedited_by_id = collect_by_doc_id(
        apply_edits(
            edited_df,
            expr("array(named_struct('start', 0, 'end', 0, 'replacement', 'un'))"),
            tokenizer_path,
        )
    )
    assert all(
        reedited_by_id[doc_id].n_tokens == len(encode_full_text(f"un{after}"))
        for doc_id, (_, _, after) in cases.items()
    )
