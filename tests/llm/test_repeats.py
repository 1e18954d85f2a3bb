from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_documents_df, generate_text
from yardstar.llm.corpus import read_table
from yardstar.llm.packets import pack, unpack
from yardstar.llm.repeats import remove_repeats
from yardstar.llm.suffixes import (
    build_uint64_windows,
    longest_previous_factors,
    build_suffix_array,
)


def remove_repeats_brute_force(rows, length: int) -> list[tuple]:
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ):
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if (
                first_doc_by_window.setdefault(text[start : start + length], doc_id)
                < doc_id
            ):
                removed[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~removed].tobytes(),
            )
        )
    return sorted(results)


def collect_dedup_results(docs_df, **options) -> list[tuple]:
    rows = remove_repeats(docs_df, **options).collect()
    return sorted(
        (row.doc_id, row.n_bytes, list(map(list, row.removed)), bytes(row.kept))
        for row in rows
    )


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.sampled_from([b"a", b"\x00", b"\xff", b"abababab"]), max_size=25).map(
        b"".join
    ),
    st.integers(1, 20),
)
def test_longest_previous_factors_match_brute_force(text, depth):
    starts = np.arange(max(0, len(text) - depth + 1))
    suffix_array, lcp = build_suffix_array(
        build_uint64_windows(np.frombuffer(text, np.uint8)), starts, depth
    )
    suffixes = [text[start : start + depth] for start in starts]
    assert [suffixes[start] for start in suffix_array] == sorted(suffixes)
    prefix_lengths = [
        [
            len(os.path.commonprefix([suffixes[start], other]))
            for other in suffixes[:start]
        ]
        for start in suffix_array
    ]
    assert longest_previous_factors(suffix_array, lcp).tolist() == [
        max(lengths, default=0) for lengths in prefix_lengths
    ]


@pytest.mark.parametrize(
    "records, receivers", [(0, 1), (300, 1), (300, 20), (300, 10**9)]
)
def test_dense_and_sparse_packets_round_trip_all_records(records, receivers):
    rng = np.random.default_rng(0)
    layout = ("i8", "?", ("u1", 3))
    receiver_ids = rng.integers(receivers, size=records)
    excerpts = rng.integers(256, size=(records, 3))
    fields = (receiver_ids, receiver_ids % 2 == 0, excerpts)
    packets = pa.concat_tables(
        pack(sender, receiver_ids, layout, *fields) for sender in (4, 5)
    )
    expected = [
        (sender, *record)
        for sender in (4, 5)
        for record in zip(*(field.tolist() for field in fields))
    ]
    assert sorted(
        zip(*(column.tolist() for column in unpack(packets, layout)))
    ) == sorted(expected)
    for row_index, receiver in enumerate(packets["receiver"].to_pylist()):
        assert set(unpack(packets.slice(row_index, 1), layout)[1]) == {receiver}


@pytest.mark.parametrize("hot_runs", [0, 5, 2_000])
def test_edge_case_documents_match_brute_force_for_any_hot_anchor_threshold(
    spark, hot_runs
):
    passage = generate_text("passage", 30)
    base_text = "".join(random.Random(0).choices("abcdefgh", k=300))
    rows = [
        (-5, base_text),
        (1, None),
        (2, ""),
        (3, base_text[:49]),
        (4, base_text[:50]),
        (None, "z" * 99),
        (2**62, "z" * 99),
    ]
    rows += [
        (5, base_text[:50] + base_text[100:150]),
        *[(6, f"{base_text[:50]}!{base_text[100:150]}")] * 2,
    ]
    rows += [
        (7, "a" * 200_000),
        (8, "a" * 70),
        (9, generate_text("twice", 20) * 2),
        (10, "é" * 40),
        (11, "è" + "é" * 40),
    ]
    rows += [
        (
            100 + n,
            f"{generate_text(n, n % 9)} {passage} {passage * (n % 2)}{generate_text(-n, n % 7)}",
        )
        for n in range(60)
    ]
    assert collect_dedup_results(
        make_documents_df(spark, rows), hot_runs=hot_runs
    ) == remove_repeats_brute_force(rows, 50)


@pytest.mark.parametrize("length", [2, 9, 16])
def test_random_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randint(0, 8 * length))))
        for n in range(150)
    ]
    assert collect_dedup_results(
        make_documents_df(spark, rows), min_length=length, hot_runs=30
    ) == remove_repeats_brute_force(rows, length)


def test_sample_corpus_matches_brute_force(spark, sample):
    docs_df = read_table(spark, sample, "documents")
    assert collect_dedup_results(docs_df) == remove_repeats_brute_force(
        docs_df.select("doc_id", "text").collect(), 50
    )


def test_handles_corpus_with_all_documents_below_min_length(spark):
    assert collect_dedup_results(
        make_documents_df(spark, [(1, None), (2, "short")])
    ) == [(1, 0, [], b""), (2, 5, [], b"short")]
