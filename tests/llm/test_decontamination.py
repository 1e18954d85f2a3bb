from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import (
    make_documents_df,
    assert_intact_and_get_ids,
    generate_text,
    replace_words,
)
from tests.support import collect_sorted_tuples
from yardstar.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    contamination_report,
    drop_contaminated,
    find_verified_hits,
)
from yardstar.session import session_options

BENCHMARK_ITEMS = {
    length: generate_text(("item", length), length)
    for length in (7, 8, 11, 15, 16, 17, 40)
}
SEEDS = SpacedSeeds()
TOLERANCES = [SEEDS.tolerance(num_words) for num_words in range(SEEDS.window + 1)]


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def has_overlap(text: str, item: str) -> bool:
    item_words = item.split()
    window_size = min(len(item_words), SEEDS.window)
    padded_doc_words = [None] * window_size + text.split() + [None] * window_size
    return len(item_words) >= SEEDS.shortest_item and any(
        sum(
            a != b
            for a, b in zip(
                padded_doc_words[doc_start:],
                item_words[item_start : item_start + window_size],
            )
        )
        <= TOLERANCES[window_size]
        for item_start in range(len(item_words) - window_size + 1)
        for doc_start in range(len(padded_doc_words) - window_size + 1)
    )


def test_overlaps_match_brute_force_sliding_window(any_size):
    rng, rows = random.Random(0), []
    for doc_id in range(200):
        length, item = rng.choice(list(BENCHMARK_ITEMS.items()))
        perturbed_words = replace_words(
            item, rng.sample(range(length), rng.randint(0, length * 2 // 5))
        ).split()
        passage = " ".join(perturbed_words[rng.choice([0, 0, 2]) :])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.choice([0, 9]))} {passage} {generate_text(-doc_id, rng.choice([0, 9]))}",
            )
        )
    expected = [
        (doc_id, length)
        for doc_id, text in rows
        for length, item in BENCHMARK_ITEMS.items()
        if has_overlap(text, item)
    ]
    overlaps_df = find_benchmark_overlaps(
        make_documents_df(any_size, rows),
        make_benchmark_df(any_size, BENCHMARK_ITEMS.items()),
    )
    assert (
        40 < len(expected) < 160
        and collect_sorted_tuples(overlaps_df, "doc_id", "item_id") == expected
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = BENCHMARK_ITEMS[40]
    every_fourth_changed = replace_words(item, range(0, 40, 4))
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text('long', 400_000)} {item}"),
        (4, every_fourth_changed),
        (None, item),
    ]
    rows += [
        (5, item.upper().replace(" ", ",\n — ")),
        (6, generate_text("clean", 80)),
        (6, generate_text("clean", 80)),
    ]
    rows += [(7, " ".join(item.split()[:9])), (8, " ".join(item.split()[9:18]))]
    docs = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (2, item),
            (3, None),
            (4, ""),
            (None, generate_text("clean", 80)),
        ],
    )
    expected_contaminated = [(doc_id, True, 2, 1) for doc_id in (3, 4, 5)]
    expected_clean = [(doc_id, False, 0, None) for doc_id in (1, 2, 6, 6, 7, 8)]
    assert collect_sorted_tuples(contamination_report(docs, benchmark_df)) == sorted(
        expected_contaminated + expected_clean
    )
    assert assert_intact_and_get_ids(drop_contaminated(docs, benchmark_df)) == [
        1,
        2,
        6,
        6,
        7,
        8,
    ]


def test_skewed_seed_is_distributed_across_partitions(at_scale):
    repeated_text = "ha " * 8
    seeds = SpacedSeeds(masks=("11011",), substitutions=1)
    docs = make_documents_df(
        at_scale, ((doc_id, repeated_text) for doc_id in range(500))
    )
    with session_options(
        at_scale,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        hits_df = find_verified_hits(
            docs, make_benchmark_df(at_scale, [(1, repeated_text)]), seeds
        )
        hit_partitions = collect_sorted_tuples(
            hits_df.select("doc_id", spark_partition_id())
        )
    assert {doc_id for doc_id, _ in hit_partitions} == set(range(500))
    assert (
        max(Counter(partition_id for _, partition_id in hit_partitions).values())
        < len(hit_partitions) / 5
    )


def test_empty_benchmark_drops_no_documents(spark):
    assert assert_intact_and_get_ids(
        drop_contaminated(
            make_documents_df(spark, [(1, BENCHMARK_ITEMS[40])]),
            make_benchmark_df(spark, []),
        )
    ) == [1]


def test_rejects_masks_that_would_miss_overlaps():
    with pytest.raises(ValueError):
        SpacedSeeds(masks=("11111",))
