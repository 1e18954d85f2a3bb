from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from tests.llm.support import make_documents_df, assert_intact_and_get_ids
from tests.support import collect_sorted_tuples
from yardstar.llm.sharding import fisher_yates, shuffle_into_shards, write_shards


def reference_fisher_yates(draws: list[int]) -> list[int]:
    items = list(range(len(draws)))
    for i, j in enumerate(draws):
        items[i], items[j] = items[j], items[i]
    return np.argsort(items).tolist()


def test_fisher_yates_matches_reference_implementation(spark):
    rng = random.Random(0)
    cases = [
        list(draws)
        for size in (1, 2, 5)
        for draws in product(*map(range, range(1, size + 1)))
    ]
    cases += [
        [rng.randint(0, step) for step in range(size)] for size in (63, 64, 5_000)
    ]
    cases += [[max(0, step - 1) for step in range(257)], [0] * 100]
    df = spark.createDataFrame([(draws,) for draws in cases], "draws array<int>")
    assert all(
        positions == reference_fisher_yates(draws)
        for draws, positions in df.select("*", fisher_yates(col("draws"))).collect()
    )


def test_writes_each_row_once_to_balanced_shards_with_contiguous_slots(spark, tmp_path):
    rows = [(n, "copy", None, None) for n in range(200)] + [
        (-1, None),
        (-2, ""),
        (-3, "é" * 10**6),
        (7, "copy"),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, "no id")]).withColumns(
        {"slot": lit("old"), "shard": lit("old")}
    )
    stored_df = write_shards(docs_df, str(tmp_path / "shards"))
    assert assert_intact_and_get_ids(stored_df) == sorted(row[0] for row in rows)
    assignments = collect_sorted_tuples(stored_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert set(shard_sizes.values()) == {25, 26}
    assert assignments == [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]
    for file in tmp_path.glob("shards/*/*.parquet"):
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "'x' AS text")

    def get_shuffled_ids(df, seed):
        return np.array(
            [
                doc_id
                for _, doc_id in collect_sorted_tuples(
                    shuffle_into_shards(df, 1, seed), "slot", "doc_id"
                )
            ]
        )

    baseline = get_shuffled_ids(docs_df, 1)
    assert (baseline == get_shuffled_ids(docs_df.repartition(5), 1)).all() and (
        baseline == get_shuffled_ids(docs_df, 2)
    ).mean() < 0.01
    assert abs(np.corrcoef(baseline, np.arange(len(baseline)))[0, 1]) < 0.03
    assert abs((np.diff(baseline) > 0).mean() - 0.5) < 0.01


def test_fewer_rows_than_shards(spark):
    assignments = collect_sorted_tuples(
        shuffle_into_shards(make_documents_df(spark, [(1, "a"), (2, "b"), (3, "c")])),
        "shard",
        "slot",
    )
    assert len({shard for shard, _ in assignments}) == 3 and {
        slot for _, slot in assignments
    } == {0}
