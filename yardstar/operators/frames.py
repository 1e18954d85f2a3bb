"""Utilities for combining, sizing and materialising DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct
from pyspark.sql.types import StructType

from yardstar.session import (
    get_unset_defaults,
    session_options,
    get_shuffle_partitions,
    create_temp_folder,
)
from yardstar.sources.footers import SLOT_BYTES, estimate_decoded_bytes

SMALLEST_PARTITION_BYTES = 1 << 20
# Measured in input file bytes. The decoded rows take roughly ten times as much memory.
FULL_PARTITION_BYTES = 16 << 20
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MAX_EXPANSION_FACTOR = 8
# Reading more Parquet footers than this sequentially is slower than running a Spark job.
MAX_FOOTER_READS = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a typed DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_columns).limit(0)


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the files and generated ranges that `rows` reads, without running a job."""
    return sum(map(_stored_bytes, _get_leaf_relations(rows)))


def is_small(rows: DataFrame) -> bool:
    """Whether all that `rows` reads is within the session's `autoBroadcastJoinThreshold`, as stored.

    That bounds any frame which filters, aggregates or looks up its input. Spark's own estimate is
    of no use for such frames, because it multiplies the sizes of joined tables.
    """
    return input_bytes(rows) <= broadcast_threshold(rows.sparkSession)


def is_large(rows: DataFrame) -> bool:
    """Return whether the input of `rows` is large enough to justify extra jobs and tasks to avoid a shuffle."""
    return input_bytes(rows) > MAX_EXPANSION_FACTOR * broadcast_threshold(
        rows.sparkSession
    )


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is small and takes at most `MAX_EXPANSION_FACTOR` times the threshold in memory.

    Compressed size alone gives no bound: a kilobyte can encode a million copies of a long string. A few
    Parquet footers are usually enough to decide; otherwise a job measures the actual rows.
    """
    spark = rows.sparkSession
    leaves = _get_leaf_relations(rows)
    threshold = broadcast_threshold(spark)
    if sum(map(_stored_bytes, leaves)) > threshold:
        return False
    max_bytes = MAX_EXPANSION_FACTOR * threshold
    return (
        sum(_estimate_leaf_memory(spark, leaf) for leaf in leaves) <= max_bytes
        or _measure_bytes(rows) <= max_bytes
    )


def broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _get_leaf_relations(rows: DataFrame) -> list:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return list(
        {
            leaf.semanticHash(): leaf
            for leaf in map(leaves.apply, range(leaves.size()))
        }.values()
    )


def _stored_bytes(leaf) -> int:
    return int(str(leaf.stats().sizeInBytes()))


def _estimate_leaf_memory(spark: SparkSession, leaf) -> float:
    node_name = leaf.nodeName()
    if node_name in ("Range", "LocalRelation", "OneRowRelation"):
        return _stored_bytes(leaf)
    if node_name != "LogicalRelation" or leaf.relation().toString() != "parquet":
        return math.inf
    files = leaf.relation().inputFiles()
    return (
        _estimate_files_memory(spark, tuple(files), _stored_bytes(leaf))
        if len(files) <= MAX_FOOTER_READS
        else math.inf
    )


@lru_cache(maxsize=256)
def _estimate_files_memory(
    spark: SparkSession, files: tuple[str, ...], stored_bytes: int
) -> float:
    """Estimate the decoded size of `files`. `stored_bytes` only invalidates the cache when a file is overwritten."""
    return sum(estimate_decoded_bytes(spark, file) for file in files)


def _measure_bytes(rows: DataFrame) -> int:
    string_bytes = octet_length(struct("*").cast("string")).cast("long")
    return (
        rows.agg(F.sum(string_bytes + SLOT_BYTES * len(rows.columns))).first()[0] or 0
    )


def choose_partition_count(rows: DataFrame, max_partitions: int) -> int:
    """Return `max_partitions`, or fewer if each partition would get less than a megabyte of input."""
    return min(max_partitions, 1 + input_bytes(rows) // SMALLEST_PARTITION_BYTES)


def fitting_partitions(rows: DataFrame) -> int:
    """Size the partition count to the input, in multiples of the core count, up to the session's shuffle partitions."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(
        get_shuffle_partitions(rows.sparkSession),
        cores * (1 + input_bytes(rows) // (cores * FULL_PARTITION_BYTES)),
    )


def tune_shuffle_partitions(
    spark: SparkSession, inputs: Iterable[DataFrame]
) -> AbstractContextManager[None]:
    """Temporarily size the initial shuffle partition count to the largest input, unless the user has set it.

    Spark does not coalesce small partitions of cached data, and each one adds overhead to every scan.
    """
    num_partitions = max(
        map(fitting_partitions, inputs), default=get_shuffle_partitions(spark)
    )
    return session_options(
        spark, get_unset_defaults(spark, {INITIAL_PARTITIONS_CONF: str(num_partitions)})
    )


def limit_partition_size(rows: DataFrame) -> AbstractContextManager[None]:
    """Temporarily bound shuffle partition size by scaling the partition count with the input of `rows`.

    Spark coalesces partitions by compressed size, and key-only rows take many times that in a hash table.
    """
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession),
        input_bytes(rows) // FULL_PARTITION_BYTES,
    )
    options = {
        INITIAL_PARTITIONS_CONF: str(num_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    }
    return session_options(rows.sparkSession, options)


def spill(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared temporary storage and read them back. The files last until the application ends.

    This truncates the lineage in a way that survives executor loss, freezes the results of
    non-deterministic steps, and gives downstream steps accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_temp_folder(spark, 'spill')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def spill_and_aggregate(rows: DataFrame, agg_expr: Column) -> tuple[DataFrame, object]:
    """Materialise `rows` with `spill` and compute one aggregate in the same pass."""
    observation = Observation()
    spilled = spill(rows.observe(observation, agg_expr.alias("value")))
    return spilled, observation.get["value"]


def with_accurate_size_stats(summary: DataFrame) -> DataFrame:
    """Materialise a summary of a large input so that broadcast decisions use the summary's own size."""
    return summary if is_small(summary) else spill(summary)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
