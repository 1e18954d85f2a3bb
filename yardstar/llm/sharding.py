"""Shuffle the corpus into shards with a seeded, two-pass external shuffle.

The first pass hash-partitions records by id into buckets that fit in memory. The second permutes each
bucket with Fisher-Yates. Concatenating the buckets gives a uniform permutation of the corpus
(Rao 1961, Sandelius 1962), which is then split into equally sized shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from yardstar.llm.corpus import drop_null_doc_ids, materialize, write_parquet
from yardstar.llm.expressions import doubling_steps, let
from yardstar.operators.ordered import with_window_aggregates, sum_before

BUCKET_BYTES = 8 << 20
# Per-record overhead, excluding text. This bounds the records per bucket when texts are short.
RECORD_BYTES = 128
# Ensures enough parallelism on a small corpus. Fixed so that the order does not depend on the cluster.
MIN_BUCKETS = 1024


def write_shards(
    docs: DataFrame, path: str, n_shards: int = 8, seed: int = 0
) -> DataFrame:
    """Write the shuffled documents to new `path`/shard=N directories and return the written data.

    Each file is sorted by `slot`. See `shuffle_into_shards` for the columns.
    """
    sharded = shuffle_into_shards(docs, n_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    return write_parquet(sharded, path, partition_by=["shard"])


def shuffle_into_shards(
    docs: DataFrame, n_shards: int = 8, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each document a `shard` and a `slot`, its contiguous zero-based index within the shard.

    Shard row counts differ by at most one. The result depends only on the documents and the
    arguments, not on partitioning or retries. Duplicate rows get separate slots, and existing
    `shard` or `slot` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    docs = drop_null_doc_ids(docs)
    n_rows, text_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    n_buckets = max(
        MIN_BUCKETS,
        math.ceil(((text_bytes or 0) + RECORD_BYTES * n_rows) / bucket_bytes),
    )
    bucket = pmod(xxhash64(lit(seed), "doc_id"), lit(n_buckets)).alias("bucket")

    bucket_sizes = materialize(docs.groupBy(bucket).agg(count("*").alias("size")))
    permutations = with_window_aggregates(
        bucket_sizes, [], ["bucket"], offset=sum_before("size")
    ).select(
        "bucket",
        "offset",
        fisher_yates(_generate_swap_indices(col("size"), col("bucket"), seed)).alias(
            "places"
        ),
    )
    bucket_window = Window.partitionBy("bucket").orderBy(
        "record.doc_id", xxhash64("record.text")
    )
    bucketed = docs.select(bucket, struct("*").alias("record")).withColumn(
        "index", row_number().over(bucket_window) - 1
    )
    sharded = (
        bucketed.join(permutations.hint("merge"), "bucket")
        .selectExpr("record", "coalesce(offset, 0) + places[index] AS position")
        .selectExpr("*", f"int(position * {n_shards} DIV {max(n_rows, 1)}) AS shard")
        .selectExpr(
            "*",
            f"position - (shard * {n_rows}L + {n_shards - 1}) DIV {n_shards} AS slot",
        )
    )
    input_columns = (
        col("record")[name].alias(name) for name in docs.drop("shard", "slot").columns
    )
    return sharded.select(*input_columns, "slot", "shard")


def _generate_swap_indices(size: Column, bucket: Column, seed: int) -> Column:
    """Return a pseudorandom index in [0, i] for each step i of a bucket's shuffle."""
    steps = sequence(lit(0), size.cast("int") - 1)
    return transform(
        steps,
        lambda step: pmod(xxhash64(lit(seed), bucket, step), step + 1).cast("int"),
    )


def fisher_yates(swap_indices: Column) -> Column:
    """Return each item's final position after swapping positions i and `swap_indices`[i] for i = 0, 1, ...

    Spark arrays are immutable, so each swap would require a copy. Tracing the items' moves instead
    gives the same permutation in O(n log n). Step i moves item i to its swap index and the displaced
    item to position i. An item then stays in position until a later step selects that index.
    """

    def make_move(position: Column, step: Column, is_displaced: bool) -> Column:
        return struct(
            position.alias("place"),
            step.alias("step"),
            lit(is_displaced).alias("displaced"),
        )

    def with_next_steps(moves: Column) -> Column:
        def link_move(move: Column, index: Column) -> Column:
            next_move = get(moves, index + 1)
            next_step = when(next_move["place"] == move["place"], next_move["step"])
            return struct(
                move["displaced"],
                move["step"],
                move["place"].alias("place"),
                next_step.alias("next"),
            )

        return sort_array(transform(moves, link_move))

    def resolve_positions(moves: Column) -> Column:
        size = (F.size(moves) / 2).cast("int")
        insertions = F.slice(moves, 1, size)
        displacements = F.slice(moves, size + 1, size)
        return aggregate(
            doubling_steps(insertions),
            transform(
                displacements, lambda move: coalesce(move["next"], move["place"])
            ),
            lambda targets, _: transform(
                targets, lambda position: get(targets, position)
            ),
            lambda targets: transform(
                insertions,
                lambda move: coalesce(get(targets, move["next"]), move["place"]),
            ),
        )

    move_pairs = transform(
        swap_indices,
        lambda position, step: array(
            make_move(position, step, False), make_move(step, step, True)
        ),
    )
    return let(let(sort_array(flatten(move_pairs)), with_next_steps), resolve_positions)
