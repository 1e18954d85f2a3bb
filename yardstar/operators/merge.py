"""Merge a batch into a table: surrogate key assignment, inserts and SCD Type 1 upserts."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, pmod, when, xxhash64

from yardstar.model.star import CHANGED_BY, INSERTED_BY, LINEAGE, content
from yardstar.model.table import Table
from yardstar.operators.id_sets import build_id_set, split_by_id_filter
from yardstar.session import get_shuffle_partitions

# Use more buckets than partitions so that hash partitioning stays balanced.
BUCKETS_PER_PARTITION = 4


def with_new_keys(
    rows: DataFrame, table: Table, last_key: int
) -> tuple[DataFrame, int]:
    """Fill null surrogate keys with consecutive values after `last_key`. Return all rows and their count.

    Rows are hashed into buckets by natural key. Each bucket is allocated a key range matching its size,
    and its rows are numbered in order within that range. This leaves no gaps, avoids a single-partition
    window and is deterministic across task retries. `rows` is read more than once and should be cached.
    """
    num_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    is_new = isnull(table.id)
    bucket = pmod(xxhash64(*table.key), lit(num_buckets)).cast("int")
    bucket_sizes = dict(rows.groupBy(when(is_new, bucket)).count().collect())
    offsets = accumulate(
        (bucket_sizes.get(bucket_id, 0) for bucket_id in range(num_buckets)),
        initial=last_key,
    )
    bucket_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        bucket
    ]
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy(*table.key))
    new_rows = rows.where(is_new).withColumn(table.id, bucket_offset + row_number)
    return (
        new_rows.union(rows.where(~is_new)) if None in bucket_sizes else new_rows
    ), sum(bucket_sizes.values())


def prepare_inserts(batch: DataFrame, table: Table, load_id: int) -> DataFrame:
    """Prepare new rows for insertion by adding lineage columns and a null surrogate key."""
    lineage_exprs = (f"{load_id} AS {INSERTED_BY}", f"int(NULL) AS {CHANGED_BY}")
    return batch.selectExpr(
        f"bigint(NULL) AS {table.id}", *content(table), *lineage_exprs
    )


def compute_upserts(
    existing: DataFrame, batch: DataFrame, table: Table, load_id: int
) -> DataFrame:
    """Return the rows to insert or update, in the table's schema. `batch` must have one row per natural key.

    New rows have a null surrogate key. Matched rows keep their key and write-once columns and take
    all other values from the batch, including nulls. Unchanged rows are omitted.
    """
    immutable_cols = ", ".join((*table.key, *table.write_once))
    mutable_cols = ", ".join(
        name for name in content(table) if name not in (*table.key, *table.write_once)
    )
    old = existing.selectExpr(
        *table.key,
        table.id,
        *LINEAGE,
        f"struct({immutable_cols}) _old_kept",
        f"struct({mutable_cols}) _old",
    )
    new = batch.selectExpr(
        *table.key,
        f"struct({immutable_cols}) AS _new_kept",
        f"struct({mutable_cols}) AS _new",
    )
    changes = new.join(old, list(table.key), "left").where("NOT _new <=> _old")
    merged = changes.selectExpr(
        table.id,
        "coalesce(_old_kept, _new_kept) AS _kept",
        "_new",
        f"coalesce({INSERTED_BY}, {load_id}) AS {INSERTED_BY}",
        f"IF(_old IS NULL, NULL, {load_id}) AS {CHANGED_BY}",
    )
    return merged.selectExpr("*", "_kept.*", "_new.*").selectExpr(*table.columns)


def apply_upserts(existing: DataFrame, upserts: DataFrame, table: Table) -> DataFrame:
    """Merge `upserts` into `existing` by natural key. Most unaffected rows are copied without a shuffle."""
    candidates, unaffected = split_by_id_filter(
        existing, table.key[0], build_id_set(upserts, table.key[0])
    )
    unmatched = candidates.join(
        upserts.select(*table.key), list(table.key), "left_anti"
    )
    return upserts.unionByName(unmatched).unionByName(unaffected)
