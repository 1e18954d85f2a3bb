"""Streaming loads for the staging tables, the customer dimension and the movement fact.

Apart from surrogate keys, the results do not depend on batch boundaries or arrival order.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, max_by, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from yardstar.model.operational import CUSTOMERS, FEED, RENTALS
from yardstar.model.star import DIM_CUSTOMER, FACT_MOVEMENT, content
from yardstar.model.table import TIMESTAMP, TEXT, Table, required
from yardstar.operators.frames import cached
from yardstar.operators.merge import compute_upserts, with_new_keys
from yardstar.operators.versions import VERSION_COLUMNS, earliest_per_key
from yardstar.plans import dimensions, facts
from yardstar.plans.context import REJECT_REASON
from yardstar.plans.staging import FEED_TABLES, find_unstaged_records, write_feed
from yardstar.plans.star import StoredStar, stored_column_exprs
from yardstar.sources.warehouse import TableVersion, Warehouse
from yardstar.streaming.inbox import Inbox, start
from yardstar.streaming.sink import read_rows_by_keys, write_changes

# The earliest tax ID is determined by extract time, not arrival order, so late data may overwrite the stored one.
LIVE_CUSTOMERS = replace(DIM_CUSTOMER, layer="live", write_once=())
# Each movement stores its extract metadata so that a late-arriving earlier record can replace it.
LIVE_MOVES = FACT_MOVEMENT.extended(
    "live", required("extraido_em", TIMESTAMP), required("empresa_id", TEXT)
)


def ingest_feed(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Append typed feed records to staging and invalid ones to quarantine, skipping any a batch run has staged.

    Records go to each table's streamed part, so the stream and the nightly runs never overwrite each other.
    """
    warehouse.create(FEED_TABLES)

    def append_batch(batch_df: DataFrame, batch_number: int) -> list[TableVersion]:
        unstaged_df = find_unstaged_records(
            warehouse, batch_df, list(map(warehouse.reopened().version, FEED_TABLES))
        )
        return [
            warehouse.streamed(added.name).plus(added)
            for added in write_feed(warehouse, unstaged_df)
        ]

    return start(
        "feed", inbox.stream(warehouse.spark, FEED), append_batch, warehouse, inbox
    )


def _upsert(
    warehouse: Warehouse,
    table: Table,
    existing_df: DataFrame,
    batch_df: DataFrame,
    batch_number: int,
) -> list[TableVersion]:
    with cached(
        compute_upserts(existing_df, batch_df, table, batch_number)
    ) as upserts_df:
        keyed_df, count = with_new_keys(
            upserts_df, table, warehouse.version(table).last_key
        )
        return (
            [
                write_changes(
                    warehouse, table, keyed_df, batch_number, surrogate=table.id
                )
            ]
            if count
            else []
        )


def maintain_customers(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Upsert the customer dimension, keeping each customer's earliest tax ID and otherwise their latest attributes."""
    table = LIVE_CUSTOMERS
    warehouse.create([table])
    valid_df = dimensions.customers(inbox.stream(warehouse.spark, CUSTOMERS)).where(
        isnull(REJECT_REASON)
    )
    mutable_columns = [
        name
        for name in content(table)
        if name not in (*table.key, *DIM_CUSTOMER.write_once)
    ]
    customers_df = valid_df.groupBy(*table.key).agg(
        min_by(struct(*DIM_CUSTOMER.write_once), struct(*VERSION_COLUMNS)).alias(
            "first"
        ),
        max_by(struct(*mutable_columns), struct(*VERSION_COLUMNS)).alias("newest"),
    )

    def upsert_batch(batch_df: DataFrame, batch_number: int) -> list[TableVersion]:
        return _upsert(
            warehouse,
            table,
            read_rows_by_keys(warehouse, table, batch_df.select(*table.key)),
            batch_df,
            batch_number,
        )

    return start(
        "customers",
        customers_df.select(*table.key, "first.*", "newest.*"),
        upsert_batch,
        warehouse,
        inbox,
        "update",
    )


def maintain_moves(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Upsert one movement per rental from its earliest reported return. The dimensions must already be loaded.

    The target table already has a row for every movement, so the job needs no other state.
    """
    table = LIVE_MOVES
    warehouse.create([table])

    def upsert_batch(rentals_df: DataFrame, batch_number: int) -> list[TableVersion]:
        returned_df = rentals_df.where(isnotnull("devolucao_real"))
        movements_df = facts.derive_movements(
            returned_df, StoredStar.as_last_loaded(warehouse)
        )
        valid_df = movements_df.where(isnull(REJECT_REASON)).selectExpr(
            *stored_column_exprs(table)
        )
        with cached(
            read_rows_by_keys(warehouse, table, returned_df.select(RENTALS.id))
        ) as existing_df:
            earliest_df = earliest_per_key(
                existing_df.select(*valid_df.columns).union(valid_df), *table.key
            )
            return _upsert(warehouse, table, existing_df, earliest_df, batch_number)

    return start(
        "moves", inbox.stream(warehouse.spark, RENTALS), upsert_batch, warehouse, inbox
    )
