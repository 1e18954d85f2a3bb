"""Backfill a new warehouse by replaying its history as incremental loads.

The first load runs as of the start of the month three months ago and reads only the data extracted
by then. The second reads everything. This demonstrates incremental load behaviour: dimensions are
updated from the source, while facts keep the values they had when first loaded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from yardstar.functions.rules import first_true_condition
from yardstar.functions.time import timestamp_ntz_literal
from yardstar.model import star
from yardstar.model.star import CHANGED_BY, INSERTED_BY
from yardstar.model.table import Table
from yardstar.operators.frames import union_all, with_accurate_size_stats
from yardstar.operators.lookup import Lookup, join_lookups
from yardstar.plans.load import StarLoader, begin_load, resolve_load_order
from yardstar.plans.readable import read_denormalized
from yardstar.plans.star import TABLE_MAPPINGS
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.catalog import refresh_catalog
from yardstar.sources.extracts import Source, resolve_extracts
from yardstar.sources.warehouse import Warehouse

MONTHS_BETWEEN_LOADS = 3


def get_two_load_settings(settings: Settings) -> tuple[Settings, Settings]:
    return settings.back_at(settings.month_start(MONTHS_BETWEEN_LOADS)), settings


def backfill(
    spark: SparkSession,
    source: Source,
    tables: Iterable[Table],
    load_settings: Iterable[Settings],
    root: str | None = None,
    *,
    audited: bool = True,
    merge_facts: bool = False,
) -> list[Warehouse]:
    """Load the tables and their dimensions once per entry in `load_settings`. Return a warehouse snapshot per load."""
    warehouse = Warehouse(spark, root)
    extracts = resolve_extracts(spark, source)
    tables = resolve_load_order(tables)
    snapshots = []
    for settings in load_settings:
        StarLoader(
            warehouse,
            extracts,
            settings,
            begin_load(warehouse, settings),
            audited,
            merge_facts,
        ).run(tables)
        refresh_catalog(warehouse)
        snapshots.append(warehouse.reopened())
    return snapshots


def _backfill_and_read(
    spark: SparkSession, source: Source, settings: Settings, table: Table
) -> DataFrame:
    _, warehouse = backfill(
        spark, source, [table], get_two_load_settings(settings), audited=False
    )
    return read_denormalized(warehouse, table, INSERTED_BY)


def upsert_dim_customer(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return customers after two loads. Contact details are updated from the source; the tax id is write-once."""
    return _backfill_and_read(spark, source, settings, star.DIM_CUSTOMER)


def upsert_dim_driver(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return drivers after two loads, including licence renewals and drivers with a late-arriving customer."""
    return _backfill_and_read(spark, source, settings, star.DIM_DRIVER)


def upsert_dim_vehicle(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return vehicles after two loads. Group updates propagate to otherwise unchanged vehicles."""
    return _backfill_and_read(spark, source, settings, star.DIM_VEHICLE)


def append_fact_rental(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rentals after two insert-only loads. A rental loaded while open stays open."""
    return _backfill_and_read(spark, source, settings, star.FACT_RENTAL)


def append_fact_reservation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return reservations after two insert-only loads. A reservation loaded as active stays active.

    The group name is dropped because its representative vehicle may have changed groups since the load.
    """
    return _backfill_and_read(spark, source, settings, star.FACT_RESERVATION).drop(
        "grupo_veiculo"
    )


def append_fact_yard_movement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return yard movements after two insert-only loads. Each keeps the values from when its return was first loaded."""
    return _backfill_and_read(spark, source, settings, star.FACT_MOVEMENT)


def merge_fact_rental(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rentals after two merge loads, with the second load's merge action for each row in `acao`.

    Rows are compared in denormalized form, so repointing a foreign key to another row for the same
    customer does not count as a change.
    """
    table = star.FACT_RENTAL
    first_snapshot, second_snapshot = backfill(
        spark,
        source,
        [table],
        get_two_load_settings(settings),
        audited=False,
        merge_facts=True,
    )
    before = read_denormalized(first_snapshot, table)
    after = read_denormalized(second_snapshot, table, *star.LINEAGE)
    # Only rows rewritten by the second load can differ.
    is_rewritten = col(CHANGED_BY) == 2
    old_rows = before.join(
        with_accurate_size_stats(
            second_snapshot.read(table).where(is_rewritten).select(table.id)
        ),
        table.id,
        "left_semi",
    )
    unchanged = (
        after.where(is_rewritten)
        .select(*old_rows.columns)
        .intersect(old_rows)
        .selectExpr(table.id, "true AS alike")
    )
    compared = join_lookups(
        after,
        Lookup(with_accurate_size_stats(unchanged), [table.id]),
        spread_by=[table.id],
    )
    action = first_true_condition(
        {
            "inserida": col(INSERTED_BY) == 2,
            "alterada": is_rewritten & isnull("alike"),
            "mantida": lit(True),
        }
    )
    return compared.select(*before.columns, action.alias("acao"))


def load_dimensions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load all five dimensions twice and count the rows inserted and updated by the second load."""
    _, warehouse = backfill(
        spark, source, star.DIMENSIONS, get_two_load_settings(settings)
    )
    return summarize_load_changes(warehouse, star.DIMENSIONS, 2)


def summarize_load_changes(
    warehouse: Warehouse, tables: Iterable[Table], load_id: int
) -> DataFrame:
    """Return each table's row counts before and after the latest load, with its insert and update counts."""
    count_exprs = (
        f"count_if({INSERTED_BY} < {load_id}) AS antes",
        f"count_if({INSERTED_BY} = {load_id}) AS inseridas",
        f"count_if({CHANGED_BY} = {load_id}) AS alteradas",
        "count(*) AS depois",
    )
    return union_all(
        warehouse.read(table).selectExpr(f"'{table.name}' AS tabela", *count_exprs)
        for table in tables
    )


def load_facts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load all three fact tables twice and reconcile them against the source ids visible to each load.

    Each id is counted as already loaded (`ignoradas`), inserted (`inseridas`) or not loaded (`fora`).
    """
    extracts = resolve_extracts(spark, source)
    load_settings = get_two_load_settings(settings)
    _, warehouse = backfill(spark, extracts, star.FACTS, load_settings)
    visible_extracts = extracts.before(settings.extracted_before)
    first_seen_load = (
        when(
            col("extraido_em")
            < timestamp_ntz_literal(load_settings[0].extracted_before),
            1,
        )
        .otherwise(2)
        .alias("seen")
    )
    load_counts = [
        struct(
            lit(load_id).alias("carga"),
            count_if(col("seen") <= load_id).alias("vistas"),
            count_if(col("stored") < load_id).alias("ignoradas"),
            count_if(col("stored") == load_id).alias("inseridas"),
        )
        for load_id in (1, 2)
    ]

    def reconcile_table(table: Table) -> DataFrame:
        source_table = TABLE_MAPPINGS[table].source
        source_ids = visible_extracts.all(source_table).select(
            source_table.id, first_seen_load
        )
        loaded_ids = (
            warehouse.read(table)
            .select(*table.key, INSERTED_BY)
            .toDF(source_table.id, "stored")
        )
        all_ids = (
            union_all([source_ids, loaded_ids])
            .groupBy(source_table.id)
            .min("seen", "stored")
            .toDF("id", "seen", "stored")
        )
        return all_ids.select(
            lit(table.name).alias("tabela"), inline(array(*load_counts))
        )

    return union_all(map(reconcile_table, star.FACTS)).withColumn(
        "fora", expr("vistas - ignoradas - inseridas")
    )
