"""Crash recovery drill: fail a run between write and publish, resume it, and compare the snapshots readers see."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from yardstar.model.star import FACT_RESERVATION, STAR_TABLES
from yardstar.model.table import Table
from yardstar.operators.frames import union_all
from yardstar.operators.id_sets import build_id_set
from yardstar.plans.backfill import get_two_load_settings
from yardstar.plans.run import continue_run, start_run
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.warehouse import TableVersion, Warehouse


class SimulatedCrash(RuntimeError):
    """Raised to deliberately interrupt a run during the recovery drill."""


class CrashingWarehouse(Warehouse):
    """A warehouse that simulates a crash after writing a table's files but before publishing them."""

    def __init__(self, spark: SparkSession, root: str, stop_at: Table) -> None:
        super().__init__(spark, root)
        self._stop_at = stop_at

    def publish(
        self, *versions: TableVersion, notes: Mapping[str, object] | None = None
    ) -> None:
        if notes and any(
            version.name == self._stop_at.full_name for version in versions
        ):
            raise SimulatedCrash(f"stopped before publishing {self._stop_at.full_name}")
        super().publish(*versions, notes=notes)


def resume_warehouse_run(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Crash the second of two runs while loading the reservation fact, resume it, and compare the tables.

    Returns, per table: the row count visible after the crash, the final row and distinct key counts,
    and the number of rows whose surrogate key changed in between, which must be 0.
    """
    first_settings, second_settings = get_two_load_settings(settings)
    warehouse = Warehouse(spark)
    start_run(warehouse, source, first_settings, with_reports=False)
    with suppress(SimulatedCrash):
        start_run(
            CrashingWarehouse(spark, warehouse.root, FACT_RESERVATION),
            source,
            second_settings,
            with_reports=False,
        )
    crash_snapshot = warehouse.reopened()
    resumed_warehouse = warehouse.reopened()
    continue_run(resumed_warehouse)
    return union_all(
        _compare_snapshots(
            table, crash_snapshot.read(table), resumed_warehouse.read(table)
        )
        for table in STAR_TABLES
    )


def _compare_snapshots(
    table: Table, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    old_keys_df = before_df.selectExpr(*table.key, f"{table.id} AS old_key")
    new_keys_df = after_df.selectExpr(*table.key, f"{table.id} AS new_key")
    counts_df = old_keys_df.join(new_keys_df, list(table.key), "full").selectExpr(
        "count(old_key) AS linhas_na_parada",
        "count(new_key) AS linhas",
        "0L AS chaves",
        "count_if(old_key IS NOT NULL AND NOT old_key <=> new_key) AS chaves_alteradas",
    )
    distinct_counts_df = build_id_set(after_df, table.id).selectExpr(
        "bigint(bit_count(bits)) AS chaves"
    )
    sum_exprs = (f"sum({name}) AS {name}" for name in counts_df.columns)
    return union_all([counts_df, distinct_counts_df]).selectExpr(
        f"'{table.name}' AS tabela", *sum_exprs
    )
