"""Load one star schema table, along with the dimensions it depends on, and return the stored table.

With a `root`, these jobs update that warehouse. Without one, they run an initial load into a
scratch warehouse, which is not audited because it has no other readers.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, year

from yardstar.model import star
from yardstar.model.operational import RENTALS, RESERVATIONS
from yardstar.model.table import Table
from yardstar.operators.frames import union_all
from yardstar.plans.context import REJECT_REASON
from yardstar.plans.load import (
    StarLoader,
    begin_load,
    get_quarantine_table,
    resolve_load_order,
)
from yardstar.plans.readable import read_denormalized
from yardstar.plans.star import TABLE_MAPPINGS, DerivedStar
from yardstar.session import map_concurrently
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.catalog import refresh_catalog
from yardstar.sources.extracts import Source, resolve_extracts
from yardstar.sources.warehouse import Warehouse


def load_tables(
    spark: SparkSession,
    source: Source,
    root: str | None,
    settings: Settings,
    *tables: Table,
) -> Warehouse:
    warehouse = Warehouse(spark, root)
    load_number = begin_load(warehouse, settings)
    loader = StarLoader(
        warehouse,
        resolve_extracts(spark, source),
        settings,
        load_number,
        audited=root is not None,
    )
    loader.run(resolve_load_order(tables))
    refresh_catalog(warehouse)
    return warehouse


def _load_and_read(
    spark: SparkSession,
    source: Source,
    root: str | None,
    settings: Settings,
    table: Table,
) -> DataFrame:
    return read_denormalized(load_tables(spark, source, root, settings, table), table)


def dim_time(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the date dimension, extended to the end of the latest year with a planned return."""
    warehouse = load_tables(spark, source, root, settings, star.DIM_TIME)
    extracts = resolve_extracts(spark, source, settings)
    planned_returns_df = union_all(
        extracts.all(table).select("devolucao_prevista")
        for table in (RESERVATIONS, RENTALS)
    )
    max_year = planned_returns_df.agg(year(F.max("devolucao_prevista"))).first()[0]
    if max_year is not None:
        extended_settings = replace(
            settings, last_day=max(settings.last_day, date(max_year, 12, 31))
        )
        StarLoader(
            warehouse,
            extracts,
            extended_settings,
            begin_load(warehouse, settings),
            root is not None,
        ).run([star.DIM_TIME])
        refresh_catalog(warehouse)
    return read_denormalized(warehouse, star.DIM_TIME)


def dim_customer(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the customer dimension: one row per customer id and person type."""
    return _load_and_read(spark, source, root, settings, star.DIM_CUSTOMER)


def dim_driver(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the driver dimension, linking each driver to the responsible customer of the same company."""
    return _load_and_read(spark, source, root, settings, star.DIM_DRIVER)


def dim_yard(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the yard dimension, with city and state parsed from the address."""
    return _load_and_read(spark, source, root, settings, star.DIM_YARD)


def dim_vehicle(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the vehicle dimension, with the rate class denormalized and an own or partner fleet indicator."""
    return _load_and_read(spark, source, root, settings, star.DIM_VEHICLE)


def fact_rental(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the rental fact table: eight dimension keys, two amounts, and planned, actual and remaining days."""
    return _load_and_read(spark, source, root, settings, star.FACT_RENTAL)


def fact_reservation(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the reservation fact table, linking each reserved vehicle group to one representative vehicle."""
    return _load_and_read(spark, source, root, settings, star.FACT_RESERVATION)


def fact_yard_movement(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the movement fact table: one movement from pickup yard to return yard per completed rental."""
    return _load_and_read(spark, source, root, settings, star.FACT_MOVEMENT)


def fact_load_rejects(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run an initial fact load and return the rejected rentals and reservations with their reject reasons.

    The full rejected rows are written to the quarantine tables of a scratch warehouse.
    """
    warehouse = Warehouse(spark)
    derived_star = DerivedStar(
        spark, resolve_extracts(spark, source, settings), settings
    )
    validated_dfs = {
        table: derived_star.derived(table)
        for table in (star.FACT_RENTAL, star.FACT_RESERVATION)
    }

    def quarantine_rejects(table: Table) -> DataFrame:
        quarantine_table = get_quarantine_table(table)
        source_table = TABLE_MAPPINGS[table].source
        rejected_df = warehouse.save(
            quarantine_table,
            validated_dfs[table]
            .where(isnotnull(REJECT_REASON))
            .select(*quarantine_table.columns),
        )
        return rejected_df.select(
            lit(source_table.name).alias("tabela"),
            col(source_table.id).alias("id"),
            "empresa_id",
            REJECT_REASON,
        )

    return union_all(map_concurrently(spark, quarantine_rejects, validated_dfs))
