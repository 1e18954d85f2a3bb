"""Extract job: load all companies' rows, tagged by company, into one staging table per source table.

Staging does not filter, clean or deduplicate. Only feed records that cannot be parsed into the target schema are excluded.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit

from yardstar.functions.time import timestamp_ntz_literal
from yardstar.model import operational
from yardstar.model.operational import (
    EXTRACTED_TABLES,
    FEED,
    FEED_TARGETS,
    OPERATIONAL_TABLES,
    staged,
)
from yardstar.model.table import Table
from yardstar.operators.frames import union_all
from yardstar.session import map_concurrently, run_concurrently
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources import feed
from yardstar.sources.database import Database
from yardstar.sources.extracts import Extracts, Source, resolve_extracts
from yardstar.sources.warehouse import TableVersion, Warehouse

# All tables that a feed record can be routed to.
FEED_TABLES = (*map(staged, FEED_TARGETS), feed.FEED_QUARANTINE)


def _read_typed_rows(extracts: Extracts, table: Table) -> DataFrame:
    return extracts.all(table).withColumn("remessa_id", lit(None).cast("bigint"))


def write_typed(
    warehouse: Warehouse, extracts: Extracts, tables: Sequence[Table]
) -> list[TableVersion]:
    """Write new staging table versions containing only the typed extracts."""
    return map_concurrently(
        warehouse.spark,
        lambda table: warehouse.write(staged(table), _read_typed_rows(extracts, table)),
        tables,
    )


def write_feed(
    warehouse: Warehouse, feed_df: DataFrame, targets: Sequence[Table] = FEED_TARGETS
) -> list[TableVersion]:
    """Route feed records to their typed staging tables or the quarantine in one pass. The quarantine comes last."""
    routes = {staged(table): feed.accepted_filter_sql(table) for table in targets}
    return warehouse.write_routed(
        feed.validate_records(feed_df, targets),
        {**routes, feed.FEED_QUARANTINE: "true"},
    )


def write_consolidated(
    warehouse: Warehouse, extracts: Extracts, tables: Sequence[Table]
) -> list[TableVersion]:
    """Write new staging table versions containing both the typed extracts and the accepted feed records.

    The quarantine is also rewritten, preserving the records of feed targets that are not being staged.
    Records already ingested by the feed stream are left unchanged and are not staged again.
    """
    targets = [table for table in FEED_TARGETS if table in tables]
    is_other_target = (
        col("tabela")
        .isin([table.name for table in FEED_TARGETS if table not in tables])
        .eqNullSafe(True)
    )
    jobs = [
        lambda: write_typed(
            warehouse,
            extracts,
            [table for table in tables if table in EXTRACTED_TABLES],
        )
    ]
    if targets:
        streamed_versions = [
            warehouse.streamed(table)
            for table in FEED_TABLES
            if table.full_name in warehouse.versions
        ]
        unstaged_df = find_unstaged_records(
            warehouse, extracts.all(FEED).where(~is_other_target), streamed_versions
        )
        jobs.append(lambda: write_feed(warehouse, unstaged_df, targets))
    if targets and feed.FEED_QUARANTINE.full_name in warehouse.versions:
        retained_rejects_df = warehouse.scan(
            warehouse.version(feed.FEED_QUARANTINE)
        ).where(is_other_target)
        jobs.append(
            lambda: [warehouse.write(feed.FEED_QUARANTINE, retained_rejects_df)]
        )
    return combine_versions(
        chain.from_iterable(run_concurrently(warehouse.spark, *jobs))
    )


def combine_versions(versions: Iterable[TableVersion]) -> list[TableVersion]:
    """Combine partial versions into a single version per table."""
    combined: dict[str, TableVersion] = {}
    for version in versions:
        combined[version.name] = (
            combined[version.name].plus(version)
            if version.name in combined
            else version
        )
    return list(combined.values())


def find_unstaged_records(
    warehouse: Warehouse, feed_df: DataFrame, versions: Sequence[TableVersion]
) -> DataFrame:
    """Return the feed records not present in any of the given staging or quarantine table versions."""
    ingested_id_dfs = [
        warehouse.scan(version).select(FEED.id).dropna()
        for version in versions
        if version.rows
    ]
    return (
        feed_df.join(union_all(ingested_id_dfs), FEED.id, "left_anti")
        if ingested_id_dfs
        else feed_df
    )


def write_home_company_rows(
    warehouse: Warehouse,
    database: Database,
    tables: Sequence[Table],
    settings: Settings,
) -> list[TableVersion]:
    """Write partial staging versions from the home company's database, reading one table at a time to limit its load."""
    metadata_cols = {
        "empresa_id": lit(settings.home_company),
        "extraido_em": timestamp_ntz_literal(settings.as_of),
        "remessa_id": lit(None).cast("bigint"),
    }
    return [
        warehouse.write(
            staged(table),
            database.read(warehouse.spark, table).withColumns(metadata_cols),
        )
        for table in tables
    ]


def stage_from_database(
    warehouse: Warehouse,
    database: Database,
    tables: Sequence[Table],
    settings: Settings = DEFAULTS,
) -> None:
    """Replace the home company's staged rows with its current database rows, preserving partner rows."""

    def write_partner_rows(table: Table) -> TableVersion:
        staged_df = warehouse.scan(warehouse.version(table))
        return warehouse.write(
            table, staged_df.where(col("empresa_id") != settings.home_company)
        )

    warehouse.create(map(staged, tables))
    partner_versions = map_concurrently(
        warehouse.spark, write_partner_rows, map(staged, tables)
    )
    warehouse.publish(
        *combine_versions(
            [
                *partner_versions,
                *write_home_company_rows(warehouse, database, tables, settings),
            ]
        )
    )


def _stage_tables(
    spark: SparkSession, source: Source, root: str | None, tables: Sequence[Table]
) -> Warehouse:
    warehouse = Warehouse(spark, root)
    warehouse.publish(
        *write_consolidated(warehouse, resolve_extracts(spark, source), tables)
    )
    return warehouse


def extract_to_staging(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Overwrite all 13 staging tables and return row and distinct id counts per table and company."""
    warehouse = _stage_tables(spark, source, root, OPERATIONAL_TABLES)
    staged_df = union_all(
        warehouse.read(staged(table)).selectExpr(
            f"'{table.name}' AS tabela", "empresa_id", f"{table.id} AS id", "remessa_id"
        )
        for table in OPERATIONAL_TABLES
    )
    return staged_df.groupBy("tabela", "empresa_id").agg(
        count("*").alias("linhas"),
        count("remessa_id").alias("linhas_remessa"),
        count_distinct("id").alias("ids"),
    )


def stage_table(
    spark: SparkSession, source: Source, table: Table, root: str | None = None
) -> DataFrame:
    """Overwrite one staging table with all companies' rows and return the stored table."""
    return _stage_tables(spark, source, root, [table]).read(staged(table))


def stage_customers(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Stage all companies' customers from typed extracts and feed records."""
    return stage_table(spark, source, operational.CUSTOMERS, root)


def stage_rentals(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Stage all companies' rentals from typed extracts and feed records."""
    return stage_table(spark, source, operational.RENTALS, root)


def stage_reservations(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Stage all companies' reservations from typed extracts and feed records."""
    return stage_table(spark, source, operational.RESERVATIONS, root)


def stage_drivers(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Stage all companies' licensed drivers."""
    return stage_table(spark, source, operational.DRIVERS, root)


def stage_yards(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Stage all companies' yards."""
    return stage_table(spark, source, operational.YARDS, root)


def stage_parking_spaces(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Stage all companies' parking spaces."""
    return stage_table(spark, source, operational.SPACES, root)


def stage_vehicle_groups(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Stage all companies' vehicle groups (rate classes)."""
    return stage_table(spark, source, operational.GROUPS, root)


def stage_vehicles(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Stage all companies' vehicles."""
    return stage_table(spark, source, operational.VEHICLES, root)


def stage_charges(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Stage all companies' charges."""
    return stage_table(spark, source, operational.CHARGES, root)


def stage_service_records(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Stage all companies' service and damage records."""
    return stage_table(spark, source, operational.SERVICE_RECORDS, root)


def stage_photos(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Stage all companies' vehicle photos."""
    return stage_table(spark, source, operational.PHOTOS, root)


def stage_accessories(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Stage all companies' accessories, which arrive only as feed records."""
    return stage_table(spark, source, operational.ACCESSORIES, root)


def stage_vehicle_accessories(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Stage all companies' installed vehicle accessories, which arrive only as feed records."""
    return stage_table(spark, source, operational.VEHICLE_ACCESSORIES, root)


def validate_partner_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Load the feed into a scratch warehouse and return the validation outcome of each stored record."""
    warehouse = Warehouse(spark)
    warehouse.publish(*write_feed(warehouse, resolve_extracts(spark, source).all(FEED)))
    return get_feed_outcomes(warehouse).select("remessa_id", "resultado", "campo")


def get_feed_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return one row per staged or quarantined feed record, with its validation outcome."""
    metadata_cols = ["remessa_id", "empresa_id", "extraido_em"]
    staged_df = union_all(
        warehouse.read(staged(table)).select(*metadata_cols) for table in FEED_TARGETS
    )
    accepted_df = staged_df.where(isnotnull("remessa_id")).withColumn(
        "resultado", lit(feed.ACCEPTED)
    )
    return union_all(
        [
            accepted_df,
            warehouse.read(feed.FEED_QUARANTINE).select(
                *metadata_cols, "resultado", "campo"
            ),
        ]
    )


def apply_source_defaults(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return reservations from the feed, with omitted fields filled from the operational defaults."""
    feed_df = resolve_extracts(spark, source, settings).all(FEED)
    return feed.get_accepted_with_defaults(
        feed_df, operational.RESERVATIONS, settings.as_of
    )
