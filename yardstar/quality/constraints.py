"""Data quality checks for the operational schema's constraints.

Unlike a database, Parquet does not enforce constraints on write, so each constraint type has a job
that finds violations in the extracts, saves them to the warehouse's `quality` layer and returns them.
All rules come from the table definitions. The checked tables are never modified.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    create_map,
    isnotnull,
    lit,
    when,
)

from yardstar.model.operational import FEED, FEED_TARGETS, with_extract_metadata
from yardstar.model.table import Field, Table
from yardstar.operators.frames import limit_partition_size, union_all
from yardstar.operators.versions import latest
from yardstar.sources import feed
from yardstar.sources.extracts import Extracts, Source, resolve_extracts
from yardstar.sources.warehouse import Warehouse


class Probe(NamedTuple):
    """Selects `value` from rows matching `condition` (both SQL expressions), labelled with a column name."""

    column: str
    condition: str
    value: str = "true"


def _run_probes(table: Table, df: DataFrame, probes: list[Probe]) -> DataFrame:
    """Return one row per source row and matching probe, using a single scan with predicate pushdown."""
    stack_args = ", ".join(
        f"'{probe.column}', {probe.condition}, {probe.value}" for probe in probes
    )
    return (
        df.where(" OR ".join(f"({probe.condition})" for probe in probes))
        .selectExpr(
            f"'{table.name}' AS tabela",
            f"{table.id} AS id",
            "empresa_id",
            f"stack({len(probes)}, {stack_args}) AS (coluna, met, valor)",
        )
        .where("met")
    )


def _run_field_probes(
    extracts: Extracts, build_probe: Callable[[Field], Probe | None]
) -> DataFrame:
    probes_by_table = {
        table: list(filter(None, map(build_probe, with_extract_metadata(table).fields)))
        for table in extracts.tables
    }
    return union_all(
        _run_probes(table, extracts.all(table), probes)
        for table, probes in probes_by_table.items()
        if probes
    )


def _row_count() -> Column:
    return count("*").alias("linhas")


def _quote_values(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def _null(field: Field) -> Probe | None:
    return Probe(field.name, f"{field.name} IS NULL") if field.required else None


def _outside_domain(field: Field) -> Probe | None:
    return (
        Probe(
            field.name,
            f"{field.name} NOT IN ({_quote_values(field.allowed)})",
            field.name,
        )
        if field.allowed
        else None
    )


def _not_above_bound(field: Field) -> Probe | None:
    bound = "0" if field.positive else field.after
    return Probe(field.name, f"{field.name} <= {bound}") if bound else None


def _too_long(field: Field) -> Probe | None:
    length = f"length(rtrim({field.name}))"
    return (
        Probe(field.name, f"{length} > {field.width}", length) if field.width else None
    )


def _filled_reference(field: Field) -> Probe | None:
    return (
        Probe(field.name, f"{field.name} IS NOT NULL", field.name)
        if field.refers_to
        else None
    )


def check_not_null(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Count nulls in required columns per table, column and id. Empty strings do not count as null."""
    violations = _run_field_probes(resolve_extracts(spark, source), _null)
    return Warehouse(spark, root).save(
        "quality.not_null",
        violations.groupBy("tabela", "coluna", "id").agg(_row_count()),
    )


def check_domains(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Find values outside a column's allowed set. Case, whitespace and Unicode form matter; nulls pass."""
    violations = _run_field_probes(resolve_extracts(spark, source), _outside_domain)
    return Warehouse(spark, root).save(
        "quality.domains",
        violations.groupBy("tabela", "coluna", "id", "valor").agg(_row_count()),
    )


def check_rates_and_time_order(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Find non-positive daily rates, and planned or actual return times that are not after the pickup."""
    violations = (
        _run_field_probes(resolve_extracts(spark, source), _not_above_bound)
        .groupBy("tabela", "coluna", "id")
        .agg(_row_count())
    )
    return Warehouse(spark, root).save("quality.rates_and_time_order", violations)


def check_widths(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Find strings that exceed their column width, ignoring trailing spaces, and report the maximum length."""
    violations = _run_field_probes(resolve_extracts(spark, source), _too_long)
    max_lengths = violations.groupBy("tabela", "coluna", "id").agg(
        _row_count(), F.max("valor").alias("comprimento")
    )
    return Warehouse(spark, root).save("quality.widths", max_lengths)


def _get_source_ids(extracts: Extracts, tables: Iterable[Table]) -> DataFrame:
    return union_all(
        extracts.all(table).selectExpr(
            f"'{table.name}' AS tabela",
            f"{table.id} AS id",
            "empresa_id",
            "extraido_em",
        )
        for table in tables
    )


def check_primary_keys(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Find ids duplicated within an extract or used by multiple companies. Successive versions are allowed."""
    extracts = resolve_extracts(spark, source)
    ids = _get_source_ids(
        extracts, [table for table in extracts.tables if len(table.key) == 1]
    )
    id_counts = (
        ids.groupBy(*ids.columns)
        .count()
        .groupBy("tabela", "id")
        .agg(
            F.sum("count").alias("linhas"),
            count_distinct("empresa_id").alias("empresas"),
            F.sum(col("count") - 1).alias("repetidas"),
        )
    )
    with limit_partition_size(ids):
        return Warehouse(spark, root).save(
            "quality.primary_keys", id_counts.where("empresas > 1 OR repetidas > 0")
        )


def check_unique_keys(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Find alternate keys (tax ids, emails, licences, plates, etc.) currently shared by multiple entities.

    An entity is an id within one company. As in SQL, a key with a null component is never a duplicate.
    """
    extracts = resolve_extracts(spark, source)

    def get_current_keys(table: Table) -> DataFrame:
        probes = [
            Probe(
                "/".join(key),
                " AND ".join(f"{column} IS NOT NULL" for column in key),
                f"concat_ws('/', {', '.join(key)})",
            )
            for key in table.unique
        ]
        return _run_probes(
            table, latest(extracts.all(table), table.id, "empresa_id"), probes
        )

    key_counts = (
        union_all(get_current_keys(table) for table in extracts.tables if table.unique)
        .groupBy("tabela", "coluna", "valor")
        .agg(
            count("*").alias("entidades"),
            count_distinct("empresa_id").alias("empresas"),
        )
    )
    return Warehouse(spark, root).save(
        "quality.unique_keys", key_counts.where("entidades > 1")
    )


def check_foreign_keys(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Find foreign keys with no parent row in any company's extracts. Values are aggregated before the join."""
    extracts = resolve_extracts(spark, source)
    parents = {
        key.name: key.refers_to
        for table in extracts.tables
        for key in table.foreign_keys
    }
    parent_map = create_map(
        *(
            lit(name)
            for column, parent in parents.items()
            for name in (column, parent.name)
        )
    )
    fk_counts = (
        _run_field_probes(extracts, _filled_reference)
        .groupBy("tabela", "coluna", "valor")
        .agg(_row_count())
    )
    parent_ids = (
        _get_source_ids(extracts, dict.fromkeys(parents.values()))
        .selectExpr("tabela AS parent", "id AS valor")
        .distinct()
    )
    orphans = fk_counts.withColumn("parent", parent_map[col("coluna")]).join(
        parent_ids, ["parent", "valor"], "left_anti"
    )
    return Warehouse(spark, root).save(
        "quality.foreign_keys", orphans.select(*fk_counts.columns)
    )


def check_feed_keys(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Find primary keys of accepted feed records that contain a null ('nula') or are duplicated ('repetida')."""

    def build_key_expr(table: Table) -> Column:
        key_string = concat_ws(
            "/",
            *(
                coalesce(col(column).cast("string"), lit("null"))
                for column in table.key
            ),
        )
        return when(col("tabela") == table.name, key_string)

    records = feed.validate_records(resolve_extracts(spark, source).all(FEED)).where(
        col("resultado") == feed.ACCEPTED
    )
    key_counts = records.groupBy(
        "tabela", coalesce(*map(build_key_expr, FEED_TARGETS)).alias("chave")
    ).agg(
        count("*").alias("registros"), F.min("remessa_id").alias("primeira_remessa_id")
    )
    rule = (
        when(col("chave").contains("null"), "nula")
        .when(col("registros") > 1, "repetida")
        .alias("regra")
    )
    violations = key_counts.select(
        "tabela", "chave", rule, "registros", "primeira_remessa_id"
    ).where(isnotnull("regra"))
    return Warehouse(spark, root).save("quality.feed_keys", violations)


TABLE_CHECKS = (
    check_not_null,
    check_primary_keys,
    check_unique_keys,
    check_foreign_keys,
    check_domains,
    check_rates_and_time_order,
    check_widths,
)


def check_staging(warehouse: Warehouse) -> DataFrame:
    """Run every table check on the staging layer and count the violations per check and table."""
    violations = (
        check(warehouse.spark, warehouse, warehouse.root).select(
            lit(check.__name__).alias("verificacao"), "tabela"
        )
        for check in TABLE_CHECKS
    )
    counts = (
        union_all(violations)
        .groupBy("verificacao", "tabela")
        .agg(count("*").alias("violacoes"))
    )
    return counts.orderBy("verificacao", "tabela")
