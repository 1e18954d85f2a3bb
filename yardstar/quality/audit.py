"""Integrity checks for the star schema: unique keys, required columns and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, count, lit

from yardstar.functions.rules import first_null_column
from yardstar.model.table import DATE, Table
from yardstar.operators.frames import union_all
from yardstar.operators.id_sets import HAS_DUPLICATES_SQL, build_id_set, subtract_ids
from yardstar.sources.warehouse import Warehouse


class IntegrityError(RuntimeError):
    """Raised when rows violate the star schema's integrity constraints."""


def _explode_keys(table: Table, rows: DataFrame) -> DataFrame:
    """Unpivot each row into two: one for its surrogate key and one for its natural key, with a numeric first column."""
    first_key_col, *other_key_cols = table.key
    numeric_key_expr = (
        f"bigint(unix_date({first_key_col}))"
        if table.schema[first_key_col].dataType == DATE
        else first_key_col
    )
    surrogate_exprs = ["true", f"bigint({table.id})", *["NULL"] * len(other_key_cols)]
    natural_exprs = ["false", numeric_key_expr, *other_key_cols]
    return rows.selectExpr(
        f"stack(2, {', '.join(surrogate_exprs + natural_exprs)})"
    ).toDF("is_surrogate", *table.key)


def _find_incomplete_rows(table: Table, rows: DataFrame) -> DataFrame:
    # Parquet null-count statistics let this filter skip every file of a valid table.
    return rows.where(" OR ".join(f"{name} IS NULL" for name in table.required))


def count_key_violations(table: Table, rows: DataFrame) -> DataFrame:
    """Count the rows with a duplicate surrogate or natural key, or with a null in a required column."""
    keys_df = _explode_keys(table, rows)
    violation_expr = (
        f"IF(is_surrogate, 'repeated {table.id}', 'repeated {', '.join(table.key)}')"
    )
    duplicates_df = (
        keys_df.groupBy(*keys_df.columns)
        .count()
        .where("count > 1")
        .selectExpr(f"{violation_expr} AS fault", "count AS linhas")
    )
    nulls_df = _find_incomplete_rows(table, rows).select(
        concat(lit("null "), first_null_column(*table.required)), lit(1)
    )
    return duplicates_df.union(nulls_df).withColumn("tabela", lit(table.name))


def count_foreign_key_values(
    warehouse: Warehouse, tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count the rows for each value of each foreign key in `tables`, and flag orphan values.

    An orphan matches either no dimension row or more than one. Values are aggregated before the
    dimension join to avoid skew: even the most frequent customer joins as a single row.
    """
    fk_dfs, dimensions = [], {}
    for table, df in tables.items():
        foreign_keys = table.foreign_keys
        dimensions.update({fk.refers_to.name: fk.refers_to for fk in foreign_keys})
        stack_args = ", ".join(
            f"'{fk.name}', '{fk.refers_to.name}', CAST({fk.name} AS BIGINT)"
            for fk in foreign_keys
        )
        stack_expr = (
            f"stack({len(foreign_keys)}, {stack_args}) AS (coluna, dimensao, valor)"
        )
        fk_dfs.append(df.selectExpr(f"'{table.name}' AS tabela", stack_expr))
    dimension_keys_df = union_all(
        warehouse.read(dimension).selectExpr(
            f"'{name}' AS dimensao", f"CAST({dimension.id} AS BIGINT) AS valor"
        )
        for name, dimension in dimensions.items()
    )
    value_counts_df = (
        union_all(fk_dfs)
        .groupBy("tabela", "coluna", "dimensao", "valor")
        .agg(count("*").alias("linhas"))
    )
    joined_df = value_counts_df.join(
        dimension_keys_df.groupBy("dimensao", "valor").count(),
        ["dimensao", "valor"],
        "left",
    )
    return joined_df.selectExpr(
        "tabela",
        "coluna",
        "valor",
        "linhas",
        "valor IS NOT NULL AND NOT count <=> 1 AS orfa",
    )


def count_orphan_violations(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> DataFrame:
    orphans_df = count_foreign_key_values(warehouse, {table: rows}).where("orfa")
    return orphans_df.selectExpr("tabela", "'unresolved ' || coluna AS fault", "linhas")


def raise_on(*violation_dfs: DataFrame) -> None:
    """Raise `IntegrityError` with a summary of the violations, if there are any."""
    violations = (
        union_all(violation_dfs).groupBy("tabela", "fault").sum("linhas").collect()
    )
    if violations:
        raise IntegrityError(
            "; ".join(
                f"{table}: {row_count} rows with {violation}"
                for table, violation, row_count in sorted(violations)
            )
        )


def may_have_violations(warehouse: Warehouse, table: Table, rows: DataFrame) -> bool:
    """Return False only if all keys, required columns and foreign keys are valid. Uses id sets to keep the shuffle small."""
    first_key_col, *other_key_cols = table.key
    check_dfs = [
        _find_incomplete_rows(table, rows),
        build_id_set(
            _explode_keys(table, rows), first_key_col, "is_surrogate", *other_key_cols
        ).where(HAS_DUPLICATES_SQL),
    ]
    if foreign_keys := table.foreign_keys:
        dimensions = list(dict.fromkeys(fk.refers_to for fk in foreign_keys))
        stack_args = ", ".join(
            f"{dimensions.index(fk.refers_to)}, bigint({fk.name})"
            for fk in foreign_keys
        )
        fk_df = rows.selectExpr(
            f"stack({len(foreign_keys)}, {stack_args}) AS (dimension, id)"
        )
        dimension_keys_df = union_all(
            warehouse.read(dimension).selectExpr(
                f"{index} AS dimension", f"bigint({dimension.id}) AS id"
            )
            for index, dimension in enumerate(dimensions)
        )
        unique_ids = build_id_set(dimension_keys_df, "id", "dimension").where(
            f"NOT {HAS_DUPLICATES_SQL}"
        )
        check_dfs.append(
            subtract_ids(
                build_id_set(fk_df, "id", "dimension"), unique_ids, "dimension"
            )
        )
    return union_all(df.selectExpr("true AS sign") for df in check_dfs).count() > 0


def audit(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Validate `rows` before publishing them to `table`, raising `IntegrityError` on any violation."""
    if may_have_violations(warehouse, table, rows):
        orphan_dfs = (
            [count_orphan_violations(warehouse, table, rows)]
            if table.foreign_keys
            else []
        )
        raise_on(count_key_violations(table, rows), *orphan_dfs)
