"""Reconcile fact tables with the source to find rows left stale by insert-only loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from yardstar.model.star import FACTS
from yardstar.model.table import Table
from yardstar.operators.frames import tune_shuffle_partitions, union_all
from yardstar.plans.backfill import backfill, get_two_load_settings
from yardstar.plans.context import StarSchema
from yardstar.plans.readable import resolve_natural_keys
from yardstar.plans.star import (
    TABLE_MAPPINGS,
    DerivedStar,
    StoredStar,
    cached_current_rows,
)
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.extracts import Source, resolve_extracts
from yardstar.sources.warehouse import Warehouse

# These columns depend on when a row was loaded, not on the source data.
EXCLUDED_COLUMNS = (
    "dias_restantes_para_devolucao",
    "dias_ate_retirada_prevista",
    "veiculo_grupo_id",
)


def reconcile_facts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the differences between the stored facts and a full reload of the current source.

    A row is 'ausente' if it exists only in the reload, 'excedente' if only in the warehouse, and otherwise
    'divergente' in the listed `colunas`. A warehouse is compared with its own staging layer; extracts are
    first loaded with a two-step backfill. The differences are saved, and the star schema is not modified.
    """
    extracts = resolve_extracts(spark, source, settings)
    warehouse = (
        source
        if isinstance(source, Warehouse)
        else backfill(spark, extracts, FACTS, get_two_load_settings(settings))[-1]
    )
    source_dfs = [extracts.all(TABLE_MAPPINGS[fact].source) for fact in FACTS]
    with tune_shuffle_partitions(spark, source_dfs), cached_current_rows(
        extracts, FACTS
    ) as current_rows:
        stored = StoredStar(warehouse, keys_only=True)
        expected = DerivedStar(spark, extracts, settings, current_rows)
        differences = union_all(
            _find_differences(fact, stored, expected) for fact in FACTS
        )
        return warehouse.save("quality.reconcile_facts", differences)


def _find_differences(
    table: Table, stored: StarSchema, expected: StarSchema
) -> DataFrame:
    [key] = table.key
    old_df, new_df = (
        resolve_natural_keys(star, table).drop(*EXCLUDED_COLUMNS)
        for star in (stored, expected)
    )
    joined = old_df.select(key, struct("*").alias("old")).join(
        new_df.select(key, struct("*").alias("new")), key, "full"
    )
    diff_exprs = ", ".join(
        f"IF(old != new AND NOT old.{name} <=> new.{name}, '{name}', NULL)"
        for name in sorted(old_df.columns)
    )
    return joined.where("NOT old <=> new").selectExpr(
        f"'{table.name}' AS tabela",
        f"{key} AS id",
        "CASE WHEN old IS NULL THEN 'ausente' WHEN new IS NULL THEN 'excedente' ELSE 'divergente' END AS situacao",
        f"array_compact(array({diff_exprs})) AS colunas",
    )
