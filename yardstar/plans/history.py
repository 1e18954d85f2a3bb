"""SCD Type 2 history, preserving the values that the customer dimension overwrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, zeroifnull

from yardstar.model.operational import CUSTOMERS
from yardstar.operators.ordered import (
    with_window_aggregates,
    next_non_null,
    previous_non_null,
    sum_before,
)
from yardstar.sources.extracts import Source, resolve_extracts
from yardstar.sources.warehouse import Warehouse

TRACKED_COLUMNS = (
    "nome_completo",
    "cpf_cnpj",
    "tipo_pessoa",
    "email",
    "telefone",
    "endereco_cidade",
    "endereco_estado",
)


def versions(
    df: DataFrame, key: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions by collapsing an entity's consecutive extracts with identical tracked values.

    A version is valid from its first extraction time until the start of the next version, exclusive.
    """
    snapshots = df.select(*key, "extraido_em", *tracked_cols).distinct()
    snapshots = snapshots.select(
        *key,
        col("extraido_em").alias("inicio_validade"),
        struct(*tracked_cols).alias("state"),
    )
    with_previous = with_window_aggregates(
        snapshots, key, ["inicio_validade"], before=previous_non_null("state")
    )
    changes = (
        with_previous.where(~col("state").eqNullSafe(col("before")))
        .drop("before")
        .withColumn("one", lit(1))
    )
    with_validity = with_window_aggregates(
        changes,
        key,
        ["inicio_validade"],
        earlier=sum_before("one"),
        fim_validade=next_non_null("inicio_validade"),
    )
    version_number = (zeroifnull("earlier") + 1).cast("int")
    return with_validity.select(
        *key,
        version_number.alias("versao"),
        "state.*",
        "inicio_validade",
        "fim_validade",
    )


def customer_history(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Save and return each company's customer history, with one version and validity period per change."""
    history = versions(
        resolve_extracts(spark, source).all(CUSTOMERS),
        ["empresa_id", "cliente_id"],
        TRACKED_COLUMNS,
    )
    return Warehouse(spark, root).save("dw.historico_cliente", history)
