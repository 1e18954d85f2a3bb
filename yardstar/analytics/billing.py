"""Billing analytics: reconciliation, receivables aging and extra cover uptake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from yardstar.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_or_zero,
    sum_money,
    percent_of,
)
from yardstar.functions.rules import first_true_condition
from yardstar.model.operational import CHARGES, RENTALS
from yardstar.operators.frames import spill
from yardstar.operators.lookup import Lookup, join_lookups
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.extracts import Source, resolve_extracts


def billing_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return rentals whose final amount does not match their charges, and charged rental IDs that do not exist."""
    extracts = resolve_extracts(spark, source)
    rentals_df = extracts.latest(RENTALS).withColumn("exists", lit(True))
    charge_totals_df = (
        extracts.latest(CHARGES)
        .where(isnotnull("locacao_id"))
        .groupBy("locacao_id")
        .agg(count("*").alias("charges"), F.sum("valor").alias("charged"))
    )
    total_charged = money_or_zero("charged")
    difference = (total_charged - col("valor_final")).cast(MONEY_TOTAL_TYPE)
    mismatch_reason = first_true_condition(
        {
            "sem_locacao": isnull("exists"),
            "sem_valor_final": isnotnull("devolucao_real") & isnull("valor_final"),
            "sem_cobranca": isnotnull("valor_final") & isnull("charges"),
            "divergente": difference != 0,
        }
    )
    reconciliation_df = rentals_df.join(charge_totals_df, "locacao_id", "full").select(
        "locacao_id",
        mismatch_reason.alias("motivo"),
        zeroifnull("charges").alias("cobrancas"),
        total_charged.alias("valor_cobrado"),
        "valor_final",
        difference.alias("diferenca"),
    )
    return reconciliation_df.where(isnotnull("motivo"))


def receivables_aging(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum unpaid charges by company, customer and aging bucket. The customer is null if no rental matches."""
    extracts = resolve_extracts(spark, source, settings)
    charges_df = extracts.latest(CHARGES).dropna(subset=["valor", "vencimento"])
    unpaid_df = charges_df.where(col("status_pago").isin("Pendente", "Atrasado"))
    customer_lookup = Lookup(
        extracts.latest(RENTALS).select("locacao_id", "cliente_id"), RENTALS.key
    )
    age = datediff(lit(settings.as_of.date()), "vencimento")
    buckets = {
        "a_vencer": age <= 0,
        "ate_30": age.between(1, 30),
        "ate_90": age.between(31, 90),
        "acima_90": age > 90,
    }
    bucket_totals = (
        sum_money(when(in_bucket, col("valor"))).alias(name)
        for name, in_bucket in buckets.items()
    )
    return (
        join_lookups(
            unpaid_df,
            customer_lookup,
            spread_by=CHARGES.key,
            probe=extracts.all(CHARGES),
        )
        .groupBy("empresa_id", "cliente_id")
        .agg(count("*").alias("cobrancas"), *bucket_totals)
    )


def extra_cover_uptake(spark: SparkSession, source: Source) -> DataFrame:
    """Count rentals by company and extra cover. Cover names are trimmed, lowercased and deduplicated per rental."""
    covers_sql = "transform(split(coalesce(protecoes_extras, ''), ';'), cover -> lower(trim(cover)))"
    # Add an empty-string sentinel to every rental to compute company totals in the same aggregation.
    cover = expr(f"explode(array_union({covers_sql}, array(''))) AS protecao")
    grouped = (
        resolve_extracts(spark, source)
        .latest(RENTALS)
        .select("empresa_id", cover)
        .groupBy("empresa_id", "protecao")
    )
    counts_df = spill(grouped.agg(count("*").alias("locacoes")))
    totals_lookup = Lookup(
        counts_df.where("protecao = ''").selectExpr("empresa_id", "locacoes AS total"),
        ["empresa_id"],
    )
    uptake_df = join_lookups(
        counts_df.where("protecao != ''"), totals_lookup, spread_by=["protecao"]
    )
    return uptake_df.select(
        *counts_df.columns, percent_of("locacoes", "total").alias("percentual")
    )
