"""Approximate aggregations using fixed-size sketches, which each task builds before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from yardstar.functions.time import truncate_to_day, duration_days
from yardstar.model.operational import RENTALS
from yardstar.operators.frames import spill
from yardstar.sources.extracts import Source, resolve_extracts
from yardstar.sources.warehouse import Warehouse

# Log2 of the sketch sizes. The standard errors are about 0.8% (HLL) and 0.4% (theta).
HLL_PRECISION = 14
THETA_PRECISION = 16
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_customers(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Estimate distinct customers per pickup yard, by month and overall (`periodo` = 'total').

    Stores one HyperLogLog sketch per yard and month. Totals are computed by merging the stored
    sketches, and consumers can do the same for any other set of months or yards.
    """
    rentals = resolve_extracts(spark, source).latest(RENTALS)
    monthly_sketches = (
        rentals.dropna(subset=["patio_retirada_id", "retirada_real", "cliente_id"])
        .groupBy(
            "patio_retirada_id",
            date_format(truncate_to_day("retirada_real"), "yyyy-MM").alias("periodo"),
        )
        .agg(hll_sketch_agg("cliente_id", HLL_PRECISION).alias("resumo"))
    )
    stored_sketches = Warehouse(spark, root).save(
        "summaries.clientes_por_patio_e_mes", monthly_sketches
    )
    return (
        stored_sketches.withColumn("periodo", explode(array("periodo", lit("total"))))
        .groupBy("patio_retirada_id", "periodo")
        .agg(hll_sketch_estimate(hll_union_agg("resumo")).alias("clientes"))
    )


def approx_shared_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the customer union and intersection sizes for each pair of companies, using theta sketches."""
    rentals = (
        resolve_extracts(spark, source).all(RENTALS).where(isnotnull("cliente_id"))
    )
    sketches = spill(
        rentals.groupBy("empresa_id").agg(
            theta_sketch_agg("cliente_id", THETA_PRECISION).alias("ids")
        )
    )
    companies = sketches.agg(collect_list("empresa_id").alias("all"))
    pairs = (
        companies.selectExpr("explode(all) AS empresa_a", "all")
        .selectExpr(
            "empresa_a", "explode(filter(all, other -> other > empresa_a)) AS empresa_b"
        )
        .join(sketches.toDF("empresa_a", "a"), "empresa_a")
        .join(sketches.toDF("empresa_b", "b"), "empresa_b")
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", THETA_PRECISION))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return pairs.select(
        "empresa_a",
        "empresa_b",
        union_size.alias("uniao"),
        least(intersection_size, union_size).alias("comuns"),
    )


def approx_duration_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 duration, in days, of completed rentals per pickup yard."""
    rentals = resolve_extracts(spark, source).latest(RENTALS)
    duration = duration_days("retirada_real", "devolucao_real")
    yard_stats = (
        rentals.where(
            "patio_retirada_id IS NOT NULL AND devolucao_real > retirada_real"
        )
        .groupBy("patio_retirada_id")
        .agg(
            count("*").alias("locacoes"),
            percentile_approx(
                duration, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("lengths"),
        )
    )
    percentile_cols = (
        col("lengths")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return yard_stats.select("patio_retirada_id", "locacoes", *percentile_cols)


def approx_heavy_accounts(
    spark: SparkSession, source: Source, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: (customer, pickup yard) pairs with more than `share` of all rentals.

    A frequent-items sketch yields at most 1 / `share` candidates, with no false negatives. Only the
    candidates are counted individually, so the long tail of small accounts is never shuffled.
    """
    account_key = ["cliente_id", "patio_retirada_id"]
    rentals = (
        resolve_extracts(spark, source).latest(RENTALS).select(*account_key).dropna()
    )
    hashed = rentals.withColumn("hash", xxhash64(*account_key))
    candidates = hashed.freqItems(["hash"], share).selectExpr(
        "explode(hash_freqItems) AS hash", "true AS candidate"
    )
    # Group non-candidates under a single null key so they still count towards the total.
    group_cols = (when(col("candidate"), col(name)).alias(name) for name in account_key)
    flagged = hashed.join(broadcast(candidates), "hash", "left")
    counts = spill(flagged.groupBy(*group_cols).agg(count("*").alias("locacoes")))
    return counts.dropna().where(
        col("locacoes") >= counts.agg(F.sum("locacoes") * share).scalar()
    )
