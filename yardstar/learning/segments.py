"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    greatest,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from yardstar.functions.numbers import money_or_zero
from yardstar.functions.time import timestamp_ntz_literal
from yardstar.model.operational import RENTALS
from yardstar.operators.frames import spill_and_aggregate
from yardstar.session import map_concurrently
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.extracts import Source, resolve_extracts

RFM_FEATURES = ("recencia_dias", "locacoes", "gasto")
# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def segment_customers(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    segments: int = 5,
) -> DataFrame:
    """Return the RFM metrics and segment of each customer with at least one rental.

    K-means runs on the log-transformed, standardised metrics. Segments are numbered by ascending spend.
    """
    rentals_df = resolve_extracts(spark, source, settings).latest(RENTALS)
    rfm_df = (
        rentals_df.where(
            isnotnull("cliente_id")
            & (col("retirada_real") < timestamp_ntz_literal(settings.as_of))
        )
        .groupBy("cliente_id")
        .agg(
            datediff(
                lit(settings.as_of.date()), F.max("retirada_real").cast("date")
            ).alias("recencia_dias"),
            count("*").alias("locacoes"),
            money_or_zero(greatest(F.sum("valor_final"), lit(0))).alias("gasto"),
        )
    )
    log_features = [log1p(feature) for feature in RFM_FEATURES]
    stats_expr = struct(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    )
    customers_df, stats = spill_and_aggregate(rfm_df, stats_expr)
    if not any(stddev for _, stddev in stats):
        return customers_df.withColumn("segmento", lit(0))

    scaled_features = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    )
    features_df = customers_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    models = map_concurrently(
        spark,
        lambda seed: KMeans(k=segments, seed=seed, maxIter=40, tol=0.01).fit(
            features_df
        ),
        SEEDS,
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = (array_position(lit(clusters_by_spend), col("prediction")) - 1).cast(
        "int"
    )
    return best_model.transform(features_df).select(
        *customers_df.columns, segment.alias("segmento")
    )
