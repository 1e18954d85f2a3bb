"""Return yard prediction for rentals.

A plain transition matrix assigns the same probabilities to every rental from a yard. Here, logistic
regression estimates the probability that each rental is one-way, and that probability is distributed
across destinations according to the pickup yard's historical one-way routes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from yardstar.learning.examples import split_train_test_by_time, with_person_type
from yardstar.learning.outcomes import PICKUP_FEATURES
from yardstar.learning.risk import RiskModel
from yardstar.model.operational import RENTALS
from yardstar.operators.lookup import Lookup, join_lookups
from yardstar.operators.versions import top_per_key
from yardstar.session import run_concurrently
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.extracts import Source, resolve_extracts
from yardstar.sources.warehouse import Warehouse

ONE_WAY_MODEL = RiskModel(
    "one_way",
    "one_way",
    "locacao_id",
    PICKUP_FEATURES,
    ["cliente_id", "patio_retirada_id"],
)
ROUTES_TABLE = "models.routes"
TOP_K = 3
# Each yard's route counts are smoothed with this many pseudo-trips to the most popular yards overall.
PRIOR_TRIPS = 5


def train(warehouse: Warehouse, returned_df: DataFrame) -> None:
    """Train the model on returned rentals and publish it to the warehouse."""
    labelled_df = returned_df.withColumn(
        "one_way", col("patio_devolucao_id") != col("patio_retirada_id")
    )
    routes_df = returned_df.groupBy(
        "patio_retirada_id", col("patio_devolucao_id").alias("patio_id")
    ).count()
    model_versions, routes_version = run_concurrently(
        warehouse.spark,
        lambda: ONE_WAY_MODEL.fit(warehouse, labelled_df),
        lambda: warehouse.write(ROUTES_TABLE, routes_df),
    )
    warehouse.publish(*model_versions, routes_version)


def score(warehouse: Warehouse, rentals_df: DataFrame) -> DataFrame:
    """Predict each rental's `TOP_K` return yards with the stored model, ranked by descending probability."""
    routes_df = warehouse.read(ROUTES_TABLE)
    popular_yards = _get_top_return_yards(routes_df)
    scored_df = join_lookups(
        ONE_WAY_MODEL.score(warehouse, rentals_df),
        _rank_destinations(routes_df, popular_yards),
        spread_by=RENTALS.key,
    )
    one_way_probability = col("probabilidade")
    pickup_yard = col("patio_retirada_id")

    def make_prediction(probability: Column, yard: Column) -> Column:
        return struct(probability.alias("probabilidade"), yard.alias("patio_id"))

    destinations = coalesce(
        "destinations",
        F.filter(popular_yards, lambda yard: yard["patio_id"] != pickup_yard),
    )
    predictions = array_append(
        transform(
            destinations,
            lambda yard: make_prediction(
                one_way_probability * yard["share"], yard["patio_id"]
            ),
        ),
        make_prediction(1 - one_way_probability, pickup_yard),
    )
    top_predictions = posexplode(
        F.slice(sort_array(predictions, asc=False), 1, TOP_K)
    ).alias("index", "guess")
    return scored_df.select("locacao_id", top_predictions).selectExpr(
        "locacao_id", "index + 1 AS posicao", "guess.patio_id", "guess.probabilidade"
    )


def _get_top_return_yards(routes_df: DataFrame) -> Column:
    """Return an array literal of the most common return yards and their shares of all returns."""
    returns_df = routes_df.groupBy("patio_id").agg(F.sum("count").alias("returns"))
    share = col("returns") / (routes_df.agg(F.sum("count")).scalar() + 1)
    top_rows = (
        returns_df.select(share.alias("share"), "patio_id")
        .orderBy(desc("share"), "patio_id")
        .take(TOP_K + 1)
    )
    yards = (
        struct(lit(row.share), lit(row.patio_id).cast("bigint")) for row in top_rows
    )
    return array(*yards).cast("array<struct<share: double, patio_id: bigint>>")


def _rank_destinations(routes_df: DataFrame, popular_yards: Column) -> Lookup:
    """Build a lookup of the most likely one-way destinations for each known pickup yard."""
    prior_df = (
        routes_df.select("patio_retirada_id")
        .distinct()
        .select("patio_retirada_id", inline(popular_yards))
    )
    trips_df = routes_df.union(
        prior_df.select("patio_retirada_id", "patio_id", col("share") * PRIOR_TRIPS)
    )
    smoothed_df = (
        trips_df.where("patio_id != patio_retirada_id")
        .groupBy("patio_retirada_id", "patio_id")
        .sum("count")
    )
    smoothed_df = smoothed_df.toDF("patio_retirada_id", "patio_id", "trips")
    # Add one to the denominator to reserve probability mass for unseen routes.
    share = col("trips") / (
        F.sum("trips").over(Window.partitionBy("patio_retirada_id")) + 1
    )
    shares_df = smoothed_df.withColumn("share", share)
    top_routes_df = top_per_key(
        shares_df, ["patio_retirada_id"], ["share DESC", "patio_id"], TOP_K, "position"
    )
    destinations_df = top_routes_df.groupBy("patio_retirada_id").agg(
        collect_list(struct("share", "patio_id")).alias("destinations")
    )
    return Lookup(destinations_df, ["patio_retirada_id"])


def predict_return_yard(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and store the model, then predict the top three return yards per rental in the holdout months."""
    rentals_df = with_person_type(resolve_extracts(spark, source, settings), RENTALS)
    returned_df = rentals_df.dropna(
        subset=["patio_retirada_id", "patio_devolucao_id", "devolucao_real"]
    )
    train_df, test_df = split_train_test_by_time(returned_df, "retirada_real", settings)
    warehouse = Warehouse(spark, root)
    train(warehouse, train_df)
    return score(warehouse, test_df)
