"""Vehicle group recommendations for customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    first,
    inline,
    lit,
    posexplode,
    struct,
)

from yardstar.learning.examples import split_train_test_by_time
from yardstar.model.operational import CUSTOMERS, GROUPS, RESERVATIONS
from yardstar.operators.frames import spill, union_all, with_accurate_size_stats
from yardstar.operators.lookup import Lookup, role_lookup, join_lookups
from yardstar.operators.versions import top_per_key
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.extracts import Source, resolve_extracts

# Weight of similar customers' preferences, expressed as a number of the customer's own reservations.
PEER_RESERVATIONS = 2.0
# Kept small so that global popularity only acts as a fallback for unfilled recommendation slots.
POPULARITY_WEIGHT = 0.001


def recommend_vehicle_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, count: int = 3
) -> DataFrame:
    """Return the top `count` vehicle groups that each customer is most likely to reserve next.

    The most recent months are held out of training. A group's score is the customer's reservation
    count for it, plus its weighted share of the non-favourite choices of customers with the same
    favourite group. Each of those customers counts once per group, regardless of reservation volume.
    """
    extracts = resolve_extracts(spark, source, settings)
    train_df, _ = split_train_test_by_time(
        extracts.latest(RESERVATIONS), "criado_em", settings
    )
    group_lookup = role_lookup(
        "grupo", extracts.latest(GROUPS), grupo_id="grupo_id", empresa_id="empresa_id"
    )
    reservations_df = join_lookups(
        train_df, group_lookup, spread_by=RESERVATIONS.key
    ).selectExpr("cliente_id", "grupo.nome_grupo AS name")
    counts_df = (
        reservations_df.dropna()
        .groupBy("cliente_id", "name")
        .agg(F.count("*").cast("double").alias("score"))
    )
    preference_window = Window.partitionBy("cliente_id").orderBy(desc("score"), "name")
    preferences_df = spill(
        counts_df.withColumn("favourite", first("name").over(preference_window))
    )

    customers_df = preferences_df.where("name = favourite").select(
        "cliente_id", "favourite"
    )
    suggestions_df = join_lookups(
        customers_df,
        _build_group_recommendations(preferences_df, count),
        spread_by=CUSTOMERS.key,
    )
    candidates_df = union_all(
        [preferences_df, suggestions_df.select("cliente_id", inline("suggestions"))]
    )
    scores_df = candidates_df.groupBy("cliente_id", "name").agg(
        F.sum("score").alias("score")
    )
    top_groups_df = top_per_key(
        scores_df, CUSTOMERS.key, ["score DESC", "name"], count, "posicao"
    )
    return top_groups_df.selectExpr("cliente_id", "posicao", "name AS grupo_veiculo")


def _build_group_recommendations(preferences_df: DataFrame, count: int) -> Lookup:
    """Build a lookup from each favourite group to a short list of scored candidate groups."""
    peer_counts_df = (
        preferences_df.where("name != favourite").groupBy("favourite", "name").count()
    )
    peer_share = col("count") / F.sum("count").over(Window.partitionBy("favourite"))
    peer_scores_df = peer_counts_df.select(
        "favourite", "name", (peer_share * PEER_RESERVATIONS).alias("score")
    )

    popular_groups = [
        row.name
        for row in preferences_df.groupBy("name")
        .count()
        .orderBy(desc("count"), "name")
        .take(count)
    ]
    ranked_groups = posexplode(lit(popular_groups).cast("array<string>")).alias(
        "index", "name"
    )
    fallback_df = (
        preferences_df.select("favourite").distinct().select("favourite", ranked_groups)
    )
    popularity_scores_df = fallback_df.select(
        "favourite", "name", (POPULARITY_WEIGHT / (col("index") + 1)).alias("score")
    )

    scores_df = (
        peer_scores_df.union(popularity_scores_df)
        .groupBy("favourite", "name")
        .agg(F.sum("score").alias("score"))
    )
    suggestions_df = scores_df.groupBy("favourite").agg(
        collect_list(struct("name", "score")).alias("suggestions")
    )
    return Lookup(with_accurate_size_stats(suggestions_df), ["favourite"])
