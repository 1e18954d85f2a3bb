"""Anomaly detection for rentals that pass validation but are outliers within their peer group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    greatest,
    lit,
    log,
    percentile_approx,
    struct,
    transform,
    when,
)

from yardstar.functions.time import days_between
from yardstar.learning.examples import build_person_type_lookup
from yardstar.model.operational import GROUPS, RENTALS, VEHICLES
from yardstar.operators.frames import spill, with_accurate_size_stats
from yardstar.operators.lookup import Lookup, role_lookup, join_lookups
from yardstar.sources.extracts import Source, resolve_extracts

# Log-scale measures computed for each rental: quoted price, billed amount and duration.
MEASURES = ("preco", "cobranca", "duracao")
# Pseudo-counts, in rentals, for shrinking baselines towards their priors. Tails need far more data than medians.
MEDIAN_PRIOR_WEIGHT = 5
TAIL_PRIOR_WEIGHT = 200
# The fraction of peers in each tail, and the corresponding standard normal z-score.
TAIL_PROBABILITY = 0.025
TAIL_Z_SCORE = 1.96
QUARTILE_Z_SCORE = 0.6745
# Floor on the spread, so a difference of a few percent is not flagged when nearly all peers are identical.
MIN_SPREAD = 0.15
# A route is rare below this share of its origin's trips. The share is smoothed with PRIOR_TRIPS
# pseudo-counts that follow the network-wide destination distribution.
RARE_ROUTE_THRESHOLD = 0.001
PRIOR_TRIPS = 10


def detect_unusual_rentals(
    spark: SparkSession, source: Source, deviations: float = 4.0
) -> DataFrame:
    """Return valid rentals with an anomalous price, billed amount, duration or route, highest score first.

    The ratio of quoted daily price to group rate, the ratio of bill to quote, and the duration are each
    compared with the peer group median (same vehicle group and customer type). Medians and percentiles
    prevent outlier masking. The smaller the peer group, the more its baselines shrink towards the
    fleet-wide ones. Unknown customers or vehicles form their own category, and a missing rate only
    skips the price check. `pontuacao` is the highest score across reasons, scaled so the threshold is 1,
    and `motivos` lists every reason that reaches its threshold.
    """
    extracts = resolve_extracts(spark, source)
    group_lookup = role_lookup(
        "grupo", extracts.latest(GROUPS), grupo_id="grupo_id", empresa_id="empresa_id"
    )
    vehicles = join_lookups(
        extracts.latest(VEHICLES), group_lookup, spread_by=VEHICLES.key
    )
    vehicle_lookup = Lookup(vehicles.select(*VEHICLES.key, "grupo"), VEHICLES.key)
    enriched_rentals = join_lookups(
        extracts.latest(RENTALS),
        build_person_type_lookup(extracts),
        vehicle_lookup,
        spread_by=RENTALS.key,
        probe=extracts.all(RENTALS),
    )
    rentals = spill(_compute_rental_measures(enriched_rentals))

    with_baselines = join_lookups(
        rentals,
        _compute_peer_baselines(rentals),
        _compute_route_shares(rentals),
        spread_by=RENTALS.key,
    )
    scores = {reason: _robust_z_score(reason) / deviations for reason in MEASURES}
    scores["rota"] = log(RARE_ROUTE_THRESHOLD, "route_share")
    reasons = concat_ws(
        ";", *(when(score >= 1, reason) for reason, score in scores.items())
    )
    scored_rentals = with_baselines.select(
        "locacao_id",
        "grupo_veiculo",
        "patio_retirada_id",
        "patio_devolucao_id",
        "valor_previsto",
        "valor_final",
        F.round("duracao_dias", 2).alias("duracao_dias"),
        greatest(*scores.values()).alias("pontuacao"),
        reasons.alias("motivos"),
    )
    return scored_rentals.where("pontuacao >= 1").orderBy(
        desc("pontuacao"), "locacao_id"
    )


def _compute_rental_measures(rentals: DataFrame) -> DataFrame:
    """Compute the log-scale measures for rentals that satisfy the not-null and time-order constraints."""
    valid_rentals = rentals.dropna(subset=RENTALS.required).where(
        "devolucao_prevista > retirada_real AND (devolucao_real IS NULL OR devolucao_real > retirada_real)"
    )
    planned_days, actual_days = (
        days_between("retirada_real", end)
        for end in ("devolucao_prevista", "devolucao_real")
    )
    features = valid_rentals.select(
        "locacao_id",
        col("grupo.nome_grupo").alias("grupo_veiculo"),
        struct("grupo.nome_grupo", (col("tipo_pessoa") == "J").alias("business")).alias(
            "peers"
        ),
        "patio_retirada_id",
        "patio_devolucao_id",
        "valor_previsto",
        "valor_final",
        coalesce(actual_days, planned_days).alias("duracao_dias"),
        col("grupo.tarifa_diaria_base").alias("rate"),
        greatest(planned_days, lit(1)).alias("days_quoted"),
        greatest(actual_days, planned_days, lit(1)).alias("days_billable"),
    )
    log_daily_quote = _log_money("valor_previsto") - log("days_quoted")
    log_daily_bill = _log_money("valor_final") - log("days_billable")
    return features.withColumns(
        {
            "preco": log_daily_quote - log("rate"),
            "cobranca": log_daily_bill - log_daily_quote,
            "duracao": log("duracao_dias"),
        }
    )


def _log_money(amount: str) -> Column:
    """Return the log of an amount, treating non-positive values as one cent, far below any real price."""
    return log(when(col(amount) <= 0, 0.01).otherwise(col(amount)))


def _compute_peer_baselines(rentals: DataFrame) -> Lookup:
    """Build a lookup of each peer group's median, lower spread and upper spread, as `usual_<measure>` arrays.

    Fleet-wide spreads shrink towards quartile estimates, since a small sample's tail quantile is the outlier itself.
    """
    probabilities = [TAIL_PROBABILITY, 0.25, 0.5, 0.75, 1 - TAIL_PROBABILITY]
    agg_exprs = [
        struct(
            count(measure).alias("size"),
            percentile_approx(measure, probabilities).alias("points"),
        ).alias(measure)
        for measure in MEASURES
    ]
    fleet_stats = rentals.agg(*agg_exprs).first()
    baselines = []
    for measure in MEASURES:
        sample_size = fleet_stats[measure].size
        quantiles = fleet_stats[measure].points or [0.0] * len(probabilities)
        quartile_prior = lit(
            [
                quantiles[2],
                (quantiles[2] - quantiles[1]) / QUARTILE_Z_SCORE,
                (quantiles[3] - quantiles[2]) / QUARTILE_Z_SCORE,
            ]
        )
        fleet_prior = _shrink_toward_prior(
            lit(sample_size), lit(quantiles), quartile_prior
        )
        baselines.append(
            _shrink_toward_prior(
                col(f"{measure}.size"), col(f"{measure}.points"), fleet_prior
            ).alias(f"usual_{measure}")
        )
    return Lookup(
        with_accurate_size_stats(
            rentals.groupBy("peers").agg(*agg_exprs).select("peers", *baselines)
        ),
        ["peers"],
    )


def _shrink_toward_prior(
    sample_size: Column, quantiles: Column, priors: Column
) -> Column:
    low = quantiles[0]
    median = quantiles[2]
    high = quantiles[4]
    estimates = array(
        median, (median - low) / TAIL_Z_SCORE, (high - median) / TAIL_Z_SCORE
    )
    prior_weights = lit([MEDIAN_PRIOR_WEIGHT, TAIL_PRIOR_WEIGHT, TAIL_PRIOR_WEIGHT])
    return transform(
        priors,
        lambda prior, i: prior
        + (estimates[i] - prior) * sample_size / (sample_size + prior_weights[i]),
    )


def _robust_z_score(measure: str) -> Column:
    """Return the absolute z-score using a separate spread on each side of the median, as extras skew bills upwards."""
    value, (median, lower_spread, upper_spread) = col(measure), (
        col(f"usual_{measure}")[index] for index in range(3)
    )
    return F.abs(value - median) / greatest(
        when(value < median, lower_spread).otherwise(upper_spread), lit(MIN_SPREAD)
    )


def _compute_route_shares(rentals: DataFrame) -> Lookup:
    """Build a lookup of each route's smoothed share of its origin's trips."""
    route_key = ["patio_retirada_id", "patio_devolucao_id"]
    trips = rentals.select(*route_key).dropna()
    departures, arrivals = (
        F.sum("count").over(Window.partitionBy(yard_col)) for yard_col in route_key
    )
    route_counts = (
        trips.groupBy(*route_key)
        .count()
        .withColumns({"departures": departures, "arrivals": arrivals})
    )
    destination_prior = col("arrivals") / trips.agg(count("*")).scalar()
    share = (col("count") + PRIOR_TRIPS * destination_prior) / (
        col("departures") + PRIOR_TRIPS
    )
    return Lookup(
        with_accurate_size_stats(
            route_counts.select(*route_key, share.alias("route_share"))
        ),
        route_key,
    )
