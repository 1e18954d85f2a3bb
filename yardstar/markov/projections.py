"""Forecasts of vehicle locations after a given number of rentals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, expr, max_by, posexplode, struct

from yardstar.markov import chain
from yardstar.operators.frames import is_small, spill, union_all
from yardstar.operators.matrix import multiply
from yardstar.plans.star import resolve_star
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.extracts import Source


def markov_n_step(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    steps: Sequence[int] = (2, 4, 12),
) -> DataFrame:
    """Compute the n-step transition probabilities between yards for each number of rentals in `steps`."""
    if min(steps) < 1:
        raise ValueError("A projection needs at least one step")
    transition_matrix = spill(
        chain.transitions(
            chain.count_transitions(resolve_star(spark, source, settings))
        )
    )

    @cache
    def matrix_power(exponent: int) -> DataFrame:
        if exponent == 1:
            return transition_matrix
        power_of_two = 2 ** ((exponent - 1).bit_length() - 1)
        return spill(
            multiply(matrix_power(power_of_two), matrix_power(exponent - power_of_two))
        )

    columns = (
        "i AS patio_origem_id",
        "j AS patio_destino_id",
        "value AS probabilidade",
    )
    return union_all(
        matrix_power(num_steps).selectExpr(f"{num_steps} AS passos", *columns)
        for num_steps in steps
    )


def fleet_distribution_forecast(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, steps: int = 12
) -> DataFrame:
    """Forecast the expected number of vehicles at each yard after each of the next `steps` rentals.

    Each vehicle starts at the destination of its latest movement. The fleet size is constant across steps.
    """
    movements = chain.get_movements(
        resolve_star(spark, source, settings), "veiculo", "tempo_devolucao"
    )
    recency = struct("tempo_devolucao.data_completa", "locacao_id_oltp")
    latest_yards = movements.groupBy("veiculo.veiculo_id_oltp").agg(
        max_by("j", recency).alias("j")
    )
    # Count movements and vehicles in one plan to reuse the rentals shuffle. Vehicle rows have a null origin.
    totals = spill(
        union_all([movements.select("i", "j"), latest_yards])
        .groupBy("i", "j")
        .agg(count("*").alias("moves"))
    )
    counts = totals.where("i IS NOT NULL")
    fleet = totals.where("i IS NULL").selectExpr("j", "double(moves) AS start")
    initial_distribution = (
        chain.get_states(counts).toDF("j").join(fleet, "j", "left").fillna(0)
    )
    arrivals = spill(
        chain.transitions(counts).join(initial_distribution, "j", "right")
    ).repartition("j")
    use_broadcast = is_small(arrivals)

    # Each step maps a yard's [v0, v1, ...] to [v0, v0 P, v1 P, ...], so a single linear plan yields all steps.
    inflows_sql = ", ".join(
        f"zeroifnull(sum(get(expected, {step}) * value))" for step in range(steps)
    )
    forecast = initial_distribution.selectExpr("j AS i", "array(start) AS expected")
    for _ in range(steps):
        by_destination = arrivals.join(
            broadcast(forecast) if use_broadcast else forecast, "i", "left"
        ).groupBy("j")
        forecast = by_destination.agg(expr(f"array(first(start), {inflows_sql})")).toDF(
            "i", "expected"
        )
    by_step = forecast.select("i", posexplode("expected"))
    return by_step.selectExpr(
        "pos AS passo", "i AS patio_id", "col AS veiculos_esperados"
    )
