"""Markov chain construction. States are the yards that appear in movements, and one step is one rental.

The movement fact table is aggregated once to a count per pair of yards. All analyses run as Spark
joins on those counts, so their cost does not grow with the number of rentals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, desc, explode

from yardstar.model.star import FACT_MOVEMENT
from yardstar.operators.frames import spill
from yardstar.operators.matrix import find_reachable_pairs
from yardstar.plans.context import StarSchema


def get_movements(star: StarSchema, *roles: str) -> DataFrame:
    """Return movements with the requested dimension roles, origin yard id `i` and destination yard id `j`."""
    movements = star.table(FACT_MOVEMENT, "patio_origem", "patio_destino", *roles)
    return movements.selectExpr(
        "*", "patio_origem.patio_id_oltp AS i", "patio_destino.patio_id_oltp AS j"
    )


def count_transitions(star: StarSchema) -> DataFrame:
    """Count the movements from each yard id `i` to each yard id `j`, as `moves`."""
    return spill(get_movements(star).groupBy("i", "j").agg(count("*").alias("moves")))


def get_states(counts: DataFrame) -> DataFrame:
    return counts.select(explode(array("i", "j")).alias("i")).distinct()


def _build_transition_matrix(counts: DataFrame, states: DataFrame) -> DataFrame:
    """Compute each transition probability, `value`, as a fraction of the origin's `departures`.

    A yard with no departures becomes an absorbing state.
    """
    with_self_loops = counts.select("i", "j", "moves").union(
        states.selectExpr("i", "i", "0L")
    )
    totals = with_self_loops.withColumn(
        "departures", F.sum("moves").over(Window.partitionBy("i"))
    )
    probabilities = totals.selectExpr(
        "i", "j", "IF(departures = 0, 1D, moves / departures) AS value", "departures"
    )
    return probabilities.where("value > 0")


def transitions(counts: DataFrame) -> DataFrame:
    """Return the one-step transition matrix of the full chain."""
    return _build_transition_matrix(counts, get_states(counts)).drop("departures")


def find_communicating_classes(counts: DataFrame) -> DataFrame:
    """Label each state `i` with its communicating class, `classe`: the lowest mutually reachable yard id."""
    reachable_pairs = find_reachable_pairs(counts)
    mutual_pairs = reachable_pairs.join(
        reachable_pairs.toDF("j", "i"), ["i", "j"], "left_semi"
    )
    return spill(mutual_pairs.groupBy("i").agg(F.min("j").alias("classe")))


def get_core_transitions(counts: DataFrame) -> DataFrame:
    """Return the transition matrix and `departures` within the core, the largest communicating class.

    Ties in class size are broken by the lowest yard id.
    """
    state_classes = find_communicating_classes(counts)
    largest_class = (
        state_classes.groupBy("classe")
        .count()
        .orderBy(desc("count"), "classe")
        .limit(1)
    )
    core_states = state_classes.join(largest_class, "classe", "left_semi").select("i")
    core_counts = counts.join(core_states, "i", "left_semi").join(
        core_states.toDF("j"), "j", "left_semi"
    )
    return spill(_build_transition_matrix(core_counts, core_states))
