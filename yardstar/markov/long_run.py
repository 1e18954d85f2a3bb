"""Long-run analysis of the chain: communicating classes, stationary distribution and hitting times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    first,
    lit,
    max_by,
    struct,
)

from yardstar.markov import chain
from yardstar.model.operational import YARDS
from yardstar.operators.frames import spill
from yardstar.operators.matrix import solve_fixed_point
from yardstar.plans.star import resolve_star
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.extracts import Source, resolve_extracts


def yard_communicating_classes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each yard's communicating class. A class is closed (`fechada`) if no movement leaves it."""
    counts = chain.count_transitions(resolve_star(spark, source, settings))
    state_classes = chain.find_communicating_classes(counts)
    cross_class = (
        counts.join(state_classes, "i")
        .join(state_classes.toDF("j", "entered"), "j")
        .where("classe != entered")
    )
    exit_counts = cross_class.groupBy("classe").agg(count("*").alias("exits"))
    sizes = (
        state_classes.groupBy("classe")
        .agg(count("*").alias("tamanho"))
        .join(exit_counts, "classe", "left")
    )
    return state_classes.join(sizes, "classe").selectExpr(
        "i AS patio_id", "classe", "tamanho", "exits IS NULL AS fechada"
    )


def markov_stationary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the fleet's stationary distribution over the largest class, assuming only rentals move vehicles.

    A yard's share is proportional to its expected visits between two visits to any reference yard. This
    also holds for periodic chains, where power iteration would not converge. Using the busiest yard as
    the reference keeps the linear system well conditioned.
    """
    core = chain.get_core_transitions(
        chain.count_transitions(resolve_star(spark, source, settings))
    )
    busiest_yard = lit(core.agg(max_by("i", struct("departures", "i"))).first()[0])
    transposed = core.selectExpr("j AS i", "i AS j", "value")
    first_step = transposed.where(col("j") == busiest_yard).drop("j")
    visits = solve_fixed_point(transposed.where(col("j") != busiest_yard), first_step)
    share = col("value") / visits.agg(F.sum("value")).scalar()
    departures = core.groupBy("i").agg(first("departures").alias("saidas"))
    return visits.join(departures, "i").select(
        col("i").alias("patio_id"), "saidas", share.alias("participacao")
    )


def expected_moves_to_company(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the expected hitting time, in rentals, from each core yard to each company's set of yards."""
    extracts = resolve_extracts(spark, source, settings)
    core = chain.get_core_transitions(
        chain.count_transitions(resolve_star(spark, extracts, settings))
    )
    owners = extracts.latest(YARDS).selectExpr("patio_id AS i", "empresa_id AS owner")
    with_owners = spill(
        core.join(owners, "i").join(owners.toDF("j", "next_owner"), "j")
    )
    # Solve one linear system per company, all at once, treating that company's yards as absorbing states.
    per_company = with_owners.withColumn(
        "companies", with_owners.agg(collect_set("owner")).scalar()
    )
    per_company = per_company.withColumn("empresa_id", explode("companies"))
    transient = per_company.where("owner != empresa_id AND next_owner != empresa_id")
    first_step = per_company.selectExpr(
        "empresa_id", "i", "double(owner != empresa_id) AS value"
    ).distinct()
    hitting_times = solve_fixed_point(
        transient.select("empresa_id", "i", "j", "value"), first_step, by=["empresa_id"]
    )
    return hitting_times.selectExpr(
        "i AS patio_id", "empresa_id", "value AS movimentos_esperados"
    )
