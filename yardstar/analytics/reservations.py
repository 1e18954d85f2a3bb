"""Reservation analytics: conversion and peak concurrent demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
)

from yardstar.functions.rules import first_true_condition
from yardstar.functions.time import (
    SECONDS_PER_DAY,
    timestamp_ntz_literal,
    truncate_to_month,
    seconds_between,
)
from yardstar.model.operational import RENTALS, RESERVATIONS
from yardstar.operators.intervals import compute_running_total
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.extracts import Source, resolve_extracts


def reservation_conversion(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return reservation counts by outcome and average booking lead time in days, per yard and month."""
    extracts = resolve_extracts(spark, source, settings)
    rental_counts_df = (
        extracts.latest(RENTALS).groupBy("reserva_id").agg(count("*").alias("rentals"))
    )
    outcome_conditions = {
        "convertidas": isnotnull("rentals"),
        "canceladas": col("situacao_reserva") == "Cancelada",
        "nao_retiradas": col("retirada_prevista")
        < timestamp_ntz_literal(settings.as_of),
        "futuras": lit(True),
    }
    total_lead_days = (
        F.sum(seconds_between("criado_em", "retirada_prevista")).cast("double")
        / SECONDS_PER_DAY
    )
    return (
        extracts.latest(RESERVATIONS)
        .dropna(subset=["retirada_prevista", "patio_retirada_id"])
        .join(rental_counts_df, "reserva_id", "left")
        .withColumn("outcome", first_true_condition(outcome_conditions))
        .groupBy(
            "patio_retirada_id", truncate_to_month("retirada_prevista").alias("mes")
        )
        .agg(
            count("*").alias("reservas"),
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in outcome_conditions
            ),
            try_divide(total_lead_days, count("criado_em")).alias(
                "antecedencia_media_dias"
            ),
        )
    )


def peak_reserved_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Return peak concurrent reservations per yard, company and vehicle group, and when the peak first occurs."""
    group_cols = ["patio_retirada_id", "empresa_id", "grupo_id"]
    reservations_df = (
        resolve_extracts(spark, source).latest(RESERVATIONS).dropna(subset=group_cols)
    )
    valid_df = reservations_df.where(
        "NOT situacao_reserva <=> 'Cancelada' AND devolucao_prevista > retirada_prevista"
    )
    changes_df = valid_df.selectExpr(
        *group_cols,
        "stack(2, retirada_prevista, 1, devolucao_prevista, -1) AS (instant, change)",
    )
    return (
        compute_running_total(changes_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("rises").alias("reservas"),
            F.max("level").alias("pico"),
            min_by("instant", struct(-col("level"), "instant")).alias("inicio_pico"),
        )
    )
