"""Data freshness metrics for each company's extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff

from yardstar.functions.time import truncate_to_day, truncate_to_month
from yardstar.model.operational import RENTALS, RESERVATIONS
from yardstar.operators.versions import VERSION_COLUMNS, earliest_per_key
from yardstar.sources.extracts import Source, resolve_extracts


def extract_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Count reservations, pickups and returns by days until first extraction, per company and extraction month.

    A nightly extract includes an event on the same day or the next. Late-arriving events show how long
    the warehouse's figures for a period keep changing, and which company causes the delay.
    """
    extracts = resolve_extracts(spark, source)
    reservation_events = extracts.all(RESERVATIONS).selectExpr(
        "reserva_id", *VERSION_COLUMNS, "'reserva'", "criado_em"
    )
    rental_events = extracts.all(RENTALS).selectExpr(
        "locacao_id AS id",
        *VERSION_COLUMNS,
        "stack(2, 'retirada', retirada_real, 'devolucao', devolucao_real) AS (evento, time)",
    )
    delay_days = datediff(truncate_to_day("extraido_em"), truncate_to_day("time"))
    return (
        earliest_per_key(
            rental_events.union(reservation_events).dropna(),
            "empresa_id",
            "evento",
            "id",
        )
        .groupBy("empresa_id", "evento", truncate_to_month("extraido_em").alias("mes"))
        .agg(
            count("*").alias("eventos"),
            count_if(delay_days < 0).alias("no_futuro"),
            count_if(delay_days.between(0, 1)).alias("em_dia"),
            count_if(delay_days.between(2, 7)).alias("ate_7_dias"),
            count_if(delay_days > 7).alias("acima_7_dias"),
            F.max(delay_days).alias("maior_atraso_dias"),
        )
    )
