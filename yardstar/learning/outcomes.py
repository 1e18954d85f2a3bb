"""Late-return and cancellation prediction from features available at pickup or booking time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from yardstar.learning.examples import (
    log_days,
    split_train_test_by_time,
    with_person_type,
)
from yardstar.learning.risk import RiskModel
from yardstar.model.operational import RENTALS, RESERVATIONS
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.extracts import Source, resolve_extracts
from yardstar.sources.warehouse import Warehouse

PICKUP_FEATURES = {
    "business": "tipo_pessoa = 'J'",
    "planned_days": log_days("retirada_real", "devolucao_prevista"),
    "picked_up_at_weekend": "weekday(date(retirada_real)) >= 5",
    "due_at_weekend": "weekday(date(devolucao_prevista)) >= 5",
    "walk_in": "reserva_id IS NULL",
}

LATE_RETURN_MODEL = RiskModel(
    "late_return",
    "atrasou",
    "locacao_id",
    PICKUP_FEATURES,
    ["cliente_id", "patio_retirada_id"],
)

BOOKING_FEATURES = {
    "business": "tipo_pessoa = 'J'",
    "days_ahead": log_days("criado_em", "retirada_prevista"),
    "planned_days": log_days("retirada_prevista", "devolucao_prevista"),
    "starts_at_weekend": "weekday(date(retirada_prevista)) >= 5",
}

CANCELLATION_MODEL = RiskModel(
    "cancellation", "cancelada", "reserva_id", BOOKING_FEATURES, ["cliente_id"]
)


def _train_and_score(
    warehouse: Warehouse, model: RiskModel, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    warehouse.publish(*model.fit(warehouse, train_df))
    return model.score(warehouse, test_df).select(
        model.row_id, model.label, "probabilidade"
    )


def predict_late_return(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save a late-return model, and return predictions and labels for recent held-out rentals."""
    rentals = with_person_type(resolve_extracts(spark, source, settings), RENTALS)
    labeled_df = rentals.withColumn(
        "atrasou", col("devolucao_real") > col("devolucao_prevista")
    )
    train_df, test_df = split_train_test_by_time(
        labeled_df.where(isnotnull("atrasou")), "retirada_real", settings
    )
    return _train_and_score(
        Warehouse(spark, root), LATE_RETURN_MODEL, train_df, test_df
    )


def predict_reservation_cancellation(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save a cancellation model, and return predictions and labels for recent held-out reservations."""
    labeled_df = (
        with_person_type(resolve_extracts(spark, source, settings), RESERVATIONS)
        .dropna(subset=["criado_em", "devolucao_prevista"])
        .where(col("situacao_reserva").isin("Cancelada", "Concluída"))
        .withColumn("cancelada", col("situacao_reserva") == "Cancelada")
    )
    train_df, test_df = split_train_test_by_time(
        labeled_df, "retirada_prevista", settings
    )
    return _train_and_score(
        Warehouse(spark, root), CANCELLATION_MODEL, train_df, test_df
    )
