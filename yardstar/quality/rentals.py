"""Business rule checks for invalid rentals that the schema constraints do not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from yardstar.functions.time import truncate_to_day, timestamp_ntz_literal
from yardstar.model.operational import DRIVERS, RENTALS
from yardstar.operators.intervals import find_overlapping_pairs
from yardstar.operators.ordered import as_of_join
from yardstar.operators.versions import VERSION_COLUMNS
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.extracts import Source, resolve_extracts


def overlapping_rentals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find pairs of overlapping rentals of the same vehicle. Open rentals are treated as ending at `as_of`."""
    rentals = resolve_extracts(spark, source, settings).latest(RENTALS)
    intervals = rentals.select(
        "veiculo_id",
        "locacao_id",
        col("retirada_real").alias("inicio"),
        coalesce("devolucao_real", timestamp_ntz_literal(settings.as_of)).alias("fim"),
    ).where("veiculo_id IS NOT NULL AND fim > inicio")
    return find_overlapping_pairs(intervals, ["veiculo_id"], "locacao_id").selectExpr(
        "least(earlier.locacao_id, later.locacao_id) AS locacao_a",
        "greatest(earlier.locacao_id, later.locacao_id) AS locacao_b",
        "veiculo_id",
        "later.inicio",
        "least(earlier.fim, later.fim) AS fim",
    )


def expired_licence_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Find rentals where the driver's licence, as of pickup, expires before the planned return date.

    Renewals extracted after the pickup are ignored, since they were not on file at the time.
    """
    extracts = resolve_extracts(spark, source)
    rentals = extracts.latest(RENTALS).select(
        "locacao_id", "motorista_id", "retirada_real", "devolucao_prevista"
    )
    rentals_with_licence = as_of_join(
        rentals.dropna(),
        extracts.all(DRIVERS)
        .select("motorista_id", *VERSION_COLUMNS, "cnh_validade")
        .distinct(),
        on=["motorista_id"],
        at="retirada_real",
        since=VERSION_COLUMNS,
        row_id="locacao_id",
        name="licence",
    )
    valid_until = col("licence.cnh_validade")
    return rentals_with_licence.where(
        valid_until < truncate_to_day("devolucao_prevista")
    ).select(
        "locacao_id",
        "motorista_id",
        valid_until,
        (valid_until < truncate_to_day("retirada_real")).alias("vencida_na_retirada"),
    )
