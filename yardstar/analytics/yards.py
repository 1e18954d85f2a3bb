"""Yard analytics: current inventory, parking space occupancy and handover photo coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, zeroifnull

from yardstar.functions.numbers import percent_of
from yardstar.model.operational import PHOTOS, RENTALS, SPACES, VEHICLES, YARDS
from yardstar.model.star import DIM_VEHICLE, DIM_YARD
from yardstar.operators.lookup import Lookup, role_lookup, join_lookups
from yardstar.operators.proximity import flag_near_event
from yardstar.plans.dimensions import classify_fleet_origin
from yardstar.plans.star import DerivedStar
from yardstar.settings import DEFAULTS
from yardstar.sources.extracts import Extracts, Source, resolve_extracts


def vehicles_with_yard(star: DerivedStar, extracts: Extracts) -> DataFrame:
    """Return the vehicle dimension with the yard of each vehicle's parking space, if any, as the `patio` struct."""
    yard_lookup = role_lookup(
        "patio", star.accepted(DIM_YARD), patio_id="patio_id_oltp"
    )
    spaces = join_lookups(extracts.latest(SPACES), yard_lookup, spread_by=SPACES.key)
    space_lookup = Lookup(
        spaces.selectExpr("vaga_id AS vaga_atual_id", "patio"), ["vaga_atual_id"]
    )
    return join_lookups(
        star.accepted(DIM_VEHICLE), space_lookup, spread_by=VEHICLES.key
    )


def yard_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Count the vehicles parked in each yard by group and model. `origem` is relative to the yard's owner."""
    extracts = resolve_extracts(spark, source)
    return (
        vehicles_with_yard(DerivedStar(spark, extracts, DEFAULTS), extracts)
        .where(isnotnull("patio.patio_id"))
        .groupBy(
            "patio.patio_id",
            col("nome_grupo_veiculo").alias("grupo_veiculo"),
            "marca",
            "modelo",
            "cambio",
            classify_fleet_origin(col("empresa_id"), col("patio.empresa_id")).alias(
                "origem"
            ),
        )
        .agg(
            count("*").alias("veiculos"),
            count_if(col("situacao") == "Disponível").alias("disponiveis"),
        )
    )


def parking_space_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Report each yard's capacity, occupancy and mismatches between occupied flags and parked vehicles."""
    extracts = resolve_extracts(spark, source)
    vehicles_per_space = (
        extracts.latest(VEHICLES)
        .groupBy("vaga_atual_id")
        .count()
        .toDF("vaga_id", "claims")
    )
    is_occupied = col("ocupada").eqNullSafe(True)
    vehicle_count = zeroifnull("claims")
    yard_stats = (
        extracts.latest(SPACES)
        .join(vehicles_per_space, "vaga_id", "left")
        .groupBy("patio_id")
        .agg(
            count("*").alias("vagas"),
            count_if(is_occupied).alias("ocupadas"),
            count_if(is_occupied & (vehicle_count == 0)).alias("ocupadas_sem_veiculo"),
            count_if(~is_occupied & (vehicle_count > 0)).alias("livres_com_veiculo"),
            count_if(vehicle_count > 1).alias("disputadas"),
        )
    )
    yards = (
        extracts.all(YARDS)
        .select("patio_id")
        .distinct()
        .join(yard_stats, "patio_id", "left")
        .fillna(0)
    )
    return yards.withColumn("percentual_ocupacao", percent_of("ocupadas", "vagas"))


def handover_photo_coverage(
    spark: SparkSession, source: Source, within_hours: int = 6
) -> DataFrame:
    """Count each pickup yard's rentals with a photo near the pickup time, the return time and both.

    Photos have no rental foreign key, so they are matched by vehicle, purpose and timestamp.
    """
    extracts = resolve_extracts(spark, source)
    photos = extracts.latest(PHOTOS)
    rentals = extracts.latest(RENTALS).where(isnotnull("patio_retirada_id"))
    for flag_col, purpose, time_col in (
        ("out", "Entrega", "retirada_real"),
        ("back", "Devolução", "devolucao_real"),
    ):
        photo_events = photos.where(col("finalidade") == purpose).select(
            "veiculo_id", col("enviado_em").alias(time_col)
        )
        rentals = flag_near_event(
            rentals,
            photo_events,
            on=["veiculo_id"],
            at=time_col,
            within_hours=within_hours,
            row_id="locacao_id",
            name=flag_col,
            probe=extracts.all(RENTALS),
        )
    return rentals.groupBy("patio_retirada_id").agg(
        count("*").alias("locacoes"),
        count("devolucao_real").alias("devolvidas"),
        count_if("out").alias("com_entrega"),
        count_if("back").alias("com_devolucao"),
        count_if(col("out") & col("back")).alias("com_ambas"),
    )
