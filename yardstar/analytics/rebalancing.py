"""Plan transfers between yards to cover upcoming reservations for each vehicle group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    struct,
    when,
    zeroifnull,
)

from yardstar.analytics.yards import vehicles_with_yard
from yardstar.functions.time import timestamp_ntz_literal
from yardstar.model.operational import GROUPS, RENTALS, RESERVATIONS
from yardstar.model.star import DIM_YARD
from yardstar.operators.frames import spill, union_all
from yardstar.operators.intervals import compute_running_total
from yardstar.operators.lookup import role_lookup, join_lookups
from yardstar.operators.versions import first_per_key
from yardstar.plans.star import DerivedStar
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.extracts import Extracts, Source, resolve_extracts

_INVENTORY_KEYS = ["grupo_veiculo", "patio_id"]


def fleet_rebalancing_plan(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan transfers that keep projected stock non-negative for each yard and vehicle group.

    A yard sends only on-hand vehicles that no upcoming reservation needs, and receives at most its
    peak deficit, which minimizes the vehicles moved for the demand covered. Yards are matched within
    the same state first (`alcance` 'estado'), then network-wide ('rede'). Unmet demand and reservations
    with an unknown yard or group are reported as 'sem_oferta' with a null origin. `necessario_em` is
    the time of the destination's first shortfall.
    """
    positions_df = spill(
        _compute_inventory_positions(spark, source, settings).where("saldo_minimo != 0")
    )
    origin = when(col("saldo_minimo") > 0, col("patio_id"))
    destination = when(col("saldo_minimo") < 0, struct("patio_id", "necessario_em"))
    imbalances_df = positions_df.withColumns(
        {"giver": origin, "taker": destination, "veiculos": F.abs("saldo_minimo")}
    )
    imbalances_df, unknown_yard_df = imbalances_df.where(
        "is_known"
    ), imbalances_df.where("NOT is_known AND taker IS NOT NULL")
    is_matched = isnotnull("giver") & isnotnull("taker")
    in_state_df = _match_surplus_to_deficit(
        imbalances_df.where(isnotnull("estado")), ["grupo_veiculo", "estado"]
    )
    unmatched_df = union_all(
        [in_state_df.where(~is_matched), imbalances_df.where(isnull("estado"))]
    )
    network_df = _match_surplus_to_deficit(unmatched_df, ["grupo_veiculo"]).where(
        isnotnull("taker")
    )
    return union_all(
        [
            in_state_df.where(is_matched).withColumn("alcance", lit("estado")),
            network_df.withColumn(
                "alcance", when(is_matched, "rede").otherwise("sem_oferta")
            ),
            unknown_yard_df.withColumn("alcance", lit("sem_oferta")),
        ]
    ).selectExpr(
        "grupo_veiculo",
        "giver AS patio_origem_id",
        "taker.patio_id AS patio_destino_id",
        "veiculos",
        "taker.necessario_em",
        "alcance",
    )


def projected_stock(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current and minimum projected stock per yard and vehicle group, assuming no transfers.

    Current stock counts available vehicles parked in the yard. An open rental adds its vehicle when due,
    at its return yard or, if that is null, its pickup yard; overdue rentals are excluded. An active
    reservation subtracts a vehicle at pickup and adds it back to the same yard, unless the return time
    is null or not after the pickup. Reservations for an unknown group have a null `grupo_veiculo`.
    """
    return _compute_inventory_positions(spark, source, settings).drop("is_known")


def _compute_inventory_positions(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    extracts = resolve_extracts(spark, source, settings)
    star = DerivedStar(spark, extracts, settings)
    changes_df = union_all(
        [_compute_supply(star, extracts, settings), _compute_demand(extracts, settings)]
    )
    stock_levels = compute_running_total(changes_df, _INVENTORY_KEYS).groupBy(
        *_INVENTORY_KEYS
    )
    stock_levels = stock_levels.agg(
        zeroifnull(F.max(when(isnull("instant"), col("level")))).alias("saldo_inicial"),
        F.min("level").alias("lowest"),
        F.min(when(col("level") < 0, col("instant"))).alias("necessario_em"),
    )
    yards_df = star.table(DIM_YARD).selectExpr(
        "patio_id_oltp AS patio_id", "trim(estado_patio) AS estado", "nome_patio"
    )
    return stock_levels.join(yards_df, "patio_id", "left").selectExpr(
        *_INVENTORY_KEYS,
        "estado",
        "saldo_inicial",
        "least(saldo_inicial, lowest) AS saldo_minimo",
        "necessario_em",
        "nome_patio IS NOT NULL AS is_known",
    )


def _compute_supply(
    star: DerivedStar, extracts: Extracts, settings: Settings
) -> DataFrame:
    """Return where and when vehicles become available, at most once per vehicle even if its rentals conflict.

    Vehicles available now have a null `instant`, which sorts before any pickup, even one exactly at `as_of`.
    """
    started_rentals_df = extracts.latest(RENTALS).where(
        col("retirada_real") <= timestamp_ntz_literal(settings.as_of)
    )
    latest_rentals_df = first_per_key(
        started_rentals_df, ["veiculo_id"], ["retirada_real DESC", "locacao_id DESC"]
    )
    expected_returns_df = latest_rentals_df.where(isnull("devolucao_real")).select(
        "veiculo_id",
        coalesce("patio_devolucao_id", "patio_retirada_id").alias("due_at"),
        "devolucao_prevista",
    )
    is_available = (col("situacao") == "Disponível") & isnotnull("patio.patio_id")
    return (
        vehicles_with_yard(star, extracts)
        .join(expected_returns_df, "veiculo_id", "left")
        .where(
            is_available
            | (
                isnotnull("due_at")
                & (col("devolucao_prevista") >= timestamp_ntz_literal(settings.as_of))
            )
        )
        .select(
            col("nome_grupo_veiculo").alias("grupo_veiculo"),
            when(is_available, col("patio.patio_id"))
            .otherwise(col("due_at"))
            .alias("patio_id"),
            when(~is_available, col("devolucao_prevista")).alias("instant"),
            lit(1).alias("change"),
        )
    )


def _compute_demand(extracts: Extracts, settings: Settings) -> DataFrame:
    active_df = extracts.latest(RESERVATIONS).where("situacao_reserva = 'Ativa'")
    upcoming_df = active_df.where(
        col("retirada_prevista") >= timestamp_ntz_literal(settings.as_of)
    )
    group_lookup = role_lookup(
        "grupo", extracts.latest(GROUPS), grupo_id="grupo_id", empresa_id="empresa_id"
    )
    changes_df = join_lookups(
        upcoming_df, group_lookup, spread_by=RESERVATIONS.key
    ).selectExpr(
        "grupo.nome_grupo AS grupo_veiculo",
        "patio_retirada_id AS patio_id",
        "devolucao_prevista > retirada_prevista AS comes_back",
        "stack(2, retirada_prevista, -1, devolucao_prevista, 1) AS (instant, change)",
    )
    return changes_df.where("change < 0 OR comes_back")


def _match_surplus_to_deficit(
    imbalances_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Match surplus yards to deficit yards within each partition, without a cross join.

    Compute separate cumulative sums for surpluses (largest first) and deficits (most urgent first).
    Each interval between their combined breakpoints has one origin and one destination, or only one
    of the two once the smaller total is exhausted. Expects one row per yard in each partition.
    """
    priority_window = Window.partitionBy(*partition_cols, isnull("giver")).orderBy(
        "taker.necessario_em", desc("veiculos"), "giver", "taker.patio_id"
    )
    cumulative_df = imbalances_df.withColumn(
        "cut", F.sum("veiculos").over(priority_window)
    )
    breakpoints_df = cumulative_df.groupBy(*partition_cols, "cut").agg(
        F.max("giver").alias("giver"), F.max("taker").alias("taker")
    )
    partition_window = Window.partitionBy(*partition_cols)
    descending_window = partition_window.orderBy(desc("cut"))
    yard_cols = (
        last(side, ignorenulls=True).over(descending_window).alias(side)
        for side in ("giver", "taker")
    )
    quantity = col("cut") - lag("cut", default=0).over(partition_window.orderBy("cut"))
    return breakpoints_df.select(
        *partition_cols, *yard_cols, quantity.alias("veiculos")
    )
