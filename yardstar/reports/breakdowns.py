"""Additional fact table breakdowns: rankings, rollups, a cube, segment matrices and yard balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, floor, grouping_id, unix_date

from yardstar.functions.numbers import MONEY_TOTAL_TYPE, percent_of
from yardstar.model.star import FACT_MOVEMENT, FACT_RENTAL
from yardstar.operators.versions import top_per_key
from yardstar.plans.star import resolve_star
from yardstar.reports.management import (
    get_active_reservations,
    rentals_by_group_and_city,
)
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.extracts import Source


def top_groups_per_city(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, count: int = 3
) -> DataFrame:
    """Return the most rented vehicle groups per customer city, with their share of the city's rentals."""
    counts = rentals_by_group_and_city(resolve_star(spark, source, settings))
    with_total = counts.withColumn(
        "total", F.sum("quantidade_alugueis").over(Window.partitionBy("cidade_cliente"))
    )
    order_by = ["quantidade_alugueis DESC", "grupo_veiculo"]
    top_groups = top_per_key(with_total, ["cidade_cliente"], order_by, count, "posicao")
    share = percent_of("quantidade_alugueis", "total").alias("percentual")
    return top_groups.select(
        "cidade_cliente", "posicao", "grupo_veiculo", "quantidade_alugueis", share
    )


def revenue_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate rentals and revenue by pickup year, month, fleet origin and group, with subtotals.

    `nivel` is the number of columns a row is grouped by; 0 is the grand total. The data is
    pre-aggregated at the finest grain, so the rollup does not expand every fact row.
    """
    group_columns = ["ano", "mes", "origem_frota", "grupo_veiculo"]
    rentals = resolve_star(spark, source, settings).table(
        FACT_RENTAL, "tempo_retirada", "veiculo"
    )
    aggregated = rentals.groupBy(
        col("tempo_retirada.ano").cast("int").alias("ano"),
        col("tempo_retirada.mes").cast("int").alias("mes"),
        "veiculo.origem_frota",
        col("veiculo.nome_grupo_veiculo").alias("grupo_veiculo"),
    ).agg(
        F.count("*").alias("locacoes"),
        F.count("valor_final").alias("faturadas"),
        F.sum("valor_previsto").alias("valor_previsto"),
        F.sum("valor_final").alias("valor_final"),
    )
    totals = aggregated.rollup(*group_columns).agg(
        (len(group_columns) - bit_count(grouping_id())).alias("nivel"),
        *(F.sum(name).alias(name) for name in ("locacoes", "faturadas")),
        *(
            F.sum(name).cast(MONEY_TOTAL_TYPE).alias(name)
            for name in ("valor_previsto", "valor_final")
        ),
    )
    return totals.select("nivel", *aggregated.columns)


def _whole_weeks(days_column: str) -> Column:
    return floor(col(days_column) / 7).cast("int")


def reservation_horizon_cube(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a cube of upcoming reservations by group, yard, city, weeks to pickup and duration in weeks.

    `nivel` is the grouping id, with one bit per rolled-up column. It distinguishes a subtotal from a null city.
    """
    group_columns = [
        "grupo_veiculo",
        "patio_retirada_id",
        "cidade_cliente",
        "semanas_ate_retirada",
        "semanas_duracao",
    ]
    upcoming = get_active_reservations(resolve_star(spark, source, settings)).where(
        col("dias_ate_retirada_prevista") >= 0
    )
    with_weeks = upcoming.withColumns(
        {
            "semanas_ate_retirada": _whole_weeks("dias_ate_retirada_prevista"),
            "semanas_duracao": _whole_weeks("duracao_em_dias_prevista"),
        }
    )
    counts = with_weeks.groupBy(*group_columns).count()
    cube = counts.cube(*group_columns).agg(
        grouping_id().cast("int").alias("nivel"), F.sum("count").alias("reservas")
    )
    return cube.select("nivel", *group_columns, "reservas")


def transition_matrix_by_segment(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a yard-to-yard transition matrix per vehicle group and quarter, including overall percentages."""
    roles = ("veiculo", "tempo_devolucao", "patio_origem", "patio_destino")
    movements = resolve_star(spark, source, settings).table(FACT_MOVEMENT, *roles)
    counts = movements.groupBy(
        col("veiculo.nome_grupo_veiculo").alias("grupo_veiculo"),
        col("tempo_devolucao.ano").cast("int").alias("ano"),
        col("tempo_devolucao.trimestre").cast("int").alias("trimestre"),
        col("patio_origem.patio_id_oltp").alias("patio_origem_id"),
        col("patio_destino.patio_id_oltp").alias("patio_destino_id"),
    ).agg(F.count("*").alias("movimentos"))

    def sum_movements_by_origin(*partition_columns: str) -> Column:
        return F.sum("movimentos").over(
            Window.partitionBy("patio_origem_id", *partition_columns)
        )

    # Apply the window with the coarsest partitioning first so that all three share one shuffle.
    totals = (
        counts.withColumn("origin_overall", sum_movements_by_origin())
        .withColumn("pair_overall", sum_movements_by_origin("patio_destino_id"))
        .withColumn(
            "total_origem", sum_movements_by_origin("grupo_veiculo", "ano", "trimestre")
        )
    )
    return totals.select(
        *counts.columns,
        "total_origem",
        percent_of("movimentos", "total_origem").alias("percentual"),
        percent_of("pair_overall", "origin_overall").alias("percentual_geral"),
    )


def yard_daily_balance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count daily departures and arrivals per yard, with the cumulative and rolling seven-day net inflow."""
    movements = resolve_star(spark, source, settings).table(
        FACT_MOVEMENT, "tempo_devolucao", "patio_origem", "patio_destino"
    )
    yard_events = movements.selectExpr(
        "tempo_devolucao.data_completa AS dia",
        "stack(2, patio_origem.patio_id_oltp, 1, 0, patio_destino.patio_id_oltp, 0, 1) AS (patio_id, leaves, arrives)",
    )
    daily_counts = yard_events.groupBy("patio_id", "dia").agg(
        F.sum("leaves").alias("saidas"), F.sum("arrives").alias("entradas")
    )
    # Each yard's window partition has at most one row per day, regardless of movement volume.
    yard_window = Window.partitionBy("patio_id").orderBy(unix_date("dia"))
    net_inflow = F.sum(col("entradas") - col("saidas"))
    return daily_counts.withColumns(
        {
            "saldo_acumulado": net_inflow.over(yard_window),
            "saldo_7_dias": net_inflow.over(yard_window.rangeBetween(-6, 0)),
        }
    )
