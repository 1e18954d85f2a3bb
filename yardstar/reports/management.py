"""The four management reports and the yard-to-yard transition matrix.

Each reads a stored `Warehouse`, or derives the star schema on the fly from a folder of extracts. Yards
and vehicle groups are grouped by name, so those with the same name are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, isnull

from yardstar.functions.numbers import exact_mean, percent_of
from yardstar.model.star import FACT_MOVEMENT, FACT_RENTAL, FACT_RESERVATION
from yardstar.plans.context import StarSchema
from yardstar.plans.star import resolve_star
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.extracts import Source


def report_yard_control(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count returns of currently available vehicles by yard, group, make, model, gearbox and fleet origin.

    A vehicle returned twice is counted twice. Use `yard_inventory` to count vehicles.
    """
    rentals = resolve_star(spark, source, settings).table(
        FACT_RENTAL, "tempo_devolucao_real", "patio_devolucao", "veiculo"
    )
    return (
        rentals.where(
            isnotnull("tempo_devolucao_real.data_completa")
            & isnotnull("patio_devolucao.patio_id_oltp")
            & (col("veiculo.situacao_atual_oltp") == "Disponível")
        )
        .groupBy(
            "patio_devolucao.nome_patio",
            col("veiculo.nome_grupo_veiculo").alias("grupo_veiculo"),
            "veiculo.marca",
            "veiculo.modelo",
            col("veiculo.cambio").alias("tipo_mecanizacao"),
            "veiculo.origem_frota",
        )
        .agg(count("*").alias("quantidade_veiculos_no_patio"))
        .orderBy("nome_patio", desc("quantidade_veiculos_no_patio"))
    )


def report_active_rentals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count unbilled rentals (returned or not) per vehicle group, with mean planned, actual and remaining days."""
    rentals = resolve_star(spark, source, settings).table(FACT_RENTAL, "veiculo")
    return (
        rentals.where(isnull("valor_final"))
        .groupBy(col("veiculo.nome_grupo_veiculo").alias("grupo_veiculo"))
        .agg(
            count("*").alias("total_alugueis_ativos"),
            exact_mean("duracao_em_dias_prevista").alias("duracao_media_prevista_dias"),
            exact_mean("duracao_em_dias_real").alias("duracao_media_real_dias"),
            exact_mean("dias_restantes_para_devolucao").alias(
                "media_dias_restantes_devolucao"
            ),
        )
        .orderBy(desc("total_alugueis_ativos"), "grupo_veiculo")
    )


def get_active_reservations(star: StarSchema) -> DataFrame:
    """Return the report grouping columns for reservations with status 'Ativa', even if the pickup date has passed."""
    reservations = star.table(
        FACT_RESERVATION, "veiculo_grupo", "patio_retirada", "cliente"
    )
    return reservations.where(col("situacao_reserva_oltp") == "Ativa").select(
        col("veiculo_grupo.nome_grupo_veiculo").alias("grupo_veiculo"),
        col("patio_retirada.patio_id_oltp").alias("patio_retirada_id"),
        col("patio_retirada.nome_patio").alias("patio_retirada"),
        "cliente.cidade_cliente",
        "dias_ate_retirada_prevista",
        "duracao_em_dias_prevista",
    )


def report_reservations(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count active reservations by group, pickup yard, customer city, days to pickup and planned duration."""
    group_columns = ["grupo_veiculo", "patio_retirada", "cidade_cliente"]
    return (
        get_active_reservations(resolve_star(spark, source, settings))
        .groupBy(
            *group_columns, "dias_ate_retirada_prevista", "duracao_em_dias_prevista"
        )
        .agg(count("*").alias("total_reservas"))
        .orderBy("dias_ate_retirada_prevista", desc("total_reservas"), *group_columns)
    )


def rentals_by_group_and_city(star: StarSchema) -> DataFrame:
    return (
        star.table(FACT_RENTAL, "veiculo", "cliente")
        .groupBy(
            col("veiculo.nome_grupo_veiculo").alias("grupo_veiculo"),
            "cliente.cidade_cliente",
        )
        .agg(count("*").alias("quantidade_alugueis"))
    )


def report_top_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count all rentals by vehicle group and customer city, sorted by descending count."""
    counts = rentals_by_group_and_city(resolve_star(spark, source, settings))
    return counts.orderBy(
        desc("quantidade_alugueis"), "grupo_veiculo", "cidade_cliente"
    )


def moves_by_pair(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count completed movements per origin and destination yard, including returns to the same yard."""
    movements = resolve_star(spark, source, settings).table(
        FACT_MOVEMENT, "patio_origem", "patio_destino"
    )
    yard_pairs = movements.selectExpr(
        "patio_origem.nome_patio AS patio_origem",
        "patio_destino.nome_patio AS patio_destino",
    )
    return yard_pairs.groupBy("patio_origem", "patio_destino").agg(
        count("*").alias("quantidade_movimentos")
    )


def moves_by_origin(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count completed movements per origin yard."""
    pair_counts = moves_by_pair(spark, source, settings)
    return pair_counts.groupBy("patio_origem").agg(
        F.sum("quantidade_movimentos").alias("total_movimentos_origem")
    )


def with_origin_percentages(pair_counts: DataFrame) -> DataFrame:
    """Add each origin's total and each pair's percentage of it. Window partitions have one row per destination."""
    total = F.sum("quantidade_movimentos").over(Window.partitionBy("patio_origem"))
    return pair_counts.withColumn("total_movimentos_origem", total).withColumn(
        "percentual_movimento",
        percent_of("quantidade_movimentos", "total_movimentos_origem"),
    )


def transition_matrix(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the one-step Markov matrix: the percentage of each origin yard's vehicles returned to each yard."""
    matrix = with_origin_percentages(moves_by_pair(spark, source, settings))
    return matrix.orderBy("patio_origem", desc("percentual_movimento"), "patio_destino")
