"""Customer analytics: rental history and point-in-time address attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    isnotnull,
    max_by,
    min_by,
    struct,
    zeroifnull,
)

from yardstar.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from yardstar.functions.time import truncate_to_month
from yardstar.model.operational import CUSTOMERS, RENTALS
from yardstar.operators.ordered import (
    with_window_aggregates,
    as_of_join,
    previous_non_null,
    sum_before,
)
from yardstar.operators.versions import VERSION_COLUMNS
from yardstar.sources.extracts import Source, resolve_extracts


def customer_rental_history(
    spark: SparkSession, source: Source, recent_days: int = 90
) -> DataFrame:
    """Return each rental's per-customer sequence number, previous pickup, recent rental count and cumulative spend.

    A rental counts as recent from just after its pickup until `recent_days` later. Emitting +1 and -1
    events at those boundaries turns the sliding-window count into a running total, which can be
    distributed across tasks when the data is skewed toward one customer.
    """
    rentals_df = (
        resolve_extracts(spark, source)
        .latest(RENTALS)
        .dropna(subset=["cliente_id", "retirada_real"])
    )
    events_df = rentals_df.selectExpr(
        "cliente_id",
        "locacao_id",
        f"""stack(3,
            retirada_real, false, 0, 1, retirada_real, valor_final,
            retirada_real, true, 1, 0, NULL, NULL,
            retirada_real + INTERVAL {recent_days * 24} HOURS, true, -1, 0, NULL, NULL
        ) AS (instant, just_after, recent, rentals, pickup, spent)""",
    )
    history_df = with_window_aggregates(
        events_df,
        ["cliente_id"],
        ["instant", "just_after", "locacao_id"],
        rentals_before=sum_before("rentals"),
        retirada_anterior=previous_non_null("pickup"),
        recent_before=sum_before("recent"),
        spent_before=sum_before("spent"),
    )
    return history_df.where("NOT just_after").select(
        "locacao_id",
        "cliente_id",
        (zeroifnull("rentals_before") + 1).alias("ordem"),
        "retirada_anterior",
        zeroifnull("recent_before").alias(f"locacoes_{recent_days}_dias"),
        (zeroifnull("spent_before") + zeroifnull("spent"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("gasto_acumulado"),
    )


def rentals_by_city_at_pickup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly rentals and revenue by the customer's city as of pickup.

    Also count the rentals whose customer has since moved to another city. Rentals that predate the
    customer's first extract use the city from that extract.
    """
    extracts = resolve_extracts(spark, source)
    addresses_df = (
        extracts.all(CUSTOMERS)
        .select("cliente_id", *VERSION_COLUMNS, "endereco_cidade")
        .distinct()
    )
    rentals_df = extracts.latest(RENTALS).dropna(subset=["cliente_id", "retirada_real"])
    rentals_with_address_df = as_of_join(
        rentals_df.select("locacao_id", "cliente_id", "retirada_real", "valor_final"),
        addresses_df,
        on=["cliente_id"],
        at="retirada_real",
        since=VERSION_COLUMNS,
        row_id="locacao_id",
        name="on_file",
    )
    # Pre-aggregate by month so that high-volume customers do not skew the join.
    monthly_df = rentals_with_address_df.groupBy(
        "cliente_id",
        truncate_to_month("retirada_real").alias("mes"),
        isnotnull("on_file.extraido_em").alias("was_on_file"),
        "on_file.endereco_cidade",
    ).agg(count("*").alias("locacoes"), F.sum("valor_final").alias("receita"))
    first_last_city_df = addresses_df.groupBy("cliente_id").agg(
        min_by("endereco_cidade", struct(*VERSION_COLUMNS)).alias("first_city"),
        max_by("endereco_cidade", struct(*VERSION_COLUMNS)).alias("last_city"),
    )
    return (
        monthly_df.join(first_last_city_df, "cliente_id")
        .withColumn("cidade", expr("IF(was_on_file, endereco_cidade, first_city)"))
        .groupBy("mes", "cidade")
        .agg(
            F.sum("locacoes").alias("locacoes"),
            sum_money("receita").alias("receita"),
            F.sum(expr("IF(cidade <=> last_city, 0, locacoes)")).alias("mudaram"),
        )
    )
