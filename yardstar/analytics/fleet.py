"""Fleet analytics: utilization, repositioning, profitability, damage and accessories."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    explode,
    expr,
    greatest,
    hour,
    isnull,
    last_day,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from yardstar.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from yardstar.functions.time import (
    SECONDS_PER_DAY,
    truncate_to_day,
    hours_interval,
    timestamp_ntz_literal,
    truncate_to_month,
    seconds_between,
    time_of_day,
)
from yardstar.model.operational import (
    ACCESSORIES,
    FEED,
    RENTALS,
    SERVICE_RECORDS,
    VEHICLE_ACCESSORIES,
    VEHICLES,
)
from yardstar.operators.frames import spill, union_all
from yardstar.operators.intervals import with_non_overlapping_start
from yardstar.operators.lookup import Lookup, join_lookups
from yardstar.operators.ordered import (
    with_window_aggregates,
    as_of_join,
    previous_non_null,
    sum_before,
)
from yardstar.operators.versions import first_per_key
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources import feed
from yardstar.sources.extracts import Source, resolve_extracts


def hourly_fleet_load(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count hourly pickups, returns and end-of-hour open rentals, through hour 0 of the calendar's last day."""
    last_hour = (settings.last_day - settings.first_day).days * 24

    def to_hour_index(timestamp_col: str) -> Column:
        """Return hours since the calendar start. Earlier timestamps map to hour -1, the opening balance."""
        index = datediff(truncate_to_day(timestamp_col), lit(settings.first_day)).cast(
            "long"
        ) * 24 + hour(timestamp_col)
        return when(index < 0, -1).otherwise(index)

    rentals_df = resolve_extracts(spark, source, settings).latest(RENTALS)
    events_df = (
        rentals_df.where(
            "retirada_real IS NOT NULL AND (devolucao_real IS NULL OR devolucao_real > retirada_real)"
        )
        .select(
            to_hour_index("retirada_real").alias("out"),
            to_hour_index("devolucao_real").alias("back"),
        )
        .selectExpr("stack(2, out, 1, 0, back, 0, 1) AS (hour, retiradas, devolucoes)")
        .where(col("hour") <= last_hour)
    )
    hour_spine_df = spark.range(0, last_hour + 1, numPartitions=1).selectExpr(
        "id", "0", "0"
    )
    hourly_df = (
        events_df.union(hour_spine_df)
        .groupBy("hour")
        .sum("retiradas", "devolucoes")
        .toDF(*events_df.columns)
    )
    # The unpartitioned window is bounded to one row per calendar hour, regardless of rental volume.
    open_rentals = F.sum(col("retiradas") - col("devolucoes")).over(
        Window.orderBy("hour")
    )
    hour_start = timestamp_ntz_literal(
        datetime.combine(settings.first_day, time())
    ) + hours_interval(1) * col("hour")
    return (
        hourly_df.withColumns({"em_curso": open_rentals, "inicio": hour_start})
        .where("hour >= 0")
        .select(
            "inicio",
            time_of_day("inicio").alias("hora_completa"),
            "retiradas",
            "devolucoes",
            "em_curso",
        )
    )


def fleet_utilization_monthly(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the fraction of each month that each vehicle was rented, up to `as_of`. Overlaps count once."""
    calendar_start = timestamp_ntz_literal(datetime.combine(settings.first_day, time()))
    rentals_df = (
        resolve_extracts(spark, source, settings)
        .latest(RENTALS)
        .dropna(subset=["veiculo_id", "retirada_real"])
    )
    intervals_df = rentals_df.select(
        "veiculo_id",
        "locacao_id",
        greatest("retirada_real", calendar_start).alias("inicio"),
        least("devolucao_real", timestamp_ntz_literal(settings.as_of)).alias("fim"),
    ).where("fim > inicio")
    months = sequence(
        truncate_to_month("inicio"), truncate_to_month("fim"), expr("INTERVAL 1 MONTH")
    )
    month_start = col("mes").cast("timestamp_ntz")
    month_end = add_months("mes", 1).cast("timestamp_ntz")
    non_overlapping_seconds = seconds_between(
        greatest("fresh_start", month_start), least("fim", month_end)
    )
    rented_seconds = F.sum(greatest(non_overlapping_seconds, lit(0))).cast("double")
    month_seconds = dayofmonth(last_day("mes")) * SECONDS_PER_DAY
    return (
        with_non_overlapping_start(intervals_df, ["veiculo_id"], "locacao_id")
        .withColumn("mes", explode(months))
        .where(month_start < col("fim"))
        .groupBy("veiculo_id", "mes")
        .agg(
            count("*").alias("locacoes"),
            (rented_seconds / month_seconds).alias("utilizacao"),
        )
    )


def vehicle_repositioning(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize transfers missing from the movement matrix: pickups away from the vehicle's previous return yard."""
    rentals_df = (
        resolve_extracts(spark, source)
        .latest(RENTALS)
        .dropna(subset=["veiculo_id", "retirada_real"])
    )
    return_details = struct("devolucao_real", "patio_devolucao_id").alias("ending")
    pickups_df = rentals_df.select(
        "veiculo_id", "locacao_id", "retirada_real", "patio_retirada_id", return_details
    )
    idle_hours = (
        F.sum(seconds_between("before.devolucao_real", "retirada_real")).cast("double")
        / 3600
    )
    return (
        with_window_aggregates(
            pickups_df,
            ["veiculo_id"],
            ["retirada_real", "locacao_id"],
            before=previous_non_null("ending"),
        )
        .where(
            "before.devolucao_real <= retirada_real AND before.patio_devolucao_id != patio_retirada_id"
        )
        .groupBy(
            col("before.patio_devolucao_id").alias("patio_origem_id"),
            col("patio_retirada_id").alias("patio_destino_id"),
        )
        .agg(
            count("*").alias("transferencias"),
            count_distinct("veiculo_id").alias("veiculos"),
            (idle_hours / count("*")).alias("horas_medias"),
        )
    )


def vehicle_profitability(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all vehicles by margin: revenue minus damage and service costs. Ties share a rank."""
    extracts = resolve_extracts(spark, source)
    entries_df = union_all(
        [
            extracts.all(VEHICLES).select("veiculo_id", lit(True).alias("in_fleet")),
            extracts.latest(RENTALS).select("veiculo_id", "locacao_id", "valor_final"),
            extracts.latest(SERVICE_RECORDS).select(
                "veiculo_id", "tipo_evento", "custo_evento"
            ),
        ]
    )
    is_damage = col("tipo_evento").eqNullSafe("Avaria")
    totals_df = entries_df.groupBy("veiculo_id").agg(
        bool_or("in_fleet").alias("in_fleet"),
        count("locacao_id").alias("locacoes"),
        sum_money("valor_final").alias("receita"),
        sum_money(when(is_damage, col("custo_evento"))).alias("custo_avarias"),
        sum_money(when(~is_damage, col("custo_evento"))).alias("custo_outros"),
    )
    margin = expr("receita - custo_avarias - custo_outros").cast(MONEY_TOTAL_TYPE)
    profit_df = spill(
        totals_df.where("in_fleet").drop("in_fleet").withColumn("margem", margin)
    )
    margin_counts_df = (
        profit_df.groupBy("margem").count().withColumn("loss", -col("margem"))
    )
    ranked_df = with_window_aggregates(
        margin_counts_df, [], ["loss"], better=sum_before("count")
    )
    rank_lookup = Lookup(
        ranked_df.select("margem", (zeroifnull("better") + 1).alias("posicao")),
        ["margem"],
    )
    return join_lookups(profit_df, rank_lookup, spread_by=VEHICLES.key).select(
        *profit_df.columns, "posicao"
    )


def damage_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each damage record to the rental and driver of the vehicle's latest pickup before the damage date."""
    extracts = resolve_extracts(spark, source)
    damage_df = extracts.latest(SERVICE_RECORDS).where(col("tipo_evento") == "Avaria")
    rentals_df = extracts.latest(RENTALS).withColumn(
        "liable_from", date_add(truncate_to_day("retirada_real"), 1)
    )
    attributed_df = as_of_join(
        damage_df.select("prontuario_id", "veiculo_id", "custo_evento", "data_evento"),
        rentals_df.select(
            "veiculo_id",
            "liable_from",
            "retirada_real",
            "locacao_id",
            "motorista_id",
            "devolucao_real",
        ),
        on=["veiculo_id"],
        at="data_evento",
        since=["liable_from", "retirada_real", "locacao_id"],
        row_id="prontuario_id",
        name="rental",
    )
    days_since_return = datediff(
        "data_evento", truncate_to_day("rental.devolucao_real")
    ).alias("dias_apos_devolucao")
    return attributed_df.select(
        "prontuario_id",
        "veiculo_id",
        "custo_evento",
        "rental.locacao_id",
        "rental.motorista_id",
        days_since_return,
    )


def vehicle_accessory_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vehicle's accessory count and accessory names, using the latest catalog records."""
    feed_df = resolve_extracts(spark, source).all(FEED)
    catalog_df = feed.accepted(feed_df, ACCESSORIES)
    installed_df = feed.accepted(feed_df, VEHICLE_ACCESSORIES)
    latest_catalog_df = first_per_key(
        catalog_df, ACCESSORIES.key, ["extraido_em DESC", "remessa_id DESC"]
    )
    name_lookup = Lookup(
        latest_catalog_df.select("acessorio_id", "nome_acessorio"), ACCESSORIES.key
    )
    vehicle_accessories_df = (
        installed_df.select(*VEHICLE_ACCESSORIES.key).dropna().distinct()
    )
    return (
        join_lookups(vehicle_accessories_df, name_lookup, spread_by=VEHICLES.key)
        .groupBy("veiculo_id")
        .agg(
            count("*").alias("quantidade"),
            count_if(isnull("nome_acessorio")).alias("sem_nome"),
            sort_array(collect_set("nome_acessorio")).alias("acessorios"),
        )
    )
