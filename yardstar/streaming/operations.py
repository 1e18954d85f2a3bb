"""Live tables for the rental counters: open rentals, vehicle locations, demand and reservation pickups.

Spark aggregates rows into per-key state regardless of arrival order, and emits only the keys
updated in each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, max_by, struct, window
from pyspark.sql.types import LongType
from pyspark.sql.streaming import StreamingQuery

from yardstar.functions.time import hours_interval, seconds_between
from yardstar.model.operational import RENTALS, RESERVATIONS
from yardstar.model.table import ID, TIMESTAMP, TEXT, Table, optional, required
from yardstar.operators.versions import VERSION_COLUMNS
from yardstar.sources.warehouse import TableVersion, Warehouse
from yardstar.streaming.inbox import Inbox, start, deduplicate_stream
from yardstar.streaming.sink import write_changes

OPEN_RENTALS = Table(
    layer="live",
    name="locacoes_abertas",
    key=("locacao_id",),
    fields=(
        required("locacao_id", ID),
        required("empresa_id", TEXT),
        optional("veiculo_id", ID),
        optional("devolucao_prevista", TIMESTAMP),
    ),
)

VEHICLE_LOCATIONS = Table(
    layer="live",
    name="posicao_veiculos",
    key=("veiculo_id",),
    fields=(
        required("veiculo_id", ID),
        required("evento", TEXT),
        required("momento", TIMESTAMP),
        optional("patio_id", ID),
        required("locacao_id", ID),
    ),
)

PICKUP_WINDOWS = Table(
    layer="live",
    name="retiradas_por_janela",
    key=("patio_retirada_id", "inicio"),
    fields=(
        required("patio_retirada_id", ID),
        required("inicio", TIMESTAMP),
        required("fim", TIMESTAMP),
        required("retiradas", LongType()),
    ),
)

RESERVATION_PICKUPS = Table(
    layer="live",
    name="reservas_retiradas",
    key=("reserva_id", "locacao_id", "retirada_prevista", "retirada_real"),
    fields=(
        required("reserva_id", ID),
        required("locacao_id", ID),
        required("retirada_prevista", TIMESTAMP),
        required("retirada_real", TIMESTAMP),
        required("atraso_minutos", LongType()),
    ),
)


def _start_upsert_stream(
    warehouse: Warehouse,
    inbox: Inbox,
    table: Table,
    updates_df: DataFrame,
    keep: str = "true",
) -> StreamingQuery:
    warehouse.create([table])

    def upsert_batch(batch_df: DataFrame, batch_number: int) -> list[TableVersion]:
        return [write_changes(warehouse, table, batch_df, batch_number, keep)]

    return start(table.name, updates_df, upsert_batch, warehouse, inbox, "update")


def maintain_open_rentals(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Track rentals whose latest record has no return. A late-arriving older record does not reopen a rental."""
    state = struct(
        "empresa_id",
        "veiculo_id",
        "devolucao_prevista",
        isnull("devolucao_real").alias("is_open"),
    )
    by_rental = inbox.stream(warehouse.spark, RENTALS).groupBy("locacao_id")
    latest_df = by_rental.agg(
        max_by(state, struct(*VERSION_COLUMNS)).alias("state")
    ).select("locacao_id", "state.*")
    return _start_upsert_stream(
        warehouse, inbox, OPEN_RENTALS, latest_df, keep="is_open"
    )


def maintain_vehicle_locations(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Track each vehicle's latest pickup or return. Events dated after their extract time are ignored as invalid."""
    events_df = inbox.stream(warehouse.spark, RENTALS).selectExpr(
        "veiculo_id",
        "locacao_id",
        *VERSION_COLUMNS,
        """stack(2,
            'retirada', retirada_real, patio_retirada_id,
            'devolucao', devolucao_real, patio_devolucao_id
        ) AS (evento, momento, patio_id)""",
    )
    # Break timestamp ties in favor of the pickup: the vehicle was returned and then rented again.
    sort_key = struct(
        "momento", col("evento") == "retirada", *VERSION_COLUMNS, "locacao_id"
    )
    latest_df = (
        events_df.where("veiculo_id IS NOT NULL AND momento <= extraido_em")
        .groupBy("veiculo_id")
        .agg(
            max_by(
                struct("evento", "momento", "patio_id", "locacao_id"), sort_key
            ).alias("report")
        )
    )
    return _start_upsert_stream(
        warehouse, inbox, VEHICLE_LOCATIONS, latest_df.select("veiculo_id", "report.*")
    )


def maintain_pickup_windows(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Count deduplicated pickups per yard in 24-hour windows that slide every six hours."""
    pickups_df = inbox.stream(warehouse.spark, RENTALS).select(
        "locacao_id", "patio_retirada_id", "retirada_real"
    )
    sliding_window = window("retirada_real", "24 hours", "6 hours")
    counts_df = (
        deduplicate_stream(pickups_df.dropna())
        .groupBy("patio_retirada_id", sliding_window)
        .count()
    )
    renamed_df = counts_df.select("patio_retirada_id", "window.*", "count").toDF(
        *PICKUP_WINDOWS.columns
    )
    return _start_upsert_stream(warehouse, inbox, PICKUP_WINDOWS, renamed_df)


def match_reservation_pickups(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Join reservations to pickups within 24 hours of the planned time, once per match and in any arrival order.

    The join key includes a two-day time bucket to reduce skew: a reservation ID shared by many rentals
    is spread across buckets and compared only with pickups close enough in time to match.
    """
    spark = warehouse.spark
    table = RESERVATION_PICKUPS
    warehouse.create([table])
    reservations_df = deduplicate_stream(
        inbox.stream(spark, RESERVATIONS)
        .select("reserva_id", "retirada_prevista")
        .dropna()
    )
    pickups_df = deduplicate_stream(
        inbox.stream(spark, RENTALS)
        .select("locacao_id", "reserva_id", "retirada_real")
        .dropna()
    )
    bucket_sql = "floor(unix_date(date(retirada_real)) / 2)"
    candidate_buckets_sql = "transform(array(-1, 1), shift -> floor((unix_date(date(retirada_prevista)) + shift) / 2))"
    matches_df = (
        reservations_df.selectExpr("*", f"explode({candidate_buckets_sql}) AS period")
        .join(
            pickups_df.selectExpr("*", f"{bucket_sql} AS period"),
            ["reserva_id", "period"],
        )
        .where(
            F.abs(col("retirada_real") - col("retirada_prevista")) <= hours_interval(24)
        )
        .withColumn(
            "atraso_minutos",
            floor(seconds_between("retirada_prevista", "retirada_real") / 60).cast(
                "long"
            ),
        )
    )

    def append_batch(batch_df: DataFrame, batch_number: int) -> list[TableVersion]:
        return [warehouse.version(table).plus(warehouse.write(table, batch_df))]

    return start(
        table.name, matches_df.select(*table.columns), append_batch, warehouse, inbox
    )
