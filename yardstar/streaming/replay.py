"""Replay stored extracts through the streaming jobs for backfills or testing.

Rows are split unchanged into several deliveries, so an entity's versions may arrive out of order.
The job stops after each delivery and restarts using only its checkpoint and committed state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from yardstar.functions.time import (
    truncate_to_day,
    duration_days,
    timestamp_ntz_literal,
)
from yardstar.model.operational import CUSTOMERS, FEED, RENTALS, RESERVATIONS
from yardstar.model.star import DIM_TIME, DIM_VEHICLE, DIM_YARD
from yardstar.model.table import Table
from yardstar.operators.frames import fitting_partitions, choose_partition_count
from yardstar.operators.versions import VERSION_COLUMNS
from yardstar.plans.readable import read_denormalized
from yardstar.plans.staging import get_feed_outcomes
from yardstar.plans.tables import load_tables
from yardstar.session import map_concurrently, create_temp_folder
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.extracts import Source, extract_path, resolve_extracts
from yardstar.sources.files import FileStore
from yardstar.sources.warehouse import Warehouse
from yardstar.streaming import loading, matrix, operations
from yardstar.streaming.inbox import Inbox

Job = Callable[[Warehouse, Inbox], StreamingQuery]


def replay(
    spark: SparkSession,
    source: Source,
    job: Job,
    tables: Sequence[Table],
    root: str | None = None,
    num_deliveries: int = 3,
) -> Warehouse:
    """Stream all rows of `tables` through `job` and return the resulting warehouse."""
    extracts = resolve_extracts(spark, source)
    temp_dir = create_temp_folder(spark, "replay")
    files = FileStore(spark, temp_dir)
    root = Warehouse(spark, root).root
    # Spark does not coalesce small state partitions, and each task reports metrics for all of them.
    num_partitions = max(
        choose_partition_count(df, fitting_partitions(df))
        for df in map(extracts.all, tables)
    )
    inbox = Inbox(f"{temp_dir}/inbox", state_partitions=num_partitions)

    def partition_by_delivery(table: Table) -> None:
        df = extracts.all(table).withColumn(
            "delivery", pmod(xxhash64(table.id, *VERSION_COLUMNS), num_deliveries)
        )
        df.write.partitionBy("delivery").parquet(f"{temp_dir}/waiting/{table.name}")
        files.make_folder(extract_path("inbox", table))

    map_concurrently(spark, partition_by_delivery, tables)
    for delivery in range(num_deliveries):
        for table in tables:
            pending_path = f"waiting/{table.name}/delivery={delivery}"
            if files.exists(pending_path):
                files.move(pending_path, f"{extract_path('inbox', table)}/{delivery}")
        job(Warehouse(spark, root), inbox).awaitTermination()
    return Warehouse(spark, root)


def _replay_on_dimensions(
    spark: SparkSession, source: Source, settings: Settings, job: Job
) -> Warehouse:
    root = load_tables(
        spark, source, None, settings, DIM_TIME, DIM_VEHICLE, DIM_YARD
    ).root
    return replay(spark, source, job, [RENTALS], root)


def stream_partner_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the feed into staging and count records by day, company and validation status."""
    outcomes_df = get_feed_outcomes(replay(spark, source, loading.ingest_feed, [FEED]))
    by_day = outcomes_df.groupBy(
        truncate_to_day("extraido_em").alias("dia"), "empresa_id", "resultado"
    )
    return by_day.agg(count("*").alias("registros"))


def stream_customer_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Replay customer extracts out of order and return the resulting customer dimension."""
    return read_denormalized(
        replay(spark, source, loading.maintain_customers, [CUSTOMERS]),
        loading.LIVE_CUSTOMERS,
    )


def stream_yard_movements(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay rentals and return one movement per rental, based on its earliest reported return."""
    movements_df = read_denormalized(
        _replay_on_dimensions(spark, source, settings, loading.maintain_moves),
        loading.LIVE_MOVES,
    )
    return movements_df.drop(loading.LIVE_MOVES.id, "quantidade_movimentos")


def stream_transition_matrix(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the yard-to-yard transition matrix after replaying all returns and corrections."""
    return _replay_on_dimensions(spark, source, settings, matrix.maintain_matrix).read(
        matrix.LIVE_MATRIX
    )


def stream_open_rentals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay rentals and return those still open, with days remaining and an overdue flag at `as_of`."""
    rentals_df = replay(
        spark, source, operations.maintain_open_rentals, [RENTALS]
    ).read(operations.OPEN_RENTALS)
    as_of = timestamp_ntz_literal(settings.as_of)
    due_at = col("devolucao_prevista")
    return rentals_df.withColumns(
        {"dias_restantes": duration_days(as_of, due_at), "atrasada": due_at < as_of}
    )


def stream_vehicle_location(spark: SparkSession, source: Source) -> DataFrame:
    """Replay rentals and return each vehicle's last known location and event type (pickup or return)."""
    return replay(spark, source, operations.maintain_vehicle_locations, [RENTALS]).read(
        operations.VEHICLE_LOCATIONS
    )


def stream_pickup_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Replay rentals and return pickup counts per yard in sliding 24-hour windows."""
    return replay(spark, source, operations.maintain_pickup_windows, [RENTALS]).read(
        operations.PICKUP_WINDOWS
    )


def stream_reservation_pickups(spark: SparkSession, source: Source) -> DataFrame:
    """Replay reservations and rentals and return their matches, with the pickup delay in minutes."""
    warehouse = replay(
        spark, source, operations.match_reservation_pickups, [RESERVATIONS, RENTALS]
    )
    return warehouse.read(operations.RESERVATION_PICKUPS)
