"""Test streaming jobs across micro-batches: late data, corrections and failure recovery."""

from datetime import datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.example import ROWS, SETTINGS
from tests.support import SOURCE_TABLES, collect_sorted_tuples, write_table
from yardstar.model.operational import CUSTOMERS, staged
from yardstar.model.star import DIM_CUSTOMER, DIM_TIME, DIM_VEHICLE, DIM_YARD
from yardstar.plans.readable import read_denormalized
from yardstar.plans.staging import stage_customers
from yardstar.plans.tables import load_tables
from yardstar.sources.feed import FEED_QUARANTINE
from yardstar.sources.warehouse import Warehouse
from yardstar.streaming import loading, matrix, operations
from yardstar.streaming.inbox import Inbox


class CrashesAfterPublishing(Warehouse):
    def publish(self, *versions, notes=None):
        super().publish(*versions, notes=notes)
        if notes:
            raise OSError("planted crash")


class CrashesBeforePublishing(Warehouse):
    def publish(self, *versions, notes=None):
        if notes:
            raise OSError("planted crash")
        super().publish(*versions)


@pytest.fixture
def deliver(spark, root, tmp_path):
    """Return a helper that writes rows to the inbox, runs a job to completion and reopens the warehouse."""
    file_ids = count()

    def run(job, writer=Warehouse, **tables):
        for name, rows in tables.items():
            write_table(
                tmp_path / "inbox" / f"{name}.parquet" / f"{next(file_ids)}.parquet",
                SOURCE_TABLES[name],
                rows,
            )
        job(
            writer(spark, root), Inbox(str(tmp_path / "inbox"), state_partitions=2)
        ).awaitTermination()
        return Warehouse(spark, root)

    return run


@pytest.fixture
def dimensions(spark, extracts, root):
    load_tables(
        spark, extracts(**ROWS), root, SETTINGS, DIM_TIME, DIM_VEHICLE, DIM_YARD
    )


def make_rental(extract_day, returned_at=None, number=1):
    return_fields = (
        {"patio_devolucao_id": returned_at, "devolucao_real": "2024-01-02"}
        if returned_at
        else {}
    )
    return {
        "locacao_id": number,
        "veiculo_id": 100,
        "extraido_em": datetime(2024, 2, extract_day),
        **return_fields,
    }


def test_late_record_does_not_reopen_closed_rental(deliver):
    def ingest_rentals(*rows):
        warehouse = deliver(operations.maintain_open_rentals, locacoes=rows)
        return collect_sorted_tuples(
            warehouse.read(operations.OPEN_RENTALS), "locacao_id"
        )

    assert ingest_rentals(make_rental(1), make_rental(1, number=2)) == [(1,), (2,)]
    assert ingest_rentals(make_rental(3, returned_at=1)) == [(2,)]
    assert ingest_rentals(make_rental(2)) == [(2,)]


def test_customer_upsert_keeps_surrogate_key_and_uses_earliest_tax_id(deliver):
    def upsert_customer(day):
        row = {
            "cliente_id": 1,
            "cpf_cnpj": str(day),
            "email": str(day),
            "extraido_em": datetime(2024, 1, day),
        }
        warehouse = deliver(loading.maintain_customers, clientes=[row])
        return collect_sorted_tuples(
            warehouse.read(loading.LIVE_CUSTOMERS), "sk_cliente", "cpf_cnpj", "email"
        )

    [(surrogate_key, _, _)] = upsert_customer(5)
    assert upsert_customer(7) == [(surrogate_key, "5", "7")]
    assert upsert_customer(3) == [(surrogate_key, "3", "7")]


@pytest.mark.usefixtures("dimensions")
def test_correction_moves_rental_to_another_matrix_cell(deliver):
    def update_matrix(*rows):
        return collect_sorted_tuples(
            deliver(matrix.maintain_matrix, locacoes=rows).read(matrix.LIVE_MATRIX)
        )

    assert update_matrix(make_rental(2, 1), make_rental(2, 1, number=2)) == [
        ("Centro", "Centro", 2, 2, 100)
    ]
    expected_split = [("Centro", "Centro", 1, 2, 50), ("Centro", "Porto", 1, 2, 50)]
    assert (
        update_matrix(make_rental(3, 2), make_rental(1, 2, number=2)) == expected_split
    )
    assert update_matrix(make_rental(3, 2), make_rental(4, number=2)) == [
        ("Centro", "Porto", 1, 1, 100)
    ]


@pytest.mark.usefixtures("dimensions")
def test_movement_uses_earliest_extracted_version(deliver):
    def ingest_movement(row):
        movements_df = read_denormalized(
            deliver(loading.maintain_moves, locacoes=[row]), loading.LIVE_MOVES
        )
        return collect_sorted_tuples(
            movements_df, "sk_movimentacao_patio", "patio_destino_id"
        )

    [(surrogate_key, _)] = ingest_movement(make_rental(5, returned_at=1))
    assert ingest_movement(make_rental(6, returned_at=2)) == [(surrogate_key, 1)]
    assert ingest_movement(make_rental(4, returned_at=2)) == [(surrogate_key, 2)]


@pytest.mark.parametrize("writer", [CrashesAfterPublishing, CrashesBeforePublishing])
def test_feed_records_are_ingested_exactly_once_after_crash(deliver, writer):
    # The second record is intentionally malformed JSON.
    records = [
        {"remessa_id": n, "tabela": "clientes", "registro": text}
        for n, text in enumerate(["{}", "{"])
    ]
    with pytest.raises(StreamingQueryException, match="planted crash"):
        deliver(loading.ingest_feed, writer, remessas=records)
    warehouse = deliver(loading.ingest_feed)
    assert collect_sorted_tuples(warehouse.read(staged(CUSTOMERS)), "remessa_id") == [
        (0,)
    ]
    assert collect_sorted_tuples(warehouse.read(FEED_QUARANTINE), "remessa_id") == [
        (1,)
    ]


@pytest.mark.parametrize("writer", [CrashesAfterPublishing, CrashesBeforePublishing])
def test_state_is_recovered_after_crash(deliver, writer):
    with pytest.raises(StreamingQueryException, match="planted crash"):
        deliver(operations.maintain_pickup_windows, writer, locacoes=[make_rental(1)])
    warehouse = deliver(
        operations.maintain_pickup_windows,
        locacoes=[make_rental(2), make_rental(2, number=2)],
    )
    assert (
        collect_sorted_tuples(warehouse.read(operations.PICKUP_WINDOWS), "retiradas")
        == [(2,)] * 4
    )


def test_polling_job_reads_dimensions_loaded_after_startup(
    spark, extracts, root, tmp_path
):
    def ingest_rental(number):
        write_table(
            tmp_path / f"{number}.parquet",
            SOURCE_TABLES["locacoes"],
            [make_rental(1, 2, number)],
        )
        (tmp_path / f"{number}.parquet").rename(input_dir / f"{number}.parquet")
        # The first call may return after a poll that listed the directory just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return collect_sorted_tuples(Warehouse(spark, root).read(matrix.LIVE_MATRIX))

    input_dir = tmp_path / "inbox" / "locacoes.parquet"
    input_dir.mkdir(parents=True)
    load_tables(spark, extracts(), root, SETTINGS, DIM_TIME, DIM_VEHICLE, DIM_YARD)
    query = matrix.maintain_matrix(
        Warehouse(spark, root),
        Inbox(str(input_dir.parent), poll_every="100 milliseconds"),
    )
    try:
        assert ingest_rental(1) == []
        load_tables(spark, extracts(**ROWS), root, SETTINGS, DIM_VEHICLE, DIM_YARD)
        assert ingest_rental(2) == [("Centro", "Porto", 1, 1, 100)]
    finally:
        query.stop()


def test_matches_pickup_that_arrives_before_its_reservation(spark, deliver):
    def ingest_and_match(**tables):
        warehouse = deliver(operations.match_reservation_pickups, **tables)
        return collect_sorted_tuples(
            warehouse.read(operations.RESERVATION_PICKUPS),
            "locacao_id",
            "atraso_minutos",
        )

    original_conf = spark.conf.getAll
    times = [
        "2024-01-01",
        "2024-01-01 23:59:59.999999",
        "2024-01-03",
        "2024-01-03 00:00:00.000001",
    ]
    pickups = [
        {"locacao_id": n, "reserva_id": 1, "retirada_real": time}
        for n, time in enumerate(times)
    ]
    reservation = {"reserva_id": 1, "retirada_prevista": "2024-01-02"}
    assert ingest_and_match(locacoes=pickups, reservas=[]) == []
    assert ingest_and_match(locacoes=pickups, reservas=[reservation] * 2) == [
        (0, -1440),
        (1, -1),
        (2, 1440),
    ]
    assert spark.conf.getAll == original_conf
