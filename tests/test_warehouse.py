"""End-to-end warehouse tests against manually calculated results."""

from dataclasses import replace
from datetime import datetime
from glob import glob

import pyarrow.parquet as pq
import pytest

from tests.example import ROWS, SETTINGS, with_incremental_extract
from tests.support import connect_duckdb, collect_sorted_tuples
from yardstar.crosscheck import load_sql
from yardstar.learning.anomalies import detect_unusual_rentals
from yardstar.model import star
from yardstar.model.operational import RENTALS
from yardstar.model.star import STAR_TABLES
from yardstar.plans import backfill, inventory, keys, load, staging, tables
from yardstar.quality.audit import IntegrityError, audit
from yardstar.quality.constraints import check_domains
from yardstar.reports.management import report_yard_control
from yardstar.settings import DEFAULTS
from yardstar.sources.extracts import SchemaMismatch, resolve_extracts
from yardstar.sources.files import FileStore
from yardstar.sources.warehouse import Warehouse

UPDATED_ROWS = with_incremental_extract(
    clientes=[
        {"cliente_id": 1, "endereco_cidade": None, "cpf_cnpj": "999"},
        {"cliente_id": 2, "nome_completo": None},
        {"cliente_id": 0},
    ],
    veiculos=[{"veiculo_id": 100, "situacao": "Alugado"}],
    locacoes=[
        {"locacao_id": 4, "devolucao_real": "2024-05-13"},
        {"locacao_id": 5, "motorista_id": 10},
    ],
)


def test_incremental_load_keeps_surrogate_keys_stable_and_contiguous(spark, awkward):
    first, second = backfill.backfill(
        spark,
        awkward,
        STAR_TABLES,
        backfill.get_two_load_settings(DEFAULTS),
        audited=False,
    )
    for table in STAR_TABLES[1:]:
        before, after = (
            collect_sorted_tuples(snapshot.read(table), table.id, *table.key)
            for snapshot in (first, second)
        )
        assert before and after[: len(before)] == before, table
        assert [row[0] for row in after] == list(range(1, len(after) + 1)), table
        assert len(after) > len(before) or table is star.DIM_YARD, table


def test_surrogate_key_assignment_is_incremental_and_idempotent(spark, awkward, root):
    assigned = collect_sorted_tuples(
        keys.assign_surrogate_keys(spark, awkward), "sk", "carga", "sk_carga_1"
    )
    load_ids = sorted(
        load_id
        for *_, load_id in connect_duckdb(awkward)
        .execute(load_sql("assign_surrogate_keys"))
        .fetchall()
    )
    assert assigned == [
        (key, load_id, key if load_id == 1 else None)
        for key, load_id in enumerate(load_ids, start=1)
    ]

    warehouse = Warehouse(spark, root)
    rentals_df = resolve_extracts(spark, awkward).all(RENTALS)
    first, rerun = (
        collect_sorted_tuples(
            keys.extend_key_map(warehouse, keys.RENTAL_KEYS, rentals_df, load_id)
        )
        for load_id in (1, 2)
    )
    assert first == rerun and len(first) == len(load_ids)


def test_merge_is_idempotent(spark, awkward):
    load_settings = [*backfill.get_two_load_settings(DEFAULTS), DEFAULTS]
    snapshots = backfill.backfill(
        spark,
        awkward,
        [star.FACT_RENTAL],
        load_settings,
        audited=False,
        merge_facts=True,
    )
    first, second, rerun = (
        snapshot.version(star.FACT_RENTAL) for snapshot in snapshots
    )
    assert first != second == rerun


def test_extending_time_dimension_does_not_load_additional_facts(spark, extracts, root):
    next_year_reservation = ROWS["reservas"][0] | {
        "reserva_id": 9,
        "devolucao_prevista": "2026-01-05",
    }
    source = extracts(**ROWS | {"reservas": [*ROWS["reservas"], next_year_reservation]})
    assert tables.dim_time(spark, source, root).count() == 2192 + 365
    assert collect_sorted_tuples(
        tables.fact_reservation(spark, source, root), "reserva_id_oltp"
    ) == [(1,), (2,), (3,)]


def test_load_keeps_long_text_only_in_quarantine_and_moves_no_data_files(
    at_scale, extracts, root, monkeypatch, capsys
):
    moved_paths = []
    original_move = FileStore.move
    original_with_new_keys = load.with_new_keys
    monkeypatch.setattr(
        FileStore,
        "move",
        lambda store, src, dst: moved_paths.append(dst)
        or original_move(store, src, dst),
    )
    monkeypatch.setattr(
        load,
        "with_new_keys",
        lambda df, *args: df.explain("formatted") or original_with_new_keys(df, *args),
    )
    source = extracts(
        **ROWS
        | {
            "locacoes": [
                row | {"protecoes_extras": "x" * 5_000} for row in ROWS["locacoes"]
            ]
        }
    )
    warehouse = tables.load_tables(at_scale, source, root, SETTINGS, star.FACT_MOVEMENT)
    query_plans = capsys.readouterr().out
    assert "devolucao_real" in query_plans and "protecoes_extras" not in query_plans
    quarantine_df = warehouse.read(load.get_quarantine_table(star.FACT_MOVEMENT))
    assert collect_sorted_tuples(quarantine_df, "locacao_id", "protecoes_extras") == [
        (7, "x" * 5_000)
    ]
    assert all(path.startswith("_manifests/") for path in moved_paths)


def test_inventory_load_appends_only_missing_days(spark, awkward, root):
    initial_df = inventory.fact_yard_inventory(
        spark, awkward, root, replace(DEFAULTS, as_of=datetime(2025, 8, 1))
    )
    final_df, rerun_df = (
        inventory.fact_yard_inventory(spark, awkward, root) for _ in range(2)
    )
    assert (
        set()
        < set(initial_df.inputFiles())
        < set(final_df.inputFiles())
        == set(rerun_df.inputFiles())
    )
    assert collect_sorted_tuples(final_df) == sorted(
        connect_duckdb(awkward).execute(load_sql("fact_yard_inventory")).fetchall()
    )


def test_merge_updates_amount_and_remaining_days_and_ignores_customer_type_change(
    spark, extracts
):
    later_extract = {"extraido_em": "2025-08-01"}
    customer_versions = [
        {"cliente_id": 1, "tipo_pessoa": "J"},
        {"cliente_id": 1, "tipo_pessoa": "F", **later_extract},
    ]
    base_rental = {
        "motorista_id": 10,
        "veiculo_id": 100,
        "devolucao_real": "2024-01-02",
    }
    rentals = [
        {"locacao_id": 1},
        {"locacao_id": 2},
        {"locacao_id": 4, "devolucao_real": None},
    ]
    rentals += [
        {"locacao_id": 2, "valor_final": "5", **later_extract},
        {"locacao_id": 3, **later_extract},
    ]
    source = extracts(
        **ROWS
        | {
            "clientes": customer_versions,
            "locacoes": [base_rental | row for row in rentals],
        }
    )
    merged = collect_sorted_tuples(
        backfill.merge_fact_rental(spark, source),
        "locacao_id_oltp",
        "valor_final",
        "acao",
    )
    assert merged == [
        (1, None, "mantida"),
        (2, 5, "alterada"),
        (3, None, "inserida"),
        (4, None, "alterada"),
    ]


def test_table_is_not_published_when_audit_fails(spark, extracts, root, monkeypatch):
    monkeypatch.setattr(
        load,
        "with_new_keys",
        lambda df, table, _: (df.fillna(0, [table.id]), df.count()),
    )
    with pytest.raises(IntegrityError):
        tables.dim_yard(spark, extracts(**ROWS), root)
    assert Warehouse(spark, root).read(star.DIM_YARD).isEmpty()


def test_missing_source_column_fails_extraction(spark, extracts, root):
    source = extracts(**ROWS)
    yards_path = f"{source}/patios.parquet"
    pq.write_table(pq.read_table(yards_path).drop_columns("criado_em"), yards_path)
    with pytest.raises(SchemaMismatch, match="criado_em"):
        staging.extract_to_staging(spark, source, root)
    assert Warehouse(spark, root).versions == {}


@pytest.mark.parametrize(
    "job", [check_domains, report_yard_control, detect_unusual_rentals]
)
def test_renamed_source_column_fails_checks_reports_and_models(spark, extracts, job):
    source = extracts(**ROWS)
    vehicles_path = f"{source}/veiculos.parquet"
    pq.write_table(
        pq.read_table(vehicles_path).rename_columns({"situacao": "estado"}),
        vehicles_path,
    )
    with pytest.raises(SchemaMismatch, match="situacao"):
        job(spark, source)


def test_extract_to_staging_is_idempotent(spark, awkward, root):
    first, second = (
        collect_sorted_tuples(staging.extract_to_staging(spark, awkward, root))
        for _ in range(2)
    )
    assert first == second
