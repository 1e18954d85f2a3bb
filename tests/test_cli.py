import json

import pytest

from tests.example import ROWS
from tests.support import SOURCE_TABLES, collect_sorted_tuples, write_table
from yardstar.cli import main
from yardstar.jobs import JOBS


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_cli(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        main([*args, "--output", output_path])
        return collect_sorted_tuples(spark.read.parquet(output_path))

    return run_cli


def test_pipeline_steps_run_as_separate_commands(extracts, root, result_of, capsys):
    warehouse_args = ["--warehouse", root]
    main(["extract", "--source", extracts(**ROWS), *warehouse_args])
    assert ("dim_motorista", 0, 2, 0, 2) in result_of(
        "load", "dimensions", *warehouse_args, "--home-company", "Empresa Serra"
    )
    assert ("fato_locacao", 0, 5, 0, 5) in result_of(
        "load", "facts", *warehouse_args, "--as-of", "2024-05-10"
    )
    assert ("fato_locacao", 5, 0, 1, 5) in result_of(
        "load", "facts", *warehouse_args, "--as-of", "2024-05-11", "--merge-facts"
    )
    assert ("transition_matrix", 4, 5) in result_of("publish", *warehouse_args)
    assert {row[-1] for row in result_of("audit", *warehouse_args)} == {0}
    assert ("check_primary_keys", "grupos_veiculos", 1) in result_of(
        "check", *warehouse_args
    )
    assert result_of("job", "moves_by_origin", *warehouse_args) == [
        ("Centro", 3),
        ("Porto", 2),
    ]
    assert len(result_of("job", "customer_rental_history", *warehouse_args)) == 7
    main(["compact", "dw.fato_locacao", *warehouse_args])
    query = """SELECT origem_frota, count(*) AS rentals
                  FROM dw.Fato_Locacao JOIN dw.Dim_Veiculo USING (sk_veiculo) GROUP BY origem_frota"""
    assert result_of("sql", query, *warehouse_args) == [("Externa", 3), ("Propria", 2)]
    main(["status", *warehouse_args])
    assert "dw.fato_locacao\t5\t" in capsys.readouterr().out
    main(["status", "--superseded", *warehouse_args])
    superseded = capsys.readouterr().out
    assert superseded.count("/dw/fato_locacao/") == 2 and "/dw/dim_" not in superseded


def test_run_with_feed_loads_latest_correction(extracts, root, result_of):
    # Synthetic rental counter records: a customer, a correction sent the same night, and a record without an ID.
    payloads = [
        {"cliente_id": "9", "nome_completo": "Antes"},
        {"cliente_id": "9", "nome_completo": "Depois"},
        {},
    ]
    records = [
        {
            "remessa_id": n,
            "tabela": "clientes",
            "registro": json.dumps({"tipo_pessoa": "F", **fields}),
        }
        for n, fields in enumerate(payloads)
    ]
    counts = result_of(
        "run",
        "--source",
        extracts(**ROWS, remessas=records),
        "--warehouse",
        root,
        "--with-feed",
    )
    assert len(counts) == 13 and ("dim_cliente", 5) in counts
    assert result_of("resume", "--warehouse", root) == counts
    query = """SELECT nome_completo, (SELECT count(*) FROM staging.clientes) AS staged
                  FROM dw.dim_cliente WHERE cliente_id_oltp = 9"""
    assert result_of("sql", query, "--warehouse", root) == [("Depois", 7)]


def test_job_command_applies_settings(extracts, result_of):
    source = extracts(**ROWS)
    moves = result_of(
        "job", "moves_by_origin", "--source", source, "--last-day", "2026-12-31"
    )
    assert moves == [("Centro", 4), ("Porto", 2)]
    assert (
        len(
            result_of(
                "job",
                "customer_history",
                "--source",
                source,
                "--extracted-before",
                "2024-01-02",
            )
        )
        == 3
    )


def test_stream_command_ingests_available_files(root, result_of, tmp_path):
    write_table(
        tmp_path / "inbox/locacoes.parquet/night.parquet",
        SOURCE_TABLES["locacoes"],
        ROWS["locacoes"],
    )
    main(
        [
            "stream",
            "open-rentals",
            "--inbox",
            str(tmp_path / "inbox"),
            "--warehouse",
            root,
        ]
    )
    assert result_of(
        "sql", "SELECT locacao_id FROM live.locacoes_abertas", "--warehouse", root
    ) == [(4,)]


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in JOBS)
