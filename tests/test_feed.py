"""Tests for partner feed validation. All records, valid or malformed, are synthetic."""

import json
import random
from datetime import datetime
from decimal import Decimal

from tests.support import collect_sorted_tuples
from yardstar.model.operational import FEED
from yardstar.plans import staging
from yardstar.sources import feed
from yardstar.sources.extracts import resolve_extracts
from yardstar.sources.warehouse import Warehouse


def make_feed_records(*pairs):
    return [
        {"remessa_id": record_id, "tabela": table, "registro": text}
        for record_id, (table, text) in enumerate(pairs)
    ]


def collect_validation_results(spark, extracts, pairs):
    validated_df = feed.validate_records(
        resolve_extracts(spark, extracts(remessas=make_feed_records(*pairs))).all(FEED)
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(
            validated_df, "remessa_id", "resultado", "campo"
        )
    ]


def make_rental_record(**fields):
    return "locacoes", json.dumps(fields)


def test_record_must_be_single_complete_json_object(spark, extracts):
    malformed = [None, "", "null", '"x"', "[]", "[{}]", "{'a':'1'}"]
    malformed += ["{} x", "{}{}", "{},", "{},{}", "{}]", '{},{"_seal":"1"}]}']
    malformed += [
        '{"a":"1",}',
        '{"a":NaN}',
        '{"email":"x\ny"}',
        '{"email":"x\n}',
        '{"email":"\\x"}',
        '{a:"1"}',
    ]
    valid = [
        "{}",
        ' \n{"unknown": [1, {"b": null}]}\t',
        '{"_seal":"1","broken":"x","CLIENTE_ID":"x"}',
    ]
    results = collect_validation_results(
        spark, extracts, [("clientes", text) for text in malformed + valid]
    )
    assert results == [("json", None)] * len(malformed) + [("ok", None)] * len(valid)


def test_validation_matches_strict_json_parser_on_fuzzed_records(spark, extracts):
    rng, texts = random.Random(1), []
    for _ in range(3000):
        text = '{"descricao_acessorio": "a\\"\\u00e9", "x": null, "y": ["b"]}'
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice([*'{}[]",:\\ \n1', ""])
                + text[pos + rng.choice([0, 1, 1, 9, 99]) :]
            )
        texts.append(text)

    def get_expected_status(text):
        try:
            return "ok" if isinstance(json.loads(text), dict) else "json"
        except ValueError:
            return "json"

    results = collect_validation_results(
        spark, extracts, [("acessorios", text) for text in texts]
    )
    assert [
        text
        for text, (status, _) in zip(texts, results)
        if status != get_expected_status(text)
    ] == []


def test_values_must_match_type_format_exactly(spark, extracts):
    invalid_dates = ["2025-02-29", "2025-1-01", "0000-01-01"]
    invalid_timestamps = [
        "2025-01-01" + time
        for time in (
            "",
            "T10:00:00",
            " 24:00:00",
            " 23:59:60",
            " 10:00:00.5",
            " 10:00:00\n",
        )
    ]
    invalid_values = {
        "locacao_id": ["", " 1", "1\n", "-1", "+1", "1.0", "١", "1" * 19],
        "retirada_real": [day + " 10:00:00" for day in invalid_dates]
        + invalid_timestamps,
        "valor_final": [
            "1,50",
            ".5",
            "1.",
            "1e2",
            "+1",
            "99999999.995",
            "-99999999.995",
            "9" * 60,
        ],
    }
    valid_values = {
        "locacao_id": ["0", "007", "9" * 18, None],
        "retirada_real": [
            "2024-02-29 23:59:59",
            "2024-03-10 02:30:00",
            "1582-10-10 00:00:00",
        ],
        "valor_final": ["-0", "99999999.994", "0" * 60 + "1", "1." + "9" * 60],
    }
    for values, expected_status in ((invalid_values, "tipo"), (valid_values, "ok")):
        cases = [(name, text) for name, texts in values.items() for text in texts]
        results = collect_validation_results(
            spark,
            extracts,
            [make_rental_record(**{name: text}) for name, text in cases],
        )
        assert [
            case
            for case, (status, _) in zip(cases, results)
            if status != expected_status
        ] == []


def test_reports_first_error_in_column_order(spark, extracts):
    cases = {
        (None, "{}"): ("tabela", None),
        ("LOCACOES", "broken"): ("tabela", None),
        make_rental_record(valor_final="x", cliente_id="x"): ("tipo", "cliente_id"),
        ("clientes", '{"tipo_pessoa": "FF", "data_cadastro": "x"}'): (
            "tipo",
            "data_cadastro",
        ),
        ("clientes", '{"tipo_pessoa": " F"}'): ("largura", "tipo_pessoa"),
        ("clientes", '{"tipo_pessoa": "😀   ", "valor_final": "x"}'): ("ok", None),
        ("clientes", '{"cliente_id": "x", "cliente_id": null}'): ("ok", None),
        ("clientes", '{"cliente_id": "1", "cliente_id": "x"}'): ("tipo", "cliente_id"),
    }
    assert collect_validation_results(spark, extracts, cases) == list(cases.values())


def test_rounds_money_half_away_from_zero_and_preserves_text(spark, extracts):
    source = extracts(
        remessas=make_feed_records(
            make_rental_record(
                valor_previsto="1.005", valor_final="-1.005", protecoes_extras=" é "
            )
        )
    )
    staged_df = staging.stage_rentals(spark, source).select(
        "valor_previsto", "valor_final", "protecoes_extras"
    )
    assert collect_sorted_tuples(staged_df) == [
        (Decimal("1.01"), Decimal("-1.01"), " é ")
    ]


def test_defaults_fill_omitted_fields_but_not_nulls(spark, extracts):
    explicit_nulls = '{"criado_em": null, "situacao_reserva": null}'
    source = extracts(
        remessas=make_feed_records(("reservas", "{}"), ("reservas", explicit_nulls))
    )
    filled_rows = collect_sorted_tuples(
        staging.apply_source_defaults(spark, source),
        "padroes",
        "criado_em",
        "situacao_reserva",
    )
    assert filled_rows == [(0, None, None), (2, datetime(2025, 10, 1), "Ativa")]


def test_staging_one_table_preserves_quarantined_records_of_other_tables(
    spark, extracts, root
):
    source = extracts(
        remessas=make_feed_records(
            ("clientes", "broken"), make_rental_record(locacao_id="x"), ("multas", "{}")
        )
    )
    for stage in (
        staging.stage_customers,
        staging.stage_rentals,
        staging.stage_rentals,
    ):
        stage(spark, source, root)
    quarantined = collect_sorted_tuples(
        Warehouse(spark, root).read(feed.FEED_QUARANTINE),
        "remessa_id",
        "registro",
        "resultado",
    )
    assert quarantined == [
        (0, "broken", "json"),
        (1, '{"locacao_id": "x"}', "tipo"),
        (2, "{}", "tabela"),
    ]
