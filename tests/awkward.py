"""Generate small source extracts with a high rate of edge cases and invalid data.

All names, tax ids, emails and malformed records are synthetic. Values come from low-cardinality pools,
so ids collide across companies and timestamps tie or fall exactly on boundaries. Keys are skewed:
one customer, vehicle and yard account for a third of the rentals.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import HOME_COMPANY, SOURCE_TABLES

COMPANY_NAMES = [HOME_COMPANY, "Empresa Alfa", "Empresa Zênite"]
EXTRACT_TIMESTAMPS = [
    datetime(2024, 3, 9, 23),
    datetime(2025, 6, 20),
    datetime(2025, 6, 30, 23, 59, 59, 999999),
    datetime(2025, 7, 1),
    datetime(2025, 9, 30, 23),
]
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2019, 12, 31, 23, 59, 59),
    datetime(2020, 1, 1),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 3, 22),
    datetime(2025, 10, 1),
    datetime(2025, 12, 31, 0, 30),
    datetime(2025, 12, 31, 23, 59, 59),
    datetime(2026, 1, 1),
]
DURATIONS = [
    timedelta(seconds=seconds)
    for seconds in (-86832, 0, 0.000001, 432, 21600, 86400, 86831.999999, 86832)
]
DURATIONS += [timedelta(days=days) for days in (1, 2, 3, 7, 11, 90, 400)]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "0.01", "-35.50", "100", "100", "200", "260.45", "99999999.99")
]
NAMES = [
    "Ana Béla Souza",
    "ANA BELA SOUZA",
    "Ana Bela Sousa",
    "Ana Bella Souza",
    "Ana Beal Souza",
    "Zé Lima",
]
NAMES += ["", "n" * 256]
GROUP_NAMES = ["Luxo", "luxo", "Compacto", "Utilitário"]
CITIES = [
    "Vila Um",
    "VILA UM",
    "Vila Um ",
    "São Dois",
    "Sa\N{COMBINING TILDE}o Dois",
    "",
    None,
]
ADDRESSES = [
    "Rua A, Vila Um - XA",
    "Rua A, 12, Vila Um - XA",
    "Av. Rio-Sul, Dois - XB",
    "Rua A, 900",
    "Rua, - X",
    "",
]
MALFORMED_RECORDS = [None, "", "[]", "sem dados", '{"cliente_id": "1', "{}"]
MALFORMED_VALUES = [
    "",
    " 7",
    "-1",
    "1" * 19,
    "007",
    "12.345",
    "99999999.995",
    "1e3",
    "2025-02-30 10:00:00",
    "y" * 300,
]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_id(max_id: int) -> int:
        """Return an id up to `max_id`, skewed towards 1, or occasionally the nonexistent `max_id + 1`."""
        return 1 if rng.random() < 0.33 else rng.randint(1, max_id + 1)

    def random_timestamp() -> datetime:
        start = choice(
            [
                datetime(2025, 6, 20),
                datetime(2025, 6, 28),
                datetime(2025, 8, 28),
                datetime(2025, 9, 29),
            ]
        )
        return (
            choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.15
            else start + timedelta(hours=6 * rng.randrange(20))
        )

    def random_amount() -> Decimal:
        return choice(AMOUNTS)

    def random_enum_value(table: str, column: str) -> str:
        allowed = next(
            field.allowed
            for field in SOURCE_TABLES[table].fields
            if field.name == column
        )
        return choice([*allowed * 4, allowed[0], allowed[0].lower(), allowed[-1] + " "])

    def generate_history(
        table: str, num_ids: int, make_row: Callable[[], dict]
    ) -> list[dict]:
        """Generate up to four versions per id, mostly from one company, with nulls and exact duplicates."""
        rows_by_key = {}
        for entity_id in range(1, num_ids + 1):
            state, company = make_row(), COMPANY_NAMES[entity_id % 3]
            for _ in range(rng.randint(1, 4)):
                state = {
                    name: value if rng.random() < 0.25 else state[name]
                    for name, value in make_row().items()
                }
                row = {
                    name: None if entity_id > 1 and rng.random() < 0.03 else value
                    for name, value in state.items()
                }
                source_company = (
                    choice(COMPANY_NAMES)
                    if entity_id > 1 and rng.random() < 0.1
                    else company
                )
                key_fields = {
                    SOURCE_TABLES[table].id: entity_id,
                    "empresa_id": source_company,
                    "extraido_em": choice(EXTRACT_TIMESTAMPS),
                }
                rows_by_key[tuple(key_fields.values())] = row | key_fields
        rows_with_duplicates = [
            *rows_by_key.values(),
            *rng.sample(list(rows_by_key.values()), len(rows_by_key) // 10),
        ]
        rng.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def make_customer() -> dict:
        number = rng.randrange(150)
        return {
            "nome_completo": choice(NAMES),
            "cpf_cnpj": choice(
                [
                    f"{number:011d}",
                    f"000.000.0{number // 100:02d}-{number % 100:02d}",
                    "123",
                    "",
                ]
            ),
            "tipo_pessoa": random_enum_value("clientes", "tipo_pessoa"),
            "email": choice(
                [f"p{number}@mail.example", f" P{number}@Mail.example ", "sem email"]
            ),
            "telefone": choice([f"{rng.randrange(150):011d}", "0" * 21]),
            "endereco_cidade": choice(CITIES),
            "endereco_estado": choice(["XA", None]),
            "data_cadastro": random_timestamp(),
        }

    def make_driver() -> dict:
        licence = {
            "cnh": str(rng.randrange(60)),
            "cnh_categoria": choice(["B", "ABCDEF"]),
        }
        return {
            "cliente_id": random_id(30),
            "nome_completo": choice(NAMES),
            "cnh_validade": random_timestamp().date(),
            **licence,
        }

    def make_vehicle() -> dict:
        return {
            "placa": f"AAA{rng.randrange(40)}",
            "chassi": "9" * choice([17, 18]),
            "grupo_id": random_id(4),
            "vaga_atual_id": choice([None, random_id(15), random_id(15)]),
            "marca": choice(["Marca A", "Marca B"]),
            "cambio": random_enum_value("veiculos", "cambio"),
            "situacao": random_enum_value("veiculos", "situacao"),
        }

    def make_reservation() -> dict:
        pickup_time = random_timestamp()
        return {
            "cliente_id": random_id(30),
            "grupo_id": random_id(4),
            "patio_retirada_id": random_id(8),
            "criado_em": pickup_time - choice(DURATIONS),
            "retirada_prevista": pickup_time,
            "devolucao_prevista": pickup_time + choice(DURATIONS),
            "situacao_reserva": random_enum_value("reservas", "situacao_reserva"),
        }

    def make_rental() -> dict:
        pickup_time = random_timestamp()
        return {
            "reserva_id": choice([None, random_id(120)]),
            "cliente_id": random_id(30),
            "motorista_id": random_id(30),
            "veiculo_id": random_id(20),
            "patio_retirada_id": random_id(8),
            "patio_devolucao_id": random_id(10),
            "retirada_real": pickup_time,
            "devolucao_prevista": pickup_time + choice(DURATIONS),
            "devolucao_real": (
                None if rng.random() < 0.2 else pickup_time + choice(DURATIONS)
            ),
            "valor_previsto": random_amount(),
            "valor_final": choice([None, random_amount(), random_amount()]),
            "protecoes_extras": choice(
                [
                    None,
                    "",
                    " ; ",
                    "Básica",
                    "BÁSICA; Pneus ;básica",
                    "Pneus;" + "z" * 40000,
                ]
            ),
        }

    def make_charge() -> dict:
        due_date = date(2025, 10, 1) - timedelta(
            days=choice([-1, 0, 1, 30, 31, 90, 91])
        )
        status = random_enum_value("cobrancas", "status_pago")
        return {
            "locacao_id": random_id(250),
            "valor": random_amount(),
            "vencimento": due_date,
            "status_pago": status,
        }

    def make_service_record() -> dict:
        event_type = choice(
            ["Avaria", random_enum_value("prontuarios_veiculos", "tipo_evento")]
        )
        return {
            "veiculo_id": random_id(20),
            "data_evento": random_timestamp().date(),
            "tipo_evento": event_type,
            "custo_evento": random_amount(),
        }

    def make_photo() -> dict:
        vehicle_id = random_id(20)
        purpose = random_enum_value("fotos_veiculos", "finalidade")
        return {
            "veiculo_id": vehicle_id,
            "finalidade": purpose,
            "enviado_em": random_timestamp(),
        }

    def make_raw_record(record_id: int) -> dict:
        table, fields = choice(
            [
                ("clientes", {"cliente_id": random_id(40), **make_customer()}),
                ("reservas", {"reserva_id": random_id(200), **make_reservation()}),
                ("locacoes", {"locacao_id": random_id(400), **make_rental()}),
                (
                    "acessorios",
                    {
                        "acessorio_id": random_id(4),
                        "nome_acessorio": choice(["GPS", "Água", "gps", "a" * 101]),
                    },
                ),
                (
                    "veiculos_acessorios",
                    {"veiculo_id": random_id(5), "acessorio_id": random_id(6)},
                ),
            ]
        )
        corrupted_fields = {
            name: choice([None, *MALFORMED_VALUES])
            for name in [*fields, "extra"]
            if rng.random() < 0.05
        }
        payload = {
            name: value
            for name, value in (fields | corrupted_fields).items()
            if rng.random() < 0.9
        }
        payload_json = json.dumps(
            {
                name: None if value is None else str(value)
                for name, value in payload.items()
            }
        )
        return {
            "remessa_id": record_id,
            "tabela": (
                choice([None, "multas", table.upper()])
                if rng.random() < 0.05
                else table
            ),
            "registro": (
                choice(MALFORMED_RECORDS) if rng.random() < 0.1 else payload_json
            ),
            "empresa_id": choice(COMPANY_NAMES),
            "extraido_em": choice(EXTRACT_TIMESTAMPS),
        }

    vehicle_groups = [
        {
            "grupo_id": group_id,
            "nome_grupo": choice(
                [*GROUP_NAMES, f"Raro {group_id}", "Luxo" if group_id == 1 else None]
            ),
            "tarifa_diaria_base": random_amount(),
            "empresa_id": company,
            "extraido_em": extracted_at,
        }
        for group_id in range(1, 5)
        for company in COMPANY_NAMES
        for extracted_at in (EXTRACT_TIMESTAMPS[0], EXTRACT_TIMESTAMPS[-1])
    ]
    drivers = generate_history("motoristas", 30, make_driver)
    for row in drivers:
        if row["motorista_id"] % 5:
            row["cliente_id"] = row["motorista_id"]
    return {
        "clientes": generate_history("clientes", 30, make_customer),
        "motoristas": drivers,
        "patios": generate_history(
            "patios",
            10,
            lambda: {
                "nome": f"Pátio {rng.randrange(14)}",
                "endereco": choice(ADDRESSES),
            },
        ),
        "vagas": generate_history(
            "vagas",
            15,
            lambda: {"patio_id": random_id(10), "ocupada": choice([True, False, None])},
        ),
        "grupos_veiculos": vehicle_groups,
        "veiculos": generate_history("veiculos", 20, make_vehicle),
        "reservas": generate_history("reservas", 120, make_reservation),
        "locacoes": generate_history("locacoes", 250, make_rental),
        "cobrancas": generate_history("cobrancas", 200, make_charge),
        "prontuarios_veiculos": generate_history(
            "prontuarios_veiculos", 60, make_service_record
        ),
        "fotos_veiculos": generate_history("fotos_veiculos", 200, make_photo),
        "remessas": [make_raw_record(record_id) for record_id in range(300)],
    }
