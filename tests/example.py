"""Two weeks of synthetic data for two companies, small enough to verify by hand."""

from datetime import datetime

from yardstar.settings import Settings

PARTNER_COMPANY = "Empresa Serra"
SETTINGS = Settings(as_of=datetime(2024, 5, 10, 12))


def _make_rental(
    rental_id, customer_id, vehicle_id, yard_ids, timestamps, **extra_fields
):
    return {
        "locacao_id": rental_id,
        "cliente_id": customer_id,
        "motorista_id": customer_id * 10,
        "veiculo_id": vehicle_id,
        **dict(zip(("patio_retirada_id", "patio_devolucao_id"), yard_ids)),
        **dict(
            zip(("retirada_real", "devolucao_prevista", "devolucao_real"), timestamps)
        ),
        **extra_fields,
    }


def _make_reservation(reservation_id, group_id, pickup_time, status="Ativa"):
    timestamps = {
        "criado_em": "2024-05-01",
        "retirada_prevista": pickup_time,
        "devolucao_prevista": "2024-05-23 15:00",
    }
    return {
        "reserva_id": reservation_id,
        "cliente_id": 1,
        "grupo_id": group_id,
        "situacao_reserva": status,
        **timestamps,
    }


ROWS = {
    "clientes": [
        {"cliente_id": 1, "endereco_cidade": "Vila Um", "cpf_cnpj": "111"},
        {
            "cliente_id": 1,
            "tipo_pessoa": "J",
            "endereco_cidade": "Filial",
            "extraido_em": "2024-01-02",
        },
        {"cliente_id": 2, "empresa_id": PARTNER_COMPANY},
        {"cliente_id": 3},
    ],
    "motoristas": [
        {"motorista_id": 10, "cliente_id": 1},
        {"motorista_id": 20, "cliente_id": 2, "empresa_id": PARTNER_COMPANY},
        # The driver and the customer belong to different companies.
        {"motorista_id": 30, "cliente_id": 3, "empresa_id": PARTNER_COMPANY},
    ],
    "patios": [
        {"patio_id": 1, "nome": "Centro"},
        {"patio_id": 2, "nome": "Porto", "empresa_id": PARTNER_COMPANY},
    ],
    "grupos_veiculos": [
        {"grupo_id": 1, "nome_grupo": "Básico"},
        {"grupo_id": 1, "nome_grupo": "Van", "empresa_id": PARTNER_COMPANY},
        {"grupo_id": 2, "nome_grupo": "Sem frota"},
    ],
    "veiculos": [
        {"veiculo_id": 100, "marca": "A", "modelo": "A1"},
        {"veiculo_id": 101, "situacao": "Alugado"},
        {
            "veiculo_id": 200,
            "marca": "B",
            "modelo": "B1",
            "empresa_id": PARTNER_COMPANY,
        },
    ],
    "reservas": [
        _make_reservation(1, 1, "2024-05-20 15:00"),
        _make_reservation(2, 1, "2024-05-20 15:01"),
        _make_reservation(3, 1, "2024-05-21 15:00", "Cancelada"),
        _make_reservation(4, 2, "2024-05-21 15:00"),
    ],
    "locacoes": [
        _make_rental(
            1,
            1,
            100,
            (1, 1),
            ("2024-05-01", "2024-05-03", "2024-05-02 23:50"),
            valor_final="100",
        ),
        _make_rental(
            2, 1, 100, (1, 1), ("2024-05-04", "2024-05-05", "2024-05-05 12:00")
        ),
        _make_rental(
            3,
            2,
            200,
            (1, 2),
            ("2024-05-04", "2024-05-06", "2024-05-06"),
            valor_final="100",
        ),
        _make_rental(4, 2, 101, (2, 1), ("2024-05-09", "2024-05-13", None)),
        # Rejected as rentals (invalid driver and pickup date, respectively), but valid as vehicle movements.
        _make_rental(5, 3, 200, (2, 1), ("2024-05-07", "2024-05-08", "2024-05-08")),
        _make_rental(6, 1, 200, (2, 2), ("2019-12-30", "2020-01-02", "2020-01-02")),
        # Valid as a rental but not as a vehicle movement: the return date is outside the calendar range.
        _make_rental(
            7,
            1,
            200,
            (1, 2),
            ("2025-12-30", "2025-12-31", "2026-01-02"),
            valor_final="100",
        ),
    ],
}


def with_incremental_extract(**changes_by_table):
    """Return the example rows plus a later extract. Each change is merged over the first row with its id, if any."""
    rows_by_table = dict(ROWS)
    for table, changes in changes_by_table.items():
        for change in changes:
            id_column, id_value = next(iter(change.items()))
            original = next(
                (row for row in ROWS[table] if row[id_column] == id_value), {}
            )
            rows_by_table[table] = [
                *rows_by_table[table],
                {**original, **change, "extraido_em": "2024-06-01"},
            ]
    return rows_by_table
