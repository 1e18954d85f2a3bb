from collections import Counter
from datetime import datetime

import pytest

from tests.support import connect_duckdb, collect_sorted_tuples
from yardstar.analytics.rebalancing import fleet_rebalancing_plan, projected_stock
from yardstar.crosscheck import load_sql


def test_plan_prefers_same_state_yards_and_reports_unmet_demand(any_size, extracts):
    def make_reservation(reservation_id, yard, pickup_day, return_day):
        times = {
            "retirada_prevista": datetime(2025, 10, pickup_day),
            "devolucao_prevista": datetime(2025, 10, return_day),
        }
        return {
            "reserva_id": reservation_id,
            "patio_retirada_id": yard,
            "situacao_reserva": "Ativa",
            **times,
        }

    states = {1: "XA", 2: "XA", 3: "XB", 4: "XC", 5: "XD", 6: "XD"}
    source = extracts(
        patios=[
            {"patio_id": yard, "endereco": f"Rua, Vila - {state}"}
            for yard, state in states.items()
        ],
        vagas=[{"vaga_id": yard, "patio_id": yard} for yard in states],
        grupos_veiculos=[{"nome_grupo": "Van"}],
        veiculos=[
            {"veiculo_id": 1, "vaga_atual_id": 2},
            {"veiculo_id": 2, "vaga_atual_id": 3},
            {"veiculo_id": 3, "vaga_atual_id": 3, "situacao": "Manutenção"},
            {"veiculo_id": 4, "situacao": "Alugado"},
            {"veiculo_id": 5, "vaga_atual_id": 2},
            {"veiculo_id": 6, "vaga_atual_id": 6},
        ],
        locacoes=[
            {
                "veiculo_id": 4,
                "patio_devolucao_id": 5,
                "devolucao_prevista": "2025-10-02",
            }
        ],
        reservas=[
            make_reservation(1, 1, 2, 9),
            make_reservation(2, 1, 3, 9),
            make_reservation(3, 4, 5, 9),
            # The vehicle due back at yard 5 covers both of these back-to-back reservations.
            make_reservation(4, 5, 3, 4),
            make_reservation(5, 5, 4, 6),
            # Yard 2 must keep one of its two vans for its own reservation months from now.
            make_reservation(6, 2, 20, 22)
            | {"retirada_prevista": "2026-03-01", "devolucao_prevista": "2026-03-02"},
            # A pickup exactly at the as-of time does not reduce yard 6's opening stock.
            make_reservation(7, 6, 1, 2),
            make_reservation(8, 99, 7, 8),
            make_reservation(9, 1, 8, 9) | {"grupo_id": 99},
        ],
    )
    assert collect_sorted_tuples(fleet_rebalancing_plan(any_size, source)) == [
        (None, None, 1, 1, datetime(2025, 10, 8), "sem_oferta"),
        ("Van", None, 4, 1, datetime(2025, 10, 5), "sem_oferta"),
        ("Van", None, 99, 1, datetime(2025, 10, 7), "sem_oferta"),
        ("Van", 2, 1, 1, datetime(2025, 10, 2), "estado"),
        ("Van", 3, 1, 1, datetime(2025, 10, 2), "rede"),
    ]
    stock_df = projected_stock(any_size, source).where("saldo_inicial != 0")
    assert collect_sorted_tuples(
        stock_df, "patio_id", "saldo_inicial", "saldo_minimo"
    ) == [(2, 2, 1), (3, 1, 1), (6, 1, 0)]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_replaying_upcoming_reservations_after_rebalancing_causes_no_stockouts(
    spark, request, data
):
    source = request.getfixturevalue(data)
    stock = Counter()
    for group, origin, destination, vehicles, *_ in collect_sorted_tuples(
        fleet_rebalancing_plan(spark, source)
    ):
        stock[group, destination] += vehicles
        stock[group, "nowhere" if origin is None else origin] -= vehicles
    events = connect_duckdb(source).execute(load_sql("stock_events")).fetchall()
    for group, yard, _, delta in events:
        stock[group, yard] += delta
        assert delta > 0 or stock[group, yard] >= 0
    assert events and all(
        level >= 0 for (_, yard), level in stock.items() if yard != "nowhere"
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_plan_maximizes_coverage_without_exceeding_yard_surplus(spark, request, data):
    source = request.getfixturevalue(data)
    stock = collect_sorted_tuples(
        projected_stock(spark, source), "grupo_veiculo", "patio_id", "saldo_minimo"
    )
    outbound = Counter()
    inbound = Counter()
    shortage_groups = set()
    for group, origin, destination, vehicles, *_ in collect_sorted_tuples(
        fleet_rebalancing_plan(spark, source)
    ):
        assert vehicles > 0
        outbound[group, origin] += vehicles
        inbound[group, destination] += vehicles
        if origin is None:
            shortage_groups.add(group)
    assert inbound and inbound == {
        (group, yard): -min_stock for group, yard, min_stock in stock if min_stock < 0
    }
    for group, yard, min_stock in stock:
        surplus = max(min_stock, 0)
        assert (
            outbound[group, yard] == surplus
            if group in shortage_groups
            else outbound[group, yard] <= surplus
        )
