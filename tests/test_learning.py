"""Tests for model accuracy on the holdout set and for target leakage."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests import scores
from tests.awkward import generate_edge_case_rows
from tests.support import assert_matches_sql, collect_sorted_tuples
from yardstar.crosscheck import load_sql
from yardstar.learning import (
    anomalies,
    demand,
    outcomes,
    preferences,
    return_yard,
    segments,
)
from yardstar.learning.examples import with_person_type
from yardstar.model.operational import RENTALS
from yardstar.sources.extracts import resolve_extracts
from yardstar.sources.warehouse import Warehouse

MODELS = [
    outcomes.predict_late_return,
    outcomes.predict_reservation_cancellation,
    return_yard.predict_return_yard,
    demand.forecast_yard_demand,
    preferences.recommend_vehicle_groups,
    segments.segment_customers,
    anomalies.detect_unusual_rentals,
]


def group_by_first_column(df):
    groups = defaultdict(list)
    for key, *values in collect_sorted_tuples(df):
        groups[key].append(values)
    return groups


def test_late_return_model_is_accurate_and_saved_model_reproduces_scores(
    spark, sample, root
):
    predictions_df = outcomes.predict_late_return(spark, sample, root)
    auc, bias = scores.compute_auc_and_bias(predictions_df, "atrasou")
    assert auc > 0.68 and abs(bias) < 0.04
    unlabeled_df = with_person_type(resolve_extracts(spark, sample), RENTALS).drop(
        "devolucao_real", "valor_final"
    )
    rescored_df = outcomes.LATE_RETURN_MODEL.score(Warehouse(spark, root), unlabeled_df)
    assert set(
        collect_sorted_tuples(predictions_df, "locacao_id", "probabilidade")
    ) < set(collect_sorted_tuples(rescored_df, "locacao_id", "probabilidade"))


def test_cancellation_model_meets_auc_and_bias_thresholds(spark, sample):
    auc, bias = scores.compute_auc_and_bias(
        outcomes.predict_reservation_cancellation(spark, sample), "cancelada"
    )
    assert auc > 0.74 and abs(bias) < 0.04


def test_return_yard_model_beats_pickup_yard_baseline(spark, sample):
    model_hit_rate, baseline_hit_rate = scores.compute_return_yard_hit_rates(
        sample, return_yard.predict_return_yard(spark, sample)
    )
    assert model_hit_rate > baseline_hit_rate + 0.07


def test_return_yard_predictions_are_well_formed_and_have_no_target_leakage(
    spark, awkward, extracts
):
    predictions_df = return_yard.predict_return_yard(spark, awkward)
    for ranked in group_by_first_column(predictions_df).values():
        ranks, yards, probabilities = zip(*ranked)
        assert ranks == (1, 2, 3) and len(set(yards)) == 3
        assert (
            list(probabilities) == sorted(probabilities, reverse=True)
            and probabilities[-1] >= 0
            and sum(probabilities) <= 1
        )

    rows = generate_edge_case_rows(seed=1)
    for rental in rows["locacoes"]:
        if rental["patio_devolucao_id"] and (
            rental["retirada_real"] or datetime.min
        ) >= datetime(2025, 7, 1):
            rental.update(patio_devolucao_id=99, valor_final=None)
    perturbed_df = return_yard.predict_return_yard(spark, extracts(**rows))
    assert {
        row[:3]: row[3] for row in collect_sorted_tuples(perturbed_df)
    } == pytest.approx(
        {row[:3]: row[3] for row in collect_sorted_tuples(predictions_df)}
    )


def test_models_predict_even_odds_without_training_data(spark, extracts):
    times = {
        "retirada_real": "2025-08-01",
        "devolucao_prevista": "2025-07-01",
        "devolucao_real": "2025-08-02",
    }
    source = extracts(locacoes=[{"cliente_id": None, "patio_devolucao_id": 2, **times}])
    assert collect_sorted_tuples(outcomes.predict_late_return(spark, source)) == [
        (1, True, 0.5)
    ]
    assert collect_sorted_tuples(return_yard.predict_return_yard(spark, source)) == [
        (1, 1, 1, 0.5)
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    forecast_df = demand.forecast_yard_demand(spark, sample)
    relative_error, total_ratio = scores.compute_forecast_errors(sample, forecast_df)
    assert relative_error < 0.6 and 0.9 < total_ratio < 1.1
    assert all(
        len(days) == 28 and min(day[1] for day in days) >= 0
        for days in group_by_first_column(forecast_df).values()
    )


def test_forecast_does_not_treat_business_launch_as_seasonality(spark, extracts):
    days = [
        datetime(2019, 12, 31),
        *(datetime(2024, 8, 20) + timedelta(days=day) for day in range(405)),
    ]
    rentals = [
        {"locacao_id": rental_id, "retirada_real": day}
        for rental_id, day in enumerate(days * 5)
    ]
    forecast = collect_sorted_tuples(
        demand.forecast_yard_demand(spark, extracts(locacoes=rentals)), "previsto"
    )
    assert [pickups for (pickups,) in forecast] == pytest.approx([5] * 28, rel=0.05)


def test_seasonality_weight_increases_gradually(spark, extracts):
    def compute_forecast_total(early_pickups):
        days = (
            ["2024-06-01"] * early_pickups
            + ["2024-08-01"] * 100
            + ["2024-09-10"] * 200
            + ["2025-08-01"] * 100
        )
        source = extracts(
            locacoes=[
                {"locacao_id": n, "retirada_real": day} for n, day in enumerate(days)
            ]
        )
        return sum(
            pickups
            for (pickups,) in collect_sorted_tuples(
                demand.forecast_yard_demand(spark, source), "previsto"
            )
        )

    total_with_5, total_with_19, total_with_20 = map(
        compute_forecast_total, (5, 19, 20)
    )
    assert 1.2 * total_with_5 < total_with_19 < total_with_20 < 1.03 * total_with_19


@pytest.mark.parametrize(
    "job, statement, learnt",
    [
        (outcomes.predict_late_return, "held_out_returns", "probabilidade"),
        (
            outcomes.predict_reservation_cancellation,
            "held_out_reservations",
            "probabilidade",
        ),
        (demand.forecast_yard_demand, "held_out_demand", "previsto"),
        (segments.segment_customers, "customer_activity", "segmento"),
    ],
)
def test_scored_rows_and_labels_match_reference_sql(
    spark, awkward, job, statement, learnt
):
    assert_matches_sql(job(spark, awkward).drop(learnt), awkward, load_sql(statement))


@pytest.mark.parametrize(
    "job", [outcomes.predict_late_return, outcomes.predict_reservation_cancellation]
)
def test_risk_scores_have_no_target_leakage(spark, awkward, extracts, job):
    rows = generate_edge_case_rows(seed=1)
    holdout_start = datetime(2025, 7, 1)
    for row in rows["locacoes"]:
        if (
            row["devolucao_real"]
            and (row["retirada_real"] or datetime.min) >= holdout_start
        ):
            row.update(
                devolucao_real=datetime(2040, 1, 1),
                patio_devolucao_id=99,
                valor_final=None,
            )
    for row in rows["reservas"]:
        if (
            row["situacao_reserva"] == "Concluída"
            and (row["retirada_prevista"] or datetime.min) >= holdout_start
        ):
            row.update(situacao_reserva="Cancelada")
    original, perturbed = (
        collect_sorted_tuples(job(spark, source))
        for source in (awkward, extracts(**rows))
    )
    assert [row[1] for row in original] != [row[1] for row in perturbed]
    assert {row[0]: row[2] for row in perturbed} == pytest.approx(
        {row[0]: row[2] for row in original}
    )


def test_forecast_has_no_target_leakage(spark, awkward, extracts):
    rows = generate_edge_case_rows(seed=1)
    rows["locacoes"] += [
        {"locacao_id": -n, "retirada_real": "2025-09-01"} for n in range(1, 200)
    ]
    original_df, perturbed_df = (
        demand.forecast_yard_demand(spark, source)
        for source in (awkward, extracts(**rows))
    )
    assert {
        row[:2]: row[2] for row in collect_sorted_tuples(perturbed_df)
    } == pytest.approx({row[:2]: row[2] for row in collect_sorted_tuples(original_df)})


def test_recommendations_beat_popularity_baseline(spark, sample):
    recommendations_df = preferences.recommend_vehicle_groups(spark, sample)
    model_recall, baseline_recall = scores.compute_recommendation_recall(
        sample, recommendations_df
    )
    assert model_recall > baseline_recall + 0.1
    assert all(
        len({name for _, name in ranked}) == 3
        for ranked in group_by_first_column(recommendations_df).values()
    )


def test_segments_have_low_within_cluster_variance(spark, sample):
    customers_df = segments.segment_customers(spark, sample)
    assert collect_sorted_tuples(customers_df.select("segmento").distinct()) == [
        (segment,) for segment in range(5)
    ]
    assert scores.compute_unexplained_variance(customers_df) < 0.32


@pytest.mark.parametrize("spends", [["10"] * 7, ["10", "10", "500", None, "-5"]])
def test_identical_customers_share_a_segment(spark, extracts, spends):
    rentals = [
        {"locacao_id": n, "cliente_id": n, "valor_final": spend}
        for n, spend in enumerate(spends)
    ]
    actual = set(
        collect_sorted_tuples(
            segments.segment_customers(spark, extracts(locacoes=rentals)),
            "gasto",
            "segmento",
        )
    )
    assert (
        len(actual)
        == len({spend for spend, _ in actual})
        == len({segment for _, segment in actual})
    )


def rental(number, days=None, price=1, bill=1, yard=1):
    days = days or 2 + number % 4
    quoted_amount = days * (95 + number % 10) * price
    return_time = datetime(2024, 1, 1) + timedelta(days=days)
    values = {
        "valor_previsto": str(quoted_amount),
        "valor_final": str(quoted_amount * bill),
        "patio_devolucao_id": yard,
    }
    return {
        "locacao_id": number,
        "devolucao_prevista": return_time,
        "devolucao_real": return_time,
        **values,
    }


@pytest.mark.parametrize("peers", [10, 49, 50])
def test_detects_price_outlier_in_small_peer_group(spark, extracts, peers):
    rentals = [rental(0, price=10), *map(rental, range(1, peers))]
    source = extracts(
        clientes=[{}], veiculos=[{}], grupos_veiculos=[{}], locacoes=rentals
    )
    assert collect_sorted_tuples(
        anomalies.detect_unusual_rentals(spark, source), "locacao_id", "motivos"
    ) == [(0, "preco")]


def test_detects_rare_route_and_anomalies_with_unknown_customer_or_vehicle(
    spark, extracts
):
    round_trips = [
        rental(n, yard=1 + n % 2) | {"patio_retirada_id": 1 + n % 2}
        for n in range(10, 20_010)
    ]
    outliers = [
        rental(1, yard=2),
        rental(2, price=10) | {"cliente_id": 99},
        rental(3, price=10) | {"veiculo_id": 2},
        rental(4, days=200) | {"veiculo_id": 99},
    ]
    vehicles = [{}, {"veiculo_id": 2, "cor": None}]
    source = extracts(
        clientes=[{}],
        veiculos=vehicles,
        grupos_veiculos=[{}],
        locacoes=[*outliers, *round_trips],
    )
    actual = collect_sorted_tuples(
        anomalies.detect_unusual_rentals(spark, source), "locacao_id", "motivos"
    )
    assert actual == [(1, "rota"), (2, "preco"), (3, "preco"), (4, "duracao")]


def test_detects_injected_anomalies_with_correct_reasons(spark, extracts):
    outliers = [
        rental(1, price=10),
        rental(2, bill=-1),
        rental(3, days=200),
        rental(4, yard=2),
    ]
    invalid_rental = rental(5, days=-3, price=10)
    source = extracts(
        clientes=[{}],
        veiculos=[{}],
        grupos_veiculos=[{}],
        locacoes=[*outliers, invalid_rental, *map(rental, range(10, 1500))],
    )
    actual = collect_sorted_tuples(
        anomalies.detect_unusual_rentals(spark, source), "locacao_id", "motivos"
    )
    assert actual == [(1, "preco"), (2, "cobranca"), (3, "duracao"), (4, "rota")]


@pytest.mark.parametrize("job", MODELS)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


@pytest.mark.parametrize("job", MODELS[:-1])
def test_edge_case_predictions_have_no_nulls_or_nans(at_scale, awkward, job):
    rows = job(at_scale, awkward).collect()
    assert rows and all(
        value is not None and value == value for row in rows for value in row
    )
