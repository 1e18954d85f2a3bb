"""Test the Markov chain analyses against dense NumPy reference computations."""

import numpy as np
import pytest

from tests.support import collect_sorted_tuples
from yardstar.markov import long_run, projections

# Yards 0-3 form a transient class of period 2 that leads to absorbing state 4. Yard 5 only leads into that class; 6 and 7 form a separate closed class.
TRANSITION_COUNTS = {
    (0, 1): 3,
    (0, 3): 1,
    (1, 0): 1,
    (1, 2): 2,
    (2, 3): 5,
    (3, 0): 1,
    (2, 4): 1,
    (5, 0): 2,
    (6, 7): 1,
    (7, 6): 1,
}
YARD_OWNERS = {0: "Empresa A", 1: "Empresa B", 2: "Empresa B", 3: "Empresa C"}


def make_yard_network(extracts, transition_counts):
    """Build extracts with the given transition counts, using a separate vehicle for each trip."""
    trips = [pair for pair, count in transition_counts.items() for _ in range(count)]
    return_fields = {"devolucao_real": "2024-01-02"}
    return extracts(
        patios=[
            {"patio_id": yard, "empresa_id": YARD_OWNERS.get(yard, "Empresa D")}
            for yard in range(8)
        ],
        grupos_veiculos=[{}],
        veiculos=[{"veiculo_id": trip_id} for trip_id in range(len(trips))],
        locacoes=[
            {
                "locacao_id": trip_id,
                "veiculo_id": trip_id,
                "patio_retirada_id": i,
                "patio_devolucao_id": j,
                **return_fields,
            }
            for trip_id, (i, j) in enumerate(trips)
        ],
    )


@pytest.fixture(scope="module")
def source(extracts):
    return make_yard_network(extracts, TRANSITION_COUNTS)


def build_count_matrix(num_yards=8):
    return np.array(
        [
            [TRANSITION_COUNTS.get((i, j), 0) for j in range(num_yards)]
            for i in range(num_yards)
        ]
    )


def build_probability_matrix(num_yards=8):
    counts = build_count_matrix(num_yards) + np.diag(
        build_count_matrix(num_yards).sum(axis=1) == 0
    )
    return counts / counts.sum(axis=1, keepdims=True)


def test_communicating_classes(spark, source):
    core = [(yard, 0, 4, False) for yard in range(4)]
    non_core = [(4, 4, 1, True), (5, 5, 1, False), (6, 6, 2, True), (7, 6, 2, True)]
    assert (
        collect_sorted_tuples(long_run.yard_communicating_classes(spark, source))
        == core + non_core
    )


def test_n_step_transition_probabilities(any_size, source):
    powers = {
        steps: np.linalg.matrix_power(build_probability_matrix(), steps)
        for steps in (2, 4, 12)
    }
    expected = {
        (steps, i, j): power[i, j]
        for steps, power in powers.items()
        for i, j in np.argwhere(power).tolist()
    }
    assert {
        row[:3]: row[3]
        for row in collect_sorted_tuples(projections.markov_n_step(any_size, source))
    } == pytest.approx(expected)


def test_fleet_forecast(any_size, source):
    expected = [
        build_count_matrix().sum(axis=0)
        @ np.linalg.matrix_power(build_probability_matrix(), step)
        for step in range(13)
    ]
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            projections.fleet_distribution_forecast(any_size, source)
        )
    }
    assert actual == pytest.approx(dict(np.ndenumerate(expected)))


def test_stationary_distribution_of_periodic_core(spark, source):
    yards, departures, distribution = zip(
        *collect_sorted_tuples(long_run.markov_stationary(spark, source))
    )
    assert (yards, departures) == ((0, 1, 2, 3), (4, 3, 5, 1))
    assert sum(distribution) == pytest.approx(1)
    assert distribution @ build_probability_matrix(4) == pytest.approx(
        distribution, rel=1e-12
    )


def test_expected_moves(spark, source):
    expected = {}
    for company in set(YARD_OWNERS.values()):
        non_target_mask = np.array([owner != company for owner in YARD_OWNERS.values()])
        hitting_times = np.linalg.solve(
            np.eye(4) - build_probability_matrix(4) * non_target_mask[:, None],
            non_target_mask,
        )
        expected.update({(yard, company): hitting_times[yard] for yard in YARD_OWNERS})
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            long_run.expected_moves_to_company(spark, source)
        )
    }
    assert actual == pytest.approx(expected)
    assert all(actual[yard_and_owner] == 0 for yard_and_owner in YARD_OWNERS.items())


def test_acyclic_chain_uses_lowest_yard_id_as_core(spark, extracts):
    source = make_yard_network(extracts, {(2, 1): 1, (1, 3): 2})
    assert collect_sorted_tuples(long_run.markov_stationary(spark, source)) == [
        (1, 0, 1.0)
    ]
    assert collect_sorted_tuples(long_run.expected_moves_to_company(spark, source)) == [
        (1, "Empresa B", 0.0)
    ]


@pytest.mark.parametrize(
    "job",
    [
        projections.markov_n_step,
        projections.fleet_distribution_forecast,
        long_run.markov_stationary,
        long_run.expected_moves_to_company,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
