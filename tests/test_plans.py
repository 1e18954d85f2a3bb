"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from yardstar.jobs import JOBS

ON_DEMAND_JOBS = """
    report_yard_control report_reservations transition_matrix transition_matrix_by_segment revenue_rollup
    overlapping_rentals customer_rental_history damage_attribution handover_photo_coverage similar_customer_names
    approx_shared_customers fleet_rebalancing_plan
""".split()


@pytest.fixture
def plan_of(capsys, sample):
    def explain(spark, name):
        JOBS[name](spark, sample).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ON_DEMAND_JOBS)
def test_plan_has_no_cross_joins_or_python_udfs(spark, plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", plan_of(spark, name)
    )


@pytest.mark.parametrize(
    "name", ["report_top_groups", "receivables_aging", "yard_inventory"]
)
def test_large_tables_are_never_broadcast(at_scale, plan_of, name):
    assert "Broadcast" not in plan_of(at_scale, name)


def test_transition_matrix_prunes_columns_and_deduplicates_before_its_only_large_shuffle(
    spark, plan_of
):
    plan = plan_of(spark, "transition_matrix")
    [columns] = re.findall(r"FileScan parquet \[(locacao_id[^]]*)]", plan)
    assert "protecoes_extras" not in columns and "cliente_id" not in columns
    assert re.search(r"WindowGroupLimit \[locacao_id.*Partial", plan)
    assert "SortMergeJoin" not in plan


def test_yard_report_filters_by_vehicle_before_joining_customers_and_drivers(
    at_scale, plan_of
):
    joins_outermost_first = re.findall(
        r"Join \[(cliente|motorista|veiculo)_id#",
        plan_of(at_scale, "report_yard_control"),
    )
    assert joins_outermost_first[:3] == ["motorista", "cliente", "veiculo"]
