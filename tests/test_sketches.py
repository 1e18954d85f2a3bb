"""Test sketch estimates against exact results, with enough rows to trigger estimation mode."""

import math

import pytest
from pyspark.sql.functions import expr

from tests.support import connect_duckdb, collect_sorted_tuples
from yardstar.analytics import sketches
from yardstar.crosscheck import load_sql
from yardstar.sources.extracts import Extracts


@pytest.fixture(scope="module")
def many(spark):
    """Return January and February rentals for two companies with 200,000 customers each, half of them shared."""
    return spark.range(400_000).selectExpr(
        "id AS locacao_id",
        "IF(id < 200000, 'A', 'B') AS empresa_id",
        "IF(id < 200000, id, id - 100000) AS cliente_id",
        "1L AS patio_retirada_id",
        "IF(id < 200000, TIMESTAMP_NTZ '2024-01-31 23:59:59', TIMESTAMP_NTZ '2024-02-01') AS retirada_real",
        "TIMESTAMP_NTZ '2024-03-01' AS extraido_em",
    )


def test_distinct_customer_total_deduplicates_across_months(spark, many):
    actual = collect_sorted_tuples(
        sketches.approx_distinct_customers(spark, Extracts(lambda _: many)),
        "periodo",
        "clientes",
    )
    assert dict(actual) == pytest.approx(
        {"2024-01": 200_000, "2024-02": 200_000, "total": 300_000}, rel=0.03
    )


def test_shared_customers(spark, many):
    [(company_a, company_b, *counts)] = collect_sorted_tuples(
        sketches.approx_shared_customers(spark, Extracts(lambda _: many))
    )
    assert (company_a, company_b) == ("A", "B")
    assert counts == pytest.approx([300_000, 100_000], abs=4500)


def test_detects_heavy_hitters_among_many_small_accounts(spark, many):
    account_expr = "CASE WHEN locacao_id % 3 = 0 THEN -1 WHEN locacao_id % 999 = 1 THEN -2 ELSE cliente_id END"
    rentals_df = many.withColumn("cliente_id", expr(account_expr))
    heavy_hitters = collect_sorted_tuples(
        sketches.approx_heavy_accounts(spark, Extracts(lambda _: rentals_df))
    )
    assert heavy_hitters == [(-2, 1, 401), (-1, 1, 133_334)]


def test_distinct_customer_count_is_exact_at_low_cardinality(spark, awkward):
    exact_sql = f"""
        SELECT patio_retirada_id, periodo, count(DISTINCT cliente_id)
        FROM ({load_sql("current_rentals")}), unnest([strftime(retirada_real, '%Y-%m'), 'total']) periods(periodo)
        WHERE patio_retirada_id IS NOT NULL AND retirada_real IS NOT NULL AND cliente_id IS NOT NULL
        GROUP BY ALL ORDER BY ALL"""
    assert (
        collect_sorted_tuples(sketches.approx_distinct_customers(spark, awkward))
        == connect_duckdb(awkward).execute(exact_sql).fetchall()
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_duration_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    source = request.getfixturevalue(data)
    exact_sql = f"""
        SELECT patio_retirada_id,
               list_sort(list((round(date_diff('microsecond', retirada_real, devolucao_real) / 864e6) / 100)::DECIMAL))
        FROM ({load_sql("current_rentals")})
        WHERE patio_retirada_id IS NOT NULL AND devolucao_real > retirada_real GROUP BY ALL"""
    durations_by_yard = dict(connect_duckdb(source).execute(exact_sql).fetchall())
    actual = collect_sorted_tuples(sketches.approx_duration_percentiles(spark, source))
    assert {row[0]: row[1] for row in actual} == {
        yard: len(durations) for yard, durations in durations_by_yard.items()
    }
    for yard, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in durations_by_yard[yard][max(min_rank - 1, 0) : max_rank]
