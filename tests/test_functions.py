import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from yardstar.functions.numbers import exact_mean, percent_of
from yardstar.functions.text import (
    extract_city,
    extract_state,
    ascii_lower,
    normalize_name,
)
from yardstar.functions.time import duration_days, timestamp_ntz_literal, time_of_day
from yardstar.plans.dimensions import build_calendar
from yardstar.settings import Settings


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    "seconds, days",
    [
        (86832, "1.01"),
        (-86832, "-1.01"),
        (86831.999999, "1.00"),
        (-86831.999999, "-1.00"),
        (3726000, "43.13"),
        (0, "0"),
    ],
)
def test_duration_rounds_half_away_from_zero_across_dst_transition(
    spark, seconds, days
):
    start = datetime(2024, 3, 10, 1, 30)
    end = start + timedelta(seconds=seconds)
    assert evaluate(
        spark, duration_days(timestamp_ntz_literal(start), timestamp_ntz_literal(end))
    ) == (Decimal(days),)


def test_max_duration_does_not_overflow(spark):
    assert evaluate(
        spark,
        duration_days(
            timestamp_ntz_literal(datetime.min), timestamp_ntz_literal(datetime.max)
        ),
    ) == (Decimal("3652059.00"),)


def test_time_in_session_timezone_dst_gap_is_preserved(spark):
    assert evaluate(
        spark, time_of_day(timestamp_ntz_literal(datetime(2024, 3, 10, 2, 30, 5)))
    ) == ("02:30:05",)


def test_percentages_are_exact(spark):
    counts_df = spark.sql(
        "VALUES (23L, 160L), (1L, 3L), (23000000000000L, 160000000000001L), (0L, 0L)"
    ).toDF("n", "total")
    percentages = [
        row[0] for row in counts_df.select(percent_of("n", "total")).collect()
    ]
    assert percentages == [Decimal("14.38"), Decimal("33.33"), Decimal("14.37"), None]


def test_exact_mean_ignores_nulls_and_rounds_half_away_from_zero(spark):
    days_df = spark.range(40).selectExpr(
        "CAST(CASE WHEN id = 0 THEN -0.01 WHEN id < 32 THEN 0 END AS DECIMAL(10,2)) AS d"
    )
    assert days_df.agg(exact_mean("d")).first()[0] == Decimal("-0.000313")
    assert days_df.where("d IS NULL").agg(exact_mean("d")).first()[0] is None


@pytest.mark.parametrize(
    "address, expected",
    [
        ("Rua A, Vila Um - XA", (" Vila Um ", " XA")),
        ("Rua A, 12, Vila Um - XA", (" 12", " XA")),
        ("Av. Rio-Sul, Vila Um - XA", (" Vila Um ", "Sul, Vila Um ")),
        ("Rua A, " + "é" * 120 + " - " + "X" * 60, (" " + "é" * 99, " " + "X" * 49)),
        ("Rua A, 900", (None, None)),
        ("Rua A, - XA", (None, None)),
    ],
)
def test_address_parts_are_not_trimmed(spark, address, expected):
    assert (
        evaluate(spark, extract_city(lit(address)), extract_state(lit(address)))
        == expected
    )


def test_normalize_name_matches_unicode_decomposition(spark):
    text = "".join(map(chr, range(1, 0x3000))) + "😀"
    expected = "".join(
        c for c in unicodedata.normalize("NFD", text) if c.isascii() and c.isalpha()
    ).lower()
    assert evaluate(spark, normalize_name(lit(text)), ascii_lower(lit("ÉVA"))) == (
        expected,
        "Éva",
    )


def test_calendar_attributes(spark):
    rows_by_date = {
        row.data_completa: row
        for row in build_calendar(spark, date(2020, 1, 1), date(2025, 12, 31)).collect()
    }
    assert (
        len(rows_by_date),
        sum(row.eh_fim_de_semana for row in rows_by_date.values()),
    ) == (2192, 626)
    sunday = rows_by_date[date(2024, 6, 16)]
    new_year = rows_by_date[date(2021, 1, 1)]
    assert (sunday.dia_da_semana, sunday.nome_mes, sunday.nome_dia_da_semana) == (
        0,
        "June     ",
        "Sunday   ",
    )
    assert (new_year.ano, new_year.semana_do_ano) == (2021, 53)


def test_settings_serialization_round_trips():
    settings = Settings(home_company="Outra", as_of=datetime(2024, 2, 3, 4, 5, 6, 7))
    backdated = settings.back_at(settings.month_start(3))
    assert backdated.extracted_before == backdated.as_of == datetime(2023, 11, 1)
    assert [
        Settings.from_record(original.to_record()) for original in (settings, backdated)
    ] == [settings, backdated]
