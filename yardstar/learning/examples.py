"""Shared model helpers: customer features and the time-based train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from yardstar.functions.time import SECONDS_PER_DAY, timestamp_ntz_literal
from yardstar.model.operational import CUSTOMERS
from yardstar.model.table import Table
from yardstar.operators.lookup import Lookup, join_lookups
from yardstar.settings import Settings
from yardstar.sources.extracts import Extracts

HELD_OUT_MONTHS = 3


def build_person_type_lookup(extracts: Extracts) -> Lookup:
    return Lookup(
        extracts.latest(CUSTOMERS).select("cliente_id", "tipo_pessoa"), CUSTOMERS.key
    )


def with_person_type(extracts: Extracts, table: Table) -> DataFrame:
    """Return the table's latest rows with their customer's `tipo_pessoa`, which is null for unknown customers."""
    return join_lookups(
        extracts.latest(table),
        build_person_type_lookup(extracts),
        spread_by=table.key,
        probe=extracts.all(table),
    )


def split_train_test_by_time(
    df: DataFrame, time_col: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Split rows into train and test sets, holding out the most recent months to prevent leakage."""
    is_train = col(time_col) < timestamp_ntz_literal(
        settings.month_start(HELD_OUT_MONTHS)
    )
    return df.where(is_train), df.where(~is_train)


def log_days(start: str, end: str) -> str:
    """Return a SQL expression for log1p of the days between two timestamps, clamping negative durations to 0."""
    return f"log1p(greatest(bigint({end} - {start}), 0) / {SECONDS_PER_DAY})"
