"""Column expressions that identify the first validation rule a row fails."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when


def first_true_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def first_null_column(*columns: str, **lookup_cols: str) -> Column:
    """Return the name of the first null column, or null if all are populated.

    Keyword arguments report a null lookup result under its source column name: with
    `cliente_id="cliente.cliente_id_oltp"`, an unknown customer is reported as `cliente_id`.
    """
    exprs_by_name = {**{name: name for name in columns}, **lookup_cols}
    when_clauses = " ".join(
        f"WHEN {expr} IS NULL THEN '{name}'" for name, expr in exprs_by_name.items()
    )
    return F.expr(f"CASE {when_clauses} END")
