"""Shared context for the transforms that build warehouse tables."""

from __future__ import annotations

from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from yardstar.model.table import Table
from yardstar.settings import Settings
from yardstar.sources.extracts import Extracts

# Transforms set this column to the name of the source column that caused a row to be rejected.
REJECT_REASON = "motivo"


class StarSchema(Protocol):
    """Read access to star schema tables, whether materialized or computed on the fly."""

    def table(self, table: Table, *roles: str) -> DataFrame:
        """Return a table's rows, with one struct column per role containing the matching dimension row.

        For example, `star.table(FACT_MOVEMENT, "patio_origem")` has the column `patio_origem.nome_patio`.
        """


class TransformContext(NamedTuple):
    """Inputs and execution hints for a table transform.

    Attributes:
        rows_are_cached: the input rows are cheaper to reread than their full extract.
        rows_stay_put: the input rows are also partitioned by key, so lookups should shuffle only keys.
    """

    extracts: Extracts
    star: StarSchema
    settings: Settings
    rows_are_cached: bool = False
    rows_stay_put: bool = False

    def probe(self, source: Table) -> DataFrame | None:
        """Return the DataFrame that lookups should scan for hot keys, or None to use the input rows."""
        return None if self.rows_are_cached else self.extracts.all(source)
