"""Incrementally update the yard-to-yard transition matrix as returns and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when
from pyspark.sql.types import DecimalType, LongType
from pyspark.sql.streaming import StreamingQuery

from yardstar.model.operational import RENTALS
from yardstar.model.table import ID, TIMESTAMP, TEXT, Table, optional, required
from yardstar.operators.frames import cached
from yardstar.operators.versions import VERSION_COLUMNS, latest
from yardstar.plans.context import REJECT_REASON
from yardstar.plans.facts import derive_movements
from yardstar.plans.star import StoredStar
from yardstar.reports.management import with_origin_percentages
from yardstar.sources.warehouse import TableVersion, Warehouse
from yardstar.streaming.inbox import Inbox, start
from yardstar.streaming.sink import read_rows_by_keys, write_changes

# The matrix cell that each rental's latest record counts towards. Yards are null if it is not a valid movement.
CONTRIBUTIONS = Table(
    layer="live",
    name="contribuicoes_matriz",
    key=("locacao_id",),
    fields=(
        required("locacao_id", ID),
        required("extraido_em", TIMESTAMP),
        required("empresa_id", TEXT),
        optional("patio_origem", TEXT),
        optional("patio_destino", TEXT),
    ),
)

LIVE_MATRIX = Table(
    layer="live",
    name="matriz_de_transicao",
    key=("patio_origem", "patio_destino"),
    fields=(
        required("patio_origem", TEXT),
        required("patio_destino", TEXT),
        required("quantidade_movimentos", LongType()),
        required("total_movimentos_origem", LongType()),
        required("percentual_movimento", DecimalType(5, 2)),
    ),
)


def maintain_matrix(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Publish the matrix after every batch of rentals. The dimensions must already be loaded.

    A newer record decrements the rental's previous cell and increments its new one, so the matrix
    never needs a full recompute. Each record is validated once, against the dimensions as of its
    arrival.
    """
    warehouse.create([CONTRIBUTIONS, LIVE_MATRIX])

    def apply_batch(rentals_df: DataFrame, batch_number: int) -> list[TableVersion]:
        movements_df = derive_movements(
            latest(rentals_df, RENTALS.id),
            StoredStar.as_last_loaded(warehouse),
            probe=rentals_df,
        )
        with cached(
            _get_newer_contributions(
                read_rows_by_keys(
                    warehouse, CONTRIBUTIONS, rentals_df.select(RENTALS.id)
                ),
                movements_df,
            )
        ) as updates_df:
            contributions_version = write_changes(
                warehouse, CONTRIBUTIONS, updates_df, batch_number
            )
            return [
                contributions_version,
                warehouse.write(
                    LIVE_MATRIX, _update_matrix(warehouse.read(LIVE_MATRIX), updates_df)
                ),
            ]

    return start(
        "matrix", inbox.stream(warehouse.spark, RENTALS), apply_batch, warehouse, inbox
    )


def _get_newer_contributions(
    existing_df: DataFrame, movements_df: DataFrame
) -> DataFrame:
    """Return contributions that are new or supersede a stored one, with the previous contribution in `old`."""
    yard_columns = (
        when(isnull(REJECT_REASON), col(f"{role}.nome_patio")).alias(role)
        for role in LIVE_MATRIX.key
    )
    old_df = existing_df.select(RENTALS.id, struct("*").alias("old"))
    is_newer = isnull("old") | (
        struct(*VERSION_COLUMNS) > struct(*(f"old.{name}" for name in VERSION_COLUMNS))
    )
    return (
        movements_df.select(RENTALS.id, *VERSION_COLUMNS, *yard_columns)
        .join(old_df, RENTALS.id, "left")
        .where(is_newer)
    )


def _update_matrix(matrix_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    deltas_df = updates_df.selectExpr(
        "stack(2, patio_origem, patio_destino, 1L, old.patio_origem, old.patio_destino, -1L)"
    )
    combined_df = matrix_df.select(*LIVE_MATRIX.key, "quantidade_movimentos").union(
        deltas_df.dropna()
    )
    counts_df = combined_df.groupBy(*LIVE_MATRIX.key).agg(
        F.sum("quantidade_movimentos").alias("quantidade_movimentos")
    )
    return with_origin_percentages(counts_df.where("quantidade_movimentos > 0"))
