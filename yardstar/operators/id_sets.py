"""Exact integer id sets stored as bitmaps, with one row per `word` index and its 64 `bits`.

Adjacent ids share a row, so sequential ids are cheap to shuffle. Sparse ids take one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, count, expr, lit, pmod

from yardstar.operators.frames import broadcast_threshold, is_small

# Matches the bitmap rows in which at least one id occurred more than once.
HAS_DUPLICATES_SQL = "copies > coalesce(bit_count(bits), 1)"
BYTES_PER_WORD = 16


def build_id_set(df: DataFrame, id_col: str, *group_cols: str) -> DataFrame:
    """Build a bitmap of `id_col` per group. `copies` counts each word's input rows; null ids have a null word."""
    by_word = df.groupBy(*group_cols, expr(f"shiftright(bigint({id_col}), 6) AS word"))
    return by_word.agg(
        expr(f"bit_or({_bit_mask_sql(id_col)}) AS bits"), count("*").alias("copies")
    )


def subtract_ids(ids: DataFrame, other_ids: DataFrame, *group_cols: str) -> DataFrame:
    """Return a bitmap of the non-null ids that are in `ids` but not in `other_ids`."""
    joined = ids.join(
        other_ids.selectExpr(*group_cols, "word", "bits AS others"),
        [*group_cols, "word"],
        "left",
    )
    return joined.selectExpr(
        *group_cols, "word", "bits & ~coalesce(others, 0L) AS bits"
    ).where("bits != 0")


def split_by_id_filter(
    df: DataFrame, id_col: str, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into candidate rows (id is null or possibly in `ids`) and the rest.

    The bitmap is folded with bitwise OR to fit within the broadcast threshold. This introduces false
    positives, so an exact join must follow, but that join only shuffles the candidates.
    """
    max_words = broadcast_threshold(df.sparkSession) // BYTES_PER_WORD
    if max_words < 1 or is_small(df):
        return df, df.limit(0)
    bitmap = ids.groupBy(pmod("word", lit(max_words)).alias("_word")).agg(
        bit_or("bits").alias("_bits")
    )
    joined = df.join(
        broadcast(bitmap),
        expr(f"pmod(shiftright(bigint({id_col}), 6), {max_words}) = _word"),
        "left",
    )
    is_candidate = expr(
        f"{id_col} IS NULL OR (coalesce(_bits, 0L) & {_bit_mask_sql(id_col)}) != 0"
    )
    return joined.where(is_candidate).select(*df.columns), joined.where(
        ~is_candidate
    ).select(*df.columns)


def _bit_mask_sql(id_col: str) -> str:
    return f"shiftleft(1L, int({id_col} & 63))"
