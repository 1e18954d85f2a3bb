"""Sparse matrices in coordinate (COO) format: (`i`, `j`, `value`). The `by` columns identify separate matrices."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from yardstar.operators.frames import can_broadcast, spill, union_all
from yardstar.session import get_shuffle_partitions

# Approximate number of unknowns eliminated per pass. A dense block of this size takes 2 MB in a task.
BLOCK_SIZE = 500


def _product_terms(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the unaggregated terms of a matrix product, with the same columns as `right`."""
    left_entries = left.selectExpr(*by, "i", "j AS via", "value AS factor")
    right_entries = right.withColumnRenamed("i", "via")
    return (
        left_entries.join(right_entries, [*by, "via"])
        .withColumn("value", expr("factor * value"))
        .select(*right.columns)
    )


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two sparse matrices, returning an entry for every (`i`, `j`) with at least one term.

    `right` should be materialized so that its size is known.
    """
    if can_broadcast(right):
        # The join fans out rows, so repartition before it rather than after.
        spark = left.sparkSession
        num_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        left = left.repartition(num_partitions, "i")
        right = broadcast(right)
    return (
        _product_terms(left, right, ())
        .groupBy("i", "j")
        .agg(F.sum("value").alias("value"))
    )


def solve_fixed_point(
    matrix: DataFrame,
    constant: DataFrame,
    by: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Solve x = constant + matrix @ x for the vector x (`i`, `value`).

    The matrix must be non-negative and its powers must converge to zero.
    """

    def sum_neumann_series(block: np.ndarray) -> np.ndarray:
        return np.linalg.inv(np.eye(len(block)) - block)

    column_vector = constant.withColumn("j", lit(0))
    return _solve_by_block_elimination(
        matrix, column_vector, by, block_size, sum_neumann_series, F.sum("value")
    ).drop("j")


def find_reachable_pairs(edges: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return the reflexive transitive closure: all (`i`, `j`) where j equals i or is reachable from i."""

    def compute_reachability(block: np.ndarray) -> np.ndarray:
        reachable = block + np.eye(len(block))
        for _ in range(len(block).bit_length()):
            reachable = np.sign(reachable @ reachable)
        return reachable

    adjacency = edges.selectExpr("i", "j", "1D AS value")
    identity = edges.selectExpr(
        "stack(2, i, i, j, j) AS (i, j)", "1D AS value"
    ).distinct()
    return _solve_by_block_elimination(
        adjacency, identity, (), block_size, compute_reachability, F.max("value")
    ).drop("value")


def _solve_by_block_elimination(
    matrix: DataFrame,
    constant: DataFrame,
    by: Sequence[str],
    block_size: int,
    closure_fn: Callable[[np.ndarray], np.ndarray],
    agg_expr: Column,
) -> DataFrame:
    """Solve X = constant + matrix @ X by block Gauss-Jordan elimination.

    The unknowns are hashed into blocks. Each pass solves one block's equations for its own unknowns,
    using `closure_fn` to sum the powers of that block, and substitutes them into all other equations
    with a join. `agg_expr` aggregates the terms of each entry.
    """
    system = union_all(
        [
            matrix.withColumn("unknown", lit(True)),
            constant.withColumn("unknown", lit(False)),
        ]
    )
    states = system.select(explode(array("i", "j")).alias("state"))
    num_blocks = max(
        1, math.ceil(states.agg(approx_count_distinct("state")).first()[0] / block_size)
    )
    entry_key = [*by, "i", "j", "unknown"]
    for block_id in range(num_blocks):
        is_pivot_row = pmod(xxhash64("i"), num_blocks) == block_id
        is_pivot_col = col("unknown") & (pmod(xxhash64("j"), num_blocks) == block_id)
        pivot_rows = system.where(is_pivot_row)
        other_rows = system.where(~is_pivot_row)
        closure = _compute_block_closure(pivot_rows, is_pivot_col, by, closure_fn)
        system = spill(
            _product_terms(closure, pivot_rows.where(~is_pivot_col), by)
            .groupBy(*entry_key)
            .agg(agg_expr.alias("value"))
        )
        if num_blocks > 1:
            terms = union_all(
                [
                    system,
                    other_rows.where(~is_pivot_col),
                    _product_terms(other_rows.where(is_pivot_col), system, by),
                ]
            )
            system = spill(terms.groupBy(*entry_key).agg(agg_expr.alias("value")))
    return system.drop("unknown")


def _compute_block_closure(
    pivot_rows: DataFrame,
    is_pivot_col: Column,
    by: Sequence[str],
    closure_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    def compute_group_closure(entries: pa.Table) -> pa.Table:
        i, j, value = (entries[name].to_numpy() for name in ("i", "j", "value"))
        states = np.union1d(i, j)
        dense = np.zeros((len(states), len(states)))
        np.add.at(dense, (states.searchsorted(i), states.searchsorted(j)), value)
        closure = closure_fn(dense)
        rows, columns = np.nonzero(closure)
        group_columns = {name: pa.repeat(entries[name][0], len(rows)) for name in by}
        return pa.table(
            {
                **group_columns,
                "i": states[rows],
                "j": states[columns],
                "value": closure[rows, columns],
            }
        )

    # Explicit zeros on the diagonal preserve equations that reference no unknown in their own block.
    diagonal = pivot_rows.selectExpr(*by, "i", "i AS j", "0D AS value").distinct()
    pivot_block = (
        pivot_rows.where(is_pivot_col).select(*diagonal.columns).union(diagonal)
    )
    return pivot_block.groupBy(*by).applyInArrow(
        compute_group_closure, pivot_block.schema
    )
