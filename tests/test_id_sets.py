"""Tests comparing ID sets with Python sets on sequential, sparse, extreme and null IDs."""

from tests.support import collect_sorted_tuples
from yardstar.operators.frames import spill
from yardstar.operators.id_sets import (
    HAS_DUPLICATES_SQL,
    build_id_set,
    split_by_id_filter,
    subtract_ids,
)
from yardstar.session import session_options

IDS = [*range(-70, 700), -(2**63), 2**63 - 1, 2**40, None]


def ids(spark, values):
    return spill(
        spark.createDataFrame([(value,) for value in values], "id long").coalesce(2)
    )


def test_id_set_tracks_cardinality_and_duplicates(spark):
    unique_df, duplicated_df = (
        build_id_set(ids(spark, values), "id") for values in (IDS, [*IDS, -1, None])
    )
    assert unique_df.selectExpr("sum(bit_count(bits))").first()[0] == len(IDS) - 1
    assert collect_sorted_tuples(
        unique_df.where(HAS_DUPLICATES_SQL)
    ) == [] and collect_sorted_tuples(
        duplicated_df.where(HAS_DUPLICATES_SQL), "word"
    ) == [
        (None,),
        (-1,),
    ]


def test_split_by_id_filter_preserves_rows_and_has_no_false_negatives(spark):
    target_ids = {-64, -1, 63, 650, -(2**63), 2**63 - 1, None}
    df = ids(spark, IDS)
    target_set_df = subtract_ids(
        build_id_set(df, "id"), build_id_set(ids(spark, set(IDS) - target_ids), "id")
    )
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "80"}):
        matched, unmatched = (
            [value for (value,) in collect_sorted_tuples(split_df)]
            for split_df in split_by_id_filter(df, "id", target_set_df)
        )
    assert target_ids < set(matched) and len(matched) < 30
    assert len(matched + unmatched) == len(IDS) and set(matched + unmatched) == set(IDS)
