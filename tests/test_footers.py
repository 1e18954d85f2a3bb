"""Tests for schemas and size estimates read from Parquet footers, and the broadcast decisions based on them."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import collect_sorted_tuples
from yardstar.model.table import ID, TEXT, Table, optional
from yardstar.operators.frames import MAX_FOOTER_READS, can_broadcast, is_small, spill
from yardstar.operators.lookup import Lookup, join_lookups
from yardstar.session import session_options
from yardstar.sources.extracts import SchemaMismatch, read_with_schema
from yardstar.sources.footers import estimate_decoded_bytes

NOTES = Table(
    layer="source",
    name="notes",
    key=("id",),
    fields=(optional("id", ID), optional("note", TEXT)),
)
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "256k"}


def notes(spark, note_length, num_files):
    return spill(
        spark.range(0, 1_000, 1, num_files).selectExpr(
            "id", f"repeat('x', {note_length}) AS note"
        )
    )


def test_decoded_size_estimate_includes_repeated_strings(spark):
    [file] = notes(spark, 10_000, 1).inputFiles()
    assert estimate_decoded_bytes(spark, file) == 1_000 * (10_000 + 3 * 8)


@pytest.mark.parametrize("files", [1, MAX_FOOTER_READS + 1])
@pytest.mark.parametrize("length, fits", [(10, True), (10_000, False)])
def test_broadcasts_only_when_decoded_size_fits_threshold(
    spark, capsys, files, length, fits
):
    notes_df = notes(spark, length, files)
    with session_options(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert is_small(notes_df) and can_broadcast(notes_df) == fits
        join_lookups(
            spark.range(10**5), Lookup(notes_df, ["id"]), spread_by=["id"]
        ).explain()
    assert ("Broadcast" in capsys.readouterr().out) == fits


def test_narrow_projection_of_wide_table_can_be_broadcast(spark):
    with session_options(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert can_broadcast(notes(spark, 10_000, 1).select("id"))


def test_reading_files_with_matching_schema_triggers_no_spark_job(spark, tmp_path):
    path = tmp_path / "100% new notes.parquet"
    sc = spark.sparkContext
    pq.write_table(pa.table({"id": [1], "note": ["a"]}), path)
    job_ids_before = sc.statusTracker().getJobIdsForGroup()
    df = read_with_schema(spark, str(path), NOTES)
    assert can_broadcast(df) and set(sc.statusTracker().getJobIdsForGroup()) <= set(
        job_ids_before
    )
    assert collect_sorted_tuples(df) == [(1, "a")]


def test_mismatched_schemas_are_conformed_or_rejected(spark, tmp_path):
    pq.write_table(
        pa.table({"NOTE": ["a"], "extra": [0], "id": pa.array([1], pa.int32())}),
        tmp_path / "other",
    )
    pq.write_to_dataset(
        pa.table({"id": [1], "note": ["a"]}), tmp_path / "split", partition_cols=["id"]
    )
    pq.write_to_dataset(
        pa.table({"id": [1], "note": ["a"], "day": [7]}),
        tmp_path / "daily",
        partition_cols=["day"],
    )
    pq.write_table(pa.table({"id": [1], "remark": ["a"]}), tmp_path / "renamed")
    for name in ("other", "split", "daily"):
        df = read_with_schema(spark, str(tmp_path / name), NOTES)
        assert df.dtypes == [
            ("id", "bigint"),
            ("note", "string"),
        ] and collect_sorted_tuples(df) == [(1, "a")]
    with pytest.raises(SchemaMismatch, match="note"):
        read_with_schema(spark, str(tmp_path / "renamed"), NOTES)
