import re
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, udf

from tests.support import collect_sorted_tuples
from yardstar.model.table import ID, TEXT, Table, optional, required
from yardstar.operators.merge import with_new_keys
from yardstar.session import new_scratch_path
from yardstar.sources.catalog import register_views
from yardstar.sources.warehouse import ConcurrentModificationError, Warehouse
from yardstar.streaming import sink

NUMBERS = Table("test", "numbers", ("id",), (required("id", ID),))
KEYED = Table("test", "keyed", ("id",), (required("sk", ID), required("id", ID)))
NOTES = Table("test", "notes", ("id",), (required("id", ID), optional("note", TEXT)))


def test_writes_are_invisible_until_published_and_readers_keep_their_snapshot(
    spark, root
):
    writer = Warehouse(spark, root)
    writer.save(NUMBERS, spark.range(2))
    staged_version = writer.write(NUMBERS, spark.range(5))
    early_reader = Warehouse(spark, root)
    writer.publish(staged_version)
    assert (
        early_reader.read(NUMBERS).count(),
        Warehouse(spark, root).read(NUMBERS).count(),
    ) == (2, 5)
    assert writer.superseded_folders() == early_reader.locations(
        early_reader.version(NUMBERS)
    )


def test_failed_write_leaves_table_unchanged(spark, root):
    warehouse = Warehouse(spark, root)
    stored_df = warehouse.save(NUMBERS, spark.range(100))
    with pytest.raises(Exception, match="planted failure"):
        warehouse.save(
            NUMBERS,
            stored_df.selectExpr(
                "IF(id = 99, raise_error('planted failure'), id + 1) AS id"
            ),
        )
    assert collect_sorted_tuples(Warehouse(spark, root).read(NUMBERS)) == [
        (row_id,) for row_id in range(100)
    ]


def test_concurrent_writers_conflict_only_on_same_table(spark, root):
    first_writer = Warehouse(spark, root)
    second_writer = Warehouse(spark, root)
    first_writer.save(NUMBERS, spark.range(1))
    second_writer.save("test.others", spark.range(3))
    with pytest.raises(ConcurrentModificationError):
        second_writer.save(NUMBERS, spark.range(2))
    assert {
        name: version.rows for name, version in first_writer.reopened().versions.items()
    } == {
        "test.numbers": 1,
        "test.others": 3,
    }


def test_task_retries_do_not_duplicate_keys_or_miscount_rows(spark, root):
    @udf("long")
    def fail_on_first_attempt(row_id):
        if row_id % 250 == 200 and TaskContext.get().attemptNumber() == 0:
            raise OSError("planted failure")
        return row_id

    keyed_df, _ = with_new_keys(
        spark.range(0, 1000, numPartitions=4).selectExpr("bigint(NULL) AS sk", "id"),
        KEYED,
        10,
    )
    df = keyed_df.select(fail_on_first_attempt("id").alias("id"), "sk")
    warehouse = Warehouse(spark, root)
    version = warehouse.write("test.keyed", df, surrogate="sk")
    keys = {key for _, key in collect_sorted_tuples(warehouse.scan(version))}
    assert (version.rows, len(keys), min(keys), max(keys)) == (
        1000,
        1000,
        11,
        version.last_key,
    )


def test_surrogate_keys_are_contiguous_across_partitions_and_loads(spark):
    keys = []
    for load in range(5):
        df = spark.range(100 * load, 100 * load + 100, numPartitions=20).selectExpr(
            "bigint(NULL) AS sk", "id"
        )
        keys += [
            key
            for key, _ in collect_sorted_tuples(
                with_new_keys(df, KEYED, max(keys, default=0))[0]
            )
        ]
    assert keys == list(range(1, 501))


def test_routed_rows_are_written_only_to_first_matching_table(spark, root):
    warehouse = Warehouse(spark, root)
    unused_table = NOTES.extended("other")
    routes = {NUMBERS: "id < 2", unused_table: "id < 0", NOTES: "true"}
    warehouse.publish(
        *warehouse.write_routed(spark.range(3).withColumn("note", lit("x")), routes)
    )
    assert [collect_sorted_tuples(warehouse.read(table)) for table in routes] == [
        [(0,), (1,)],
        [],
        [(2, "x")],
    ]
    assert [warehouse.version(table).rows for table in routes] == [2, 0, 1]


def test_batch_writes_only_changed_rows(at_scale, root):
    warehouse = Warehouse(at_scale, root)
    original_files = set(
        warehouse.save(
            NOTES, at_scale.range(100_000).selectExpr("id", "'old' AS note")
        ).inputFiles()
    )
    changes_df = at_scale.range(0, 100_000, 1_000).selectExpr("id", "'new' AS note")
    warehouse.publish(
        sink.write_changes(warehouse, NOTES, changes_df, batch=1, keep="id > 0")
    )
    updated_df = Warehouse(at_scale, root).read(NOTES)
    assert collect_sorted_tuples(updated_df.groupBy("note").count()) == [
        ("new", 99),
        ("old", 99_900),
    ]
    assert (
        original_files < set(updated_df.inputFiles())
        and at_scale.read.parquet(
            *set(updated_df.inputFiles()) - original_files
        ).count()
        == 100
    )


def test_read_rows_by_keys_pushes_down_key_range(at_scale, root, capsys):
    warehouse = Warehouse(at_scale, root)
    warehouse.create([NOTES])
    for batch, step in enumerate((1, 1_000)):
        batch_df = at_scale.range(0, 100_000, step).selectExpr(
            "id", f"'in {batch}' AS note"
        )
        warehouse.publish(sink.write_changes(warehouse, NOTES, batch_df, batch))
    keys_df = at_scale.createDataFrame(
        [(99_000,), (99_500,), (99_500,), (None,)], "id long"
    )
    matched_df = sink.read_rows_by_keys(warehouse, NOTES, keys_df)
    matched_df.explain("formatted")
    scans = re.findall(r"/test/notes/.*\nPushedFilters: (.*)", capsys.readouterr().out)
    assert len(scans) == 3 and all(
        "GreaterThanOrEqual(id,99000)" in filters for filters in scans
    )
    assert collect_sorted_tuples(matched_df) == [(99_000, "in 1"), (99_500, "in 0")]
    assert (
        collect_sorted_tuples(
            sink.read_rows_by_keys(warehouse, NOTES, keys_df.where("id IS NULL"))
        )
        == []
    )
    assert (
        collect_sorted_tuples(
            sink.read_rows_by_keys(warehouse, NOTES, keys_df.where("id < 0"))
        )
        == []
    )


def test_read_rows_by_keys_pushes_down_separate_ranges_for_distant_keys(
    at_scale, root, capsys
):
    warehouse = Warehouse(at_scale, root)
    warehouse.save(NUMBERS, at_scale.range(100_000))
    matched_df = sink.read_rows_by_keys(
        warehouse, NUMBERS, at_scale.createDataFrame([(12,), (99_990,)], "id long")
    )
    matched_df.explain("formatted")
    (filters,) = re.findall(
        r"/test/numbers/.*\nPushedFilters: (.*)", capsys.readouterr().out
    )
    assert (
        "LessThanOrEqual(id,12)" in filters
        and "GreaterThanOrEqual(id,99990)" in filters
    )
    assert collect_sorted_tuples(matched_df) == [(12,), (99_990,)]


def test_merging_and_compacting_changes_preserves_table_contents(
    spark, root, monkeypatch
):
    monkeypatch.setattr(sink, "FEWEST_ROWS_TO_FOLD", 8)
    monkeypatch.setattr(sink, "MOST_CHANGE_FOLDERS", 2)
    warehouse, expected, folder_counts = Warehouse(spark, root), {}, []
    warehouse.create([NOTES])
    for batch in range(1, 7):
        changes = {batch - 1: None, batch: f"in {batch}"} | (
            {} if batch in (2, 3) else {20: f"in {batch}"}
        )
        batch_df = spark.createDataFrame(list(changes.items()), NOTES.schema).coalesce(
            1
        )
        warehouse.publish(
            sink.write_changes(warehouse, NOTES, batch_df, batch, "note > ''")
        )
        expected |= changes
        register_views(warehouse)
        active_rows = sorted((key, note) for key, note in expected.items() if note)
        assert (
            collect_sorted_tuples(warehouse.read(NOTES))
            == collect_sorted_tuples(spark.table("test.notes"))
            == active_rows
        )
        folder_counts.append(len(warehouse.version(NOTES).changes))
    # Batch 4 merges two change folders. Batch 5 brings the changes to nine rows, which triggers compaction.
    assert folder_counts == [0, 1, 2, 2, 0, 1]


def test_compaction_preserves_rows_and_last_surrogate_key(spark, root):
    warehouse = Warehouse(spark, root)
    parts = [
        warehouse.write(NUMBERS, spark.range(start, start + 10), surrogate="id")
        for start in (0, 10)
    ]
    warehouse.publish(parts[0].plus(parts[1]))
    warehouse.compact(NUMBERS)
    version = warehouse.version(NUMBERS)
    assert (
        version.rows,
        version.last_key,
        len(warehouse.read(NUMBERS).inputFiles()),
    ) == (20, 19, 1)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert new_scratch_path(mock_spark, "work").startswith(
        "hdfs:///shared/yardstar/work-"
    )
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "work")
