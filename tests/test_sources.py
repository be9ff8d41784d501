"""Table writes are atomic and idempotent, and scratch storage uses the configured checkpoint directory."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cupel.schemas.tables import SUBMISSION_SCHEMA
from cupel.session import scoped_conf
from cupel.sources import catalog, files, replay, scratch, streams
from cupel.sources.batches import BatchTable
from cupel.sources.table import Table
from cupel.sources.totals import TotalsTable
from cupel.sources.versioned import VersionedTable
from tests.compare import assert_same_rows
from tests.rows import make_df, append_parquet_file, submission, to_tuples

COUNTS_SCHEMA = "name string, total bigint, day int"


def add_up(rows):
    return rows.groupBy("day", "name").agg(F.sum("total").alias("total"))


def test_batch_writes_are_idempotent_and_uncommitted_attempts_are_ignored(
    spark, folder
):
    table = BatchTable(folder, SUBMISSION_SCHEMA)
    table.write(0, make_df(spark, SUBMISSION_SCHEMA, [submission(1, 0)]))
    append_parquet_file(
        f"{folder}/{1:010d}/stopped-attempt", SUBMISSION_SCHEMA, [submission(2, 0)]
    )
    assert table.batch_count(spark) == 1
    with pytest.raises(FileNotFoundError):
        table.read_batch(spark, 1)

    for submission_id in (3, 4):
        table.write(
            1, make_df(spark, SUBMISSION_SCHEMA, [submission(submission_id, 0)])
        )
    assert_same_rows(table.read(spark), [submission(1, 0), submission(3, 0)])
    assert_same_rows(table.read_last(spark), [submission(3, 0)])


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, folder):
    table = VersionedTable(folder, COUNTS_SCHEMA, "day")
    table.merge(
        "first", make_df(spark, COUNTS_SCHEMA, [("a", 1, 1), ("a", 2, 2)]), add_up
    )
    before = table.current_folders(spark)
    snapshot_df = table.read(spark)
    for _ in range(2):
        table.merge(
            "2025/12/08 17:00",
            make_df(spark, COUNTS_SCHEMA, [("a", 10, 2), (None, 5, 3)]),
            add_up,
        )

    after = table.current_folders(spark)
    assert after["1"] == before["1"] and after["2"] != before["2"]
    assert table.applied_batches(spark) == ["first", "2025/12/08 17:00"]
    assert_same_rows(table.read(spark), [("a", 1, 1), ("a", 12, 2), (None, 5, 3)])
    assert_same_rows(snapshot_df, [("a", 1, 1), ("a", 2, 2)])


def test_merge_failure_before_commit_leaves_table_unchanged(spark, folder, monkeypatch):
    table = VersionedTable(folder, COUNTS_SCHEMA, "day")
    updates_df = make_df(spark, COUNTS_SCHEMA, [("a", 1, 1)])
    table.merge("first", updates_df, add_up)

    def fail_commit(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "create_json", fail_commit)
        table.merge("second", updates_df, add_up)
    assert to_tuples(table.read(spark)) == [("a", 1, 1)]
    table.merge("second", updates_df, add_up)
    assert to_tuples(table.read(spark)) == [("a", 2, 1)]


def test_compacts_small_parts_without_rewriting_large_part(spark, folder):
    table = TotalsTable(folder, COUNTS_SCHEMA, add_up, max_parts=3)
    assert table.read(spark).isEmpty()
    table.merge(
        "large", make_df(spark, COUNTS_SCHEMA, [(str(i), 1, 1) for i in range(5_000)])
    )
    large_part_files = set(table.read(spark).inputFiles())
    for batch_id in "abcdd":
        table.merge(
            batch_id, make_df(spark, COUNTS_SCHEMA, [("7", 10, 1), (None, 1, 1)])
        )
    assert large_part_files < set(table.read(spark).inputFiles())
    assert len(files.list_names(spark, folder)) - len(table.unused_folders(spark)) <= 3
    assert_same_rows(table.read(spark).where("total > 1"), [(1, "7", 41), (1, None, 4)])


def fail_after_renames(monkeypatch, max_renames):
    """Patch ``files.move`` to raise OSError after ``max_renames`` successful renames."""
    original_move, completed_moves = files.move, []

    def failing_move(*args):
        if len(completed_moves) == max_renames:
            raise OSError("stopped")
        completed_moves.append(original_move(*args))

    monkeypatch.setattr(files, "move", failing_move)


@pytest.mark.parametrize("moves", [1, 2])
def test_overwrite_failure_at_any_step_leaves_complete_table(
    spark, folder, monkeypatch, moves
):
    table = Table(f"{folder}/gold")
    table.overwrite(spark.range(3))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_after_renames(patch, moves)
        table.overwrite(spark.range(5))
    with pytest.raises(SparkRuntimeException):
        table.overwrite(spark.range(9).where("assert_true(id < 8) IS NULL"))
    assert table.read(spark).count() == {1: 3, 2: 5}[moves]
    table.overwrite(spark.range(7))
    assert table.read(spark).count() == 7 and sorted(os.listdir(folder)) == [
        "_spare-gold",
        "gold",
    ]


def test_write_once_resumes_partial_publish_without_duplicates(
    spark, folder, monkeypatch
):
    rows = spark.range(40, numPartitions=4)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_after_renames(patch, 2)
        files.write_once(rows, f"{folder}/send")
    published = set(files.list_names(spark, f"{folder}/send"))
    append_parquet_file(f"{folder}/draft lost", rows.schema, [(0,)])
    for name in ("send", "send", "draft lost"):
        files.write_once(rows, f"{folder}/{name}")
        assert_same_rows(spark.read.parquet(f"{folder}/{name}"), rows)
    assert len(published) == 2 and published < set(
        files.list_names(spark, f"{folder}/send")
    )


def test_create_json_does_not_overwrite_existing_file(spark, folder):
    path = f"{folder}/odd [name]/model.json"
    files.create_json(spark, path, {"weight": 1})
    with pytest.raises(FileExistsError):
        files.create_json(spark, path, {"weight": 2})
    assert files.read_json(spark, path) == {"weight": 1}
    assert files.list_names(spark, f"{folder}/odd [name]") == ["model.json"]
    assert files.list_names(spark, f"{folder}/missing") == []


def test_materialize_splits_handles_empty_split(spark, folder):
    rows = make_df(spark, COUNTS_SCHEMA, [("a", 1, 1), ("b", 2, 2)])
    good_df, bad_df = scratch.materialize_splits(
        rows, lit("good"), f"{folder}/out", good=["name", "day"], bad=["total"]
    )
    assert_same_rows(good_df, [("a", 1), ("b", 2)])
    assert (bad_df.columns, bad_df.count()) == (["total"], 0)


def test_scratch_storage_uses_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert scratch.truncate_lineage(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - before
    assert scratch.new_scratch_path(spark, "test").startswith(f"file:{checkpoint_dir}/")


def test_checkpoints_use_updated_checkpoint_dir(spark, tmp_path):
    with scoped_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with scoped_conf(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            scratch.truncate_lineage(spark.range(3))
    assert list(tmp_path.glob("*/rdd-*"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scoped_conf_restores_settings_after_exception(spark):
    with pytest.raises(KeyError), scoped_conf(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.cupel.other": "1"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("spark.cupel.other", None),
    ) == ("8", None)


def test_split_by_time_returns_ordered_chunks_covering_all_rows(spark):
    rows = [submission(i, i // 7) for i in range(90)]
    chunks = [
        to_tuples(df)
        for df in replay.split_by_time(
            make_df(spark, SUBMISSION_SCHEMA, rows), "received_at"
        )
    ]
    assert all(chunks)
    assert sum(map(sorted, chunks), []) == rows


def test_backfill_processes_one_chunk_per_run_and_deletes_staged_input(spark):
    batches = []

    def job(stream_df, folder):
        streams.for_each_batch(
            stream_df,
            folder,
            lambda batch_df, _: batches.append(sorted(to_tuples(batch_df))),
        )

    rows = [submission(i, i) for i in range(10)]
    replay.backfill(
        job, (make_df(spark, SUBMISSION_SCHEMA, rows), "received_at"), stretches=2
    )
    assert len(batches) == 2 and all(batches) and sum(batches, []) == rows
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"), "cupel")
    assert list(scratch_dir.glob("stream-*")) and not list(
        scratch_dir.glob("landing-*")
    )


def test_rejects_new_checkpoint_for_folder_with_existing_batches(spark, folder):
    append_parquet_file(f"{folder}/inbox", SUBMISSION_SCHEMA, [submission(1, 0)])
    stream_df = Table(f"{folder}/inbox", SUBMISSION_SCHEMA).read_stream(spark)
    batch_ids = []
    streams.for_each_batch(
        stream_df, folder, lambda _, batch_id: batch_ids.append(batch_id)
    )
    Path(streams.checkpoint_path(folder)).rename(f"{folder}/misplaced")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        streams.for_each_batch(
            stream_df, folder, lambda _, batch_id: batch_ids.append(batch_id)
        )
    assert batch_ids == [0]


def test_register_resolves_relative_table_path(spark, folder):
    table = Table(os.path.relpath(f"{folder}/it's gold"))
    table.overwrite(spark.range(3))
    catalog.create_database(spark, "relative", f"{table.path} database")
    assert (
        spark.table(catalog.register(spark, "relative", "totals", table)).count() == 3
    )


def test_register_does_not_replace_managed_table(spark, folder):
    catalog.create_database(spark, "shared_with_others", f"{folder}/database")
    spark.range(3).write.saveAsTable("shared_with_others.totals")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register(spark, "shared_with_others", "totals", Table(f"{folder}/ours"))
    assert spark.table("shared_with_others.totals").count() == 3
