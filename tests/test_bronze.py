"""Test exactly-once bronze ingestion across runs and crashes. The malformed values are synthetic."""

import random
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from cupel.bronze import compaction, coverage, gaps, ingest, progress
from cupel.schemas.tables import MESSAGE_SCHEMA, OFFSET_RANGE_SCHEMA
from cupel.sources.batches import BatchTable
from tests.compare import assert_same_rows
from tests.rows import START, make_df, append_parquet_file, message, raw_message


def resume(spark, folder, messages):
    """Resume ingestion after a run that committed offsets 0 and 1 and left the remaining range uncommitted."""
    ranges = [
        (1, START, "transactions", 0, 0, 2, START),
        (2, START, "transactions", 0, 2, 9, None),
    ]
    inputs = make_df(spark, MESSAGE_SCHEMA, messages), make_df(
        spark, OFFSET_RANGE_SCHEMA, ranges
    )
    return progress.resume_ingestion(
        *inputs, f"{folder}/rows", f"{folder}/points"
    ).read(spark)


def test_each_run_appends_only_new_messages_unchanged(spark, settings):
    first_batch = [
        message(0),
        message(0),
        raw_message(1, None),
        raw_message(2, b""),
        (b"key", b"\xff", "other", 1, 0, 0, 1),
    ]
    append_parquet_file(settings.topic_folder, MESSAGE_SCHEMA, first_batch)
    for _ in range(2):
        ingest.run(spark, settings)
        assert_same_rows(ingest.table(settings).read(spark), first_batch)
    append_parquet_file(settings.topic_folder, MESSAGE_SCHEMA, [message(3)])
    ingest.run(spark, settings)
    assert_same_rows(ingest.table(settings).read(spark), [*first_batch, message(3)])


def test_missing_topic_raises(spark, settings):
    with pytest.raises(AnalysisException):
        ingest.run(spark, settings)


def test_lost_checkpoint_raises_instead_of_skipping_messages(spark, settings, folder):
    append_parquet_file(settings.topic_folder, MESSAGE_SCHEMA, [message(0)])
    ingest.run(spark, settings)
    with pytest.raises(ValueError, match="another checkpoint"):
        ingest.run(
            spark, replace(settings, bronze_checkpoint=f"{folder}/new-checkpoint")
        )


def test_repeated_resume_ingests_only_new_messages(spark, folder):
    messages = [message(offset) for offset in (0, 1, 2, 2, 3)]
    for topic_messages in (messages, messages, [*messages, message(4)]):
        bronze_df = resume(spark, folder, topic_messages)
    assert_same_rows(bronze_df, [message(2), message(3), message(4)])


def test_crash_before_offset_commit_creates_no_duplicates(spark, folder, monkeypatch):
    messages = [message(2), message(3)]
    original_write = BatchTable.write

    def fail_on_offset_commit(table, batch_id, df):
        if table.path.endswith("points"):
            raise OSError("stopped")
        original_write(table, batch_id, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BatchTable, "write", fail_on_offset_commit)
        resume(spark, folder, messages)
    assert_same_rows(resume(spark, folder, messages), messages)


def test_compaction_writes_one_file_per_small_partition_and_never_overwrites(
    spark, folder
):
    messages = [message(offset, seconds=offset * 3_600) for offset in range(48)]
    bronze_df = make_df(spark, MESSAGE_SCHEMA, messages * 3).repartition(6)
    compacted = compaction.deduplicate_and_compact(bronze_df, f"{folder}/new")
    assert_same_rows(
        compacted.read(spark).select(*MESSAGE_SCHEMA.names, "copy_count"),
        [(*row, 3) for row in messages],
    )
    partitions = sorted(file.parent.name for file in Path(folder).rglob("*.parquet"))
    assert partitions == ["message_date=2025-12-08", "message_date=2025-12-09"]
    with pytest.raises(AnalysisException):
        compaction.deduplicate_and_compact(bronze_df, f"{folder}/new")


def test_counts_coverage_within_and_across_bitmap_words(spark, either_plan):
    rng = random.Random(0)
    boundaries = sorted(rng.sample(range(-100, 4_000), 90))
    spans = [
        (start + rng.choice([0] * 6 + [-70, -1, 1, 70]), end)
        for start, end in pairwise(boundaries)
    ]
    ranges = [
        (range_id, START, "transactions", 0, *span, START)
        for range_id, span in enumerate(rng.sample(spans, 89))
    ]
    offsets = rng.sample(range(-130, 4_100), 3_000)

    expected = []
    for offset in offsets:
        covering_ids = [
            range_id for range_id, *_, start, end, _ in ranges if start <= offset < end
        ]
        if offset < boundaries[-1] and len(covering_ids) != 1:
            expected.append(
                (offset, len(covering_ids), min(covering_ids, default=None))
            )
    inputs = make_df(
        spark, MESSAGE_SCHEMA, map(message, offsets + offsets[:500])
    ), make_df(spark, OFFSET_RANGE_SCHEMA, ranges)
    errors_df = coverage.find_coverage_errors(*inputs)
    assert_same_rows(
        errors_df.select("msg_offset", "range_count", "first_range_id"), expected
    )


def test_finds_offset_gaps_within_and_between_blocks_of_any_size(spark):
    offsets = [
        -70,
        -1,
        0,
        5,
        6,
        9,
        63,
        *range(65, 256),
        2**14 - 1,
        2**14,
        2**20 - 1,
        2**20,
        2**34 + 1,
        2**62,
    ]
    gaps_df = gaps.find_gaps(
        make_df(spark, MESSAGE_SCHEMA, [message(offset) for offset in offsets * 2])
    )
    expected = [
        (previous + 1, current - 1)
        for previous, current in pairwise(offsets)
        if current - previous > 1
    ]
    assert_same_rows(gaps_df.select("gap_start", "gap_end"), expected)
