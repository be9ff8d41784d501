"""Tests for stage ordering, retries, recovery and control totals. Credentials in paths are dummy values."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from cupel.bronze import ingest
from cupel.gold import rebuild
from cupel.plans import control_totals, recovery_drill, stages
from cupel.schemas.tables import MESSAGE_SCHEMA, SUBMISSION_SCHEMA
from cupel.settings import Settings
from cupel.silver import refine
from tests.compare import assert_same_rows
from tests.rows import append_parquet_file, message, raw_message, submission, to_tuples


def flaky_stages(calls, **failure_counts):
    """Return stub stages that record calls in ``calls`` and fail the number of times given in ``failure_counts``."""

    def make_stage(name):
        def run(spark, settings):
            calls.append(name)
            if calls.count(name) <= failure_counts.get(name, 0):
                raise OSError(f"{name} failed")

        return run

    return {name: make_stage(name) for name in stages.DAILY_STAGES}


def test_failed_stage_is_retried_before_next_stage_starts(settings):
    calls = []
    failures = stages.run_stages(
        None, replace(settings, retries=1), flaky_stages(calls, silver=1)
    )
    assert calls == ["bronze", "silver", "silver", "gold"]
    assert [(failure.stage, failure.attempt) for failure in failures] == [("silver", 1)]


def test_exhausted_retries_skip_downstream_stages(settings):
    calls = []
    with pytest.raises(OSError, match="silver failed"):
        stages.run_stages(
            None, replace(settings, retries=1), flaky_stages(calls, silver=2)
        )
    assert calls == ["bronze", "silver", "silver"]


def test_first_run_with_empty_inbox_produces_empty_gold(spark, settings):
    Path(settings.inbox_table).mkdir()
    stages.run_stages(spark, settings, stages.END_TO_END_STAGES)
    assert [
        row.row_count for row in control_totals.reconcile(spark, settings).collect()
    ] == [0] * 5


def test_new_files_with_old_modification_time_are_ingested(spark, settings):
    append_parquet_file(
        settings.inbox_table, SUBMISSION_SCHEMA, [submission(1, 0, "new")]
    )
    stages.run_stages(spark, settings, stages.END_TO_END_STAGES)
    os.utime(
        append_parquet_file(
            settings.inbox_table, SUBMISSION_SCHEMA, [submission(2, 1, "restored")]
        ),
        (1, 1),
    )
    os.utime(
        append_parquet_file(
            settings.topic_folder, MESSAGE_SCHEMA, [message(99, "restored too")]
        ),
        (1, 1),
    )
    stages.run_stages(spark, settings, stages.END_TO_END_STAGES)
    silver_df = refine.table(settings).read(spark)
    assert_same_rows(
        silver_df.select("transaction_id"), [("new",), ("restored",), ("restored too",)]
    )


def test_every_stage_recovers_from_mid_run_interruption(spark, settings):
    messages = [message(offset, f"t{offset}") for offset in range(6)] + [
        raw_message(6, None)
    ]
    for batch in (messages[:3], messages[3:]):
        append_parquet_file(settings.topic_folder, MESSAGE_SCHEMA, batch)
    failures = recovery_drill.run_drill(spark, settings)

    assert [failure.stage for failure in failures] == ["bronze", "silver", "gold"]
    assert all("stopped" in str(failure.error) for failure in failures)
    assert_same_rows(ingest.table(settings).read(spark), messages)
    assert refine.table(settings).read(spark).count() == 7
    assert_same_rows(
        rebuild.table(settings, rebuild.CURRENCY_TABLE_NAME).read(spark),
        [("USD", 9.0, 6), (None, None, 0)],
    )
    assert not spark.streams.active


def test_recovery_drill_fails_when_stages_are_not_interrupted(spark, settings):
    append_parquet_file(settings.topic_folder, MESSAGE_SCHEMA, [message(0)])
    with pytest.raises(RuntimeError, match="did not stop bronze and silver"):
        recovery_drill.run_drill(spark, settings)


def test_control_totals_identify_lagging_layer(spark, settings):
    append_parquet_file(settings.topic_folder, MESSAGE_SCHEMA, [message(0)])
    stages.run_stages(spark, settings)
    append_parquet_file(settings.topic_folder, MESSAGE_SCHEMA, [message(1)])
    with pytest.raises(
        control_totals.ReconciliationError, match="row_count.*'topic': 2, 'bronze': 1"
    ):
        control_totals.reconcile(spark, settings)
    assert (
        len(to_tuples(control_totals.reconcile(spark, settings, with_topic=False))) == 4
    )

    ingest.run(spark, settings)
    refine.run(spark, settings)
    with pytest.raises(
        control_totals.ReconciliationError,
        match="transaction_count.*'silver': 2, 'gold_customer': 1",
    ):
        control_totals.reconcile(spark, settings)


@pytest.mark.parametrize(
    "root", ["s3a://name:secret@bucket", "s3a://name:se/cret@bucket/lake"]
)
def test_credentials_in_paths_are_rejected_without_leaking(root):
    with pytest.raises(ValueError, match="credentials") as exc_info:
        Settings.under(root)
    assert "cret" not in str(exc_info.value)


@pytest.mark.parametrize(
    "root",
    ["/data/lake", "hdfs://host:8020/team@lake", "abfss://container@account/lake"],
)
def test_valid_root_paths_are_accepted(root):
    assert Settings.under(root).silver_table == f"{root}/silver/transactions"


@pytest.mark.parametrize(
    "mistake",
    [
        {"silver_checkpoint": "/lake/checkpoints/bronze/"},
        {"table_format": "csv"},
        {"retries": -1},
        {"tpoic": 1},
    ],
)
def test_invalid_settings_are_rejected(mistake):
    with pytest.raises(ValueError):
        Settings.under("/lake", **mistake)
