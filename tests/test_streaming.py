"""Streaming jobs must produce the same tables regardless of batching, replays or restarts."""

import numpy as np
import pytest

from newsdesk.defaults import CLASS_NAMES
from newsdesk.plans.corpus_sql import REJECTED_LINES
from newsdesk.streaming import feed, learning, monitoring, runner
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.sample_data import write_tables
from tests.sql_by_job import SQL_BY_JOB

SOURCE_TABLE_BY_JOB = {
    feed.stream_ingest_corpus: "news_lines",
    feed.stream_encode_feed: "news_feed",
    feed.stream_token_counts: "news_feed",
    feed.stream_unknown_rate: "news_feed",
    monitoring.stream_daily_metrics: "model_scores",
    monitoring.stream_misclassified: "model_scores",
    monitoring.stream_early_stopping: "loss_log",
}


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(runner, "MAX_FILES_PER_BATCH", 1)


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_incrementally_with_replay(spark, job, tables, source_table, base_dir):
    """Run ``job`` after each of two input increments, replaying the last batch on restart."""
    rows = tables[source_table]
    data_dir = write_tables(
        base_dir / "data", tables | {source_table: rows[::2]}, n_files=2
    )
    job(spark, data_dir, base_dir / "out")
    delete_last_commit(base_dir / "out")
    write_tables(base_dir / "data", {source_table: rows[1::2]})
    return job(spark, data_dir, base_dir / "out")


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB, ids=lambda job: job.__name__)
def test_output_is_unaffected_by_batching_and_restarts(
    spark, odd_dir, odd_tables, tmp_path, job
):
    result_df = run_incrementally_with_replay(
        spark, job, odd_tables, SOURCE_TABLE_BY_JOB[job], tmp_path
    )
    assert_matches_sql(result_df, SQL_BY_JOB[job], odd_dir)
    rerun_df = job(spark, str(tmp_path / "data"), tmp_path / "out")
    assert_matches_sql(rerun_df, SQL_BY_JOB[job], odd_dir)


def test_rejected_lines_are_quarantined_with_a_reason(spark, odd_dir, tmp_path):
    feed.stream_ingest_corpus(spark, odd_dir, tmp_path)
    rejected_df = spark.read.parquet(str(tmp_path / "lines")).filter(
        "part = 'quarantine'"
    )
    assert_same_rows(
        collect_rows(rejected_df.select("file_name", "line_no", "reason", "line")),
        run_sql(REJECTED_LINES, odd_dir).to_pylist(),
    )


def test_topics_are_predicted_from_latest_message_per_article(
    spark, odd_dir, odd_tables, tmp_path
):
    topics_df = run_incrementally_with_replay(
        spark, feed.stream_classify_feed, odd_tables, "news_feed", tmp_path
    )
    model = brute_force.StoredModel(odd_dir, "cnn")
    expected = [
        {name: message[name] for name in ("row_id", "message_id", "sent_at")}
        | {"prediction": topic, "class_name": CLASS_NAMES[topic]}
        for message in brute_force.get_latest_messages(odd_tables["news_feed"])
        for topic in [model.predict(message["text"])]
    ]
    assert_same_rows(collect_rows(topics_df), expected)


def test_online_classifier_stays_untrained_on_empty_feed(spark, odd_tables, tmp_path):
    data_dir = write_tables(tmp_path, odd_tables | {"news_feed": []})
    rows = learning.stream_train_classifier(spark, data_dir).collect()
    assert {(row.prediction, row.n_learned) for row in rows} == {(0, 0)}


def test_streaming_job_leaves_session_config_unchanged(spark, odd_dir):
    monitoring.stream_daily_metrics(spark, odd_dir)
    assert all(spark.conf.get(name, None) is None for name in runner.STATE_SETTINGS)
    assert spark.streams.active == []
