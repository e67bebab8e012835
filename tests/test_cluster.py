"""Tests for behaviour specific to large clusters: query plans, size limits and shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from newsdesk import cluster, files
from newsdesk.operators import joins
from newsdesk.plans import errors, inputs, metrics, preparation, scoring, vocabulary
from newsdesk.streaming import feed, runner
from tests.comparing import assert_matches_sql
from tests.running import session_settings
from tests.sql_by_job import SQL_BY_JOB


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(cluster, "SPLIT_BYTES", 0)


def get_final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "job",
    [
        preparation.clean_text,
        preparation.tokenize_corpus,
        preparation.stratified_split,
        preparation.encode_with_saved_vocab,
        preparation.featurize_corpus,
        preparation.tfidf_vectors,
        scoring.score_cnn,
        scoring.score_lstm,
        scoring.score_linear,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_recomputation(
    spark, odd_dir, as_if_large, job
):
    plan = get_final_plan(job(spark, odd_dir))
    assert "Exchange" not in plan and "title" not in plan
    assert plan.count("regexp_extract_all") <= 1 and plan.count("ArrowEvalPython") <= 1


@pytest.mark.parametrize(
    "job",
    [
        vocabulary.token_counts,
        vocabulary.unknown_tokens_by_outlet,
        vocabulary.top_tokens_per_class,
        vocabulary.approx_vocabulary,
        metrics.accuracy_by_length,
        errors.error_category_tokens,
        scoring.lstm_padding_effect,
    ],
)
def test_summaries_tokenize_once_and_use_hash_aggregation(
    spark, odd_dir, as_if_large, job
):
    plan = get_final_plan(job(spark, odd_dir))
    assert plan.count("regexp_extract_all") == 1
    assert "SortAggregate" not in plan


@pytest.mark.parametrize(
    "job",
    [
        errors.sample_errors,
        vocabulary.top_tokens_per_class,
        errors.error_category_tokens,
    ],
)
def test_top_k_applies_partial_limit_before_shuffle(spark, odd_dir, job):
    limits = [
        line
        for line in get_final_plan(job(spark, odd_dir)).splitlines()
        if "GroupLimit" in line
    ]
    assert any(line.endswith("Partial") for line in limits)


@pytest.mark.parametrize(
    "job",
    [
        vocabulary.vocabulary_coverage,
        vocabulary.unknown_tokens_by_outlet,
        metrics.accuracy_by_length,
        errors.export_misclassified,
    ],
)
def test_results_match_sql_with_broadcast_disabled(spark, odd_dir, monkeypatch, job):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = job(spark, odd_dir)
        assert_matches_sql(result, SQL_BY_JOB[job], odd_dir)
        assert "Broadcast" not in get_final_plan(result)


def test_repartitions_only_tables_with_few_input_splits(
    spark, medium_dir, tmp_path, monkeypatch
):
    articles = inputs.read_articles(spark, medium_dir)
    monkeypatch.setattr(cluster, "parallelism", lambda _: 6)
    assert cluster.repartition_if_needed(articles, "row_id").rdd.getNumPartitions() == 6
    pq.write_table(
        articles.toArrow(), tmp_path / "news_articles.parquet", row_group_size=500
    )
    splittable = inputs.read_articles(spark, tmp_path)
    assert (
        cluster.repartition_if_needed(splittable, "row_id").rdd.getNumPartitions() == 6
    )
    monkeypatch.setattr(cluster, "SMALLEST_SPLIT_BYTES", 1000)
    assert cluster.repartition_if_needed(splittable, "row_id") is splittable
    assert cluster.repartition_if_needed(articles, "row_id") is not articles
    monkeypatch.setattr(cluster, "SPLIT_BYTES", 1000)
    assert cluster.repartition_if_needed(articles, "row_id") is articles


def test_stream_ingest_parses_lines_without_repartitioning(spark, odd_dir, monkeypatch):
    original_append = runner.append_to_table
    plans = []

    def capture_plan_and_append(stream, *args):
        plans.append(stream._jdf.queryExecution().analyzed().toString())
        return original_append(stream, *args)

    monkeypatch.setattr(runner, "append_to_table", capture_plan_and_append)
    feed.stream_ingest_corpus(spark, odd_dir)
    assert "Repartition" not in plans[0]


def test_scores_are_filtered_before_shuffle(spark, odd_dir):
    scores = spark.read.parquet(f"{odd_dir}/model_scores.parquet")
    plan = get_final_plan(
        errors._find_rejected_scores(
            scores, inputs.read_articles(spark, odd_dir, "test"), 4
        )
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("Filter")


@pytest.mark.parametrize(
    "job",
    [
        errors.publish_results,
        errors.export_misclassified,
        scoring.misclassified_samples,
    ],
)
def test_publishing_cleans_up_temporary_tables(spark, odd_dir, tmp_path, job):
    shared_dir = Path(cluster.get_shared_dir(spark))
    paths_before = set(shared_dir.iterdir())
    assert job(spark, odd_dir, tmp_path).collect()
    assert set(shared_dir.iterdir()) == paths_before


def test_collect_bounded_enforces_row_limit(spark):
    assert len(cluster.collect_bounded(spark.range(5), 5, "numbers")) == 5
    with pytest.raises(ValueError, match="at most 4 rows of numbers"):
        cluster.collect_bounded(spark.range(5), 4, "numbers")


def test_staged_files_use_shared_dir_and_are_deleted_on_exit(spark):
    with cluster.staged(spark.range(3)) as staged_df:
        paths = staged_df.inputFiles()
        assert all(spark.conf.get("spark.checkpoint.dir") in path for path in paths)
    assert not any(files.exists(spark, path) for path in paths)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
