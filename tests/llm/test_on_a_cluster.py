"""Tests for behaviour that only matters at scale: query plans, data skew and task failures."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, rpad, spark_partition_id

from newsdesk.cluster import create_local_df
from newsdesk.llm import columns, passages, shuffles
from newsdesk.llm.decontamination import find_contamination
from newsdesk.llm.language import fit_language_model, identify_language
from newsdesk.llm.pieces import encode_pieces
from newsdesk.llm.simhash import find_near_duplicates
from newsdesk.llm.text_statistics import with_text_statistics
from newsdesk.llm.token_trees import count_tokens
from newsdesk.sources.tables import read_table
from tests.comparing import collect_rows
from tests.llm.corpora import make_documents, make_prose
from tests.running import session_settings
from tests.test_cluster import get_final_plan


def test_row_wise_operators_avoid_shuffle_and_evaluate_udf_once_when_filtered(
    spark, small_dir
):
    docs_df, benchmark_df = (
        read_table(spark, small_dir, name) for name in ("documents", "benchmark")
    )
    for result_df, col_name in [
        (count_tokens(docs_df), "n_tokens"),
        (encode_pieces(docs_df), "ids"),
        (find_contamination(docs_df, benchmark_df), "n_hit"),
        (identify_language(docs_df, fit_language_model(docs_df)), "score"),
    ]:
        plan = get_final_plan(
            result_df.filter(col(col_name).isNotNull()).select("doc_id", col_name)
        )
        assert "Exchange" not in plan and "source" not in plan
        assert plan.count("ArrowEvalPython") == 1


def test_skew_join_does_not_shuffle_hot_key_rows(spark, monkeypatch):
    monkeypatch.setattr(shuffles, "HOT_KEYS", 2)
    skewed_df = spark.range(0, 9000, 1, 8).selectExpr("if(id % 3 = 0, 0, id) AS key")
    lookup_df = (
        skewed_df.groupBy("key").agg(count("*").alias("n_rows")).filter("key < 8000")
    )
    no_optimization_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, no_optimization_conf):
        joined_df = shuffles.join_skewed(skewed_df, lookup_df, "key", "left")
        partition_sizes = Counter(
            row[0] for row in joined_df.select(spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 9000 and max(partition_sizes.values()) < 1000


def test_salted_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(shuffles, "ROWS_PER_SALT", 30)
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(8000).selectExpr("id AS key", "-id AS value")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_conf), shuffles.intermediate_tables(
        skewed_df
    ) as materialize:
        joined_df = shuffles.join_salted(skewed_df, lookup_df, "key", materialize)
        actual = collect_rows(joined_df.withColumn("task", spark_partition_id()))
    expected = [(n, -n if n % 3 else 0) for n in range(9000) if n < 8000 or n % 3 == 0]
    assert sorted((row["id"], row["value"]) for row in actual) == expected
    assert (
        max(Counter(row["task"] for row in actual if row["key"] == 0).values()) < 1000
    )


def test_deduplicates_skewed_corpus_despite_task_failures(spark, monkeypatch):
    def fail_once(batch):
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 0
        ):
            raise ConnectionError("executor lost")
        return [batch]

    monkeypatch.setattr(columns, "slices", fail_once)
    monkeypatch.setattr(passages, "slices", fail_once)
    docs_df = make_documents(
        spark, [make_prose(n if n % 3 else 0, 60) for n in range(600)]
    )
    original_setting = spark.conf.get(shuffles.SHUFFLE_CLEANUP_SETTING)
    for row in collect_rows(find_near_duplicates(docs_df)):
        assert row["component_id"] == (row["doc_id"] if row["doc_id"] % 3 else 0)
    deduplicated_rows = collect_rows(passages.remove_repeated_passages(docs_df))
    assert sorted(
        row["doc_id"] for row in deduplicated_rows if not row["text"]
    ) == list(range(3, 600, 3))
    assert spark.conf.get(shuffles.SHUFFLE_CLEANUP_SETTING) == original_setting


@pytest.mark.parametrize(
    "operator", [count_tokens, encode_pieces, with_text_statistics]
)
def test_operators_handle_invalid_utf8(spark, operator):
    # These bytes are intentionally invalid UTF-8.
    raw_df = create_local_df(spark, [(b"caf\xc3 \xff\xfe end",)], "bytes binary")
    assert (
        operator(raw_df.select(col("bytes").cast("string").alias("text")))
        .drop("text")
        .first()
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark, monkeypatch):
    def get_sizes(texts):
        return [len(text) for text in texts.to_pylist()], [texts.nbytes] * len(texts)

    monkeypatch.setattr(columns, "slices", lambda batch: [batch])
    spark.conf.unset(columns.BATCH_BYTES_SETTING)
    length = columns.BATCH_BYTES // 4
    schema = "length long, batch_bytes long"
    docs_df = spark.range(40, numPartitions=1).withColumn(
        "text", rpad("id", length, "x")
    )
    actual = collect_rows(
        columns.add_columns(docs_df, [col("text")], schema, lambda: get_sizes).drop(
            "text"
        )
    )
    assert [row["length"] for row in actual] == [length] * 40
    assert max(row["batch_bytes"] for row in actual) < 2 * columns.BATCH_BYTES


def test_preserves_batch_size_configured_in_session(spark):
    with session_settings(spark, {columns.BATCH_BYTES_SETTING: "32m"}):
        with_text_statistics(make_documents(spark, ["one"]))
        assert spark.conf.get(columns.BATCH_BYTES_SETTING) == "32m"
