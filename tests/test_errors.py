import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from newsdesk.cluster import materialize, create_local_df
from newsdesk.operators import ranking
from newsdesk.operators.corpus import with_tokens
from newsdesk.operators.k_means import assign_clusters, fit_centers
from newsdesk.operators.themes import NO_THEME, find_themes
from newsdesk.operators.tfidf import TfIdf
from newsdesk.plans import errors as jobs
from newsdesk.plans import scoring
from newsdesk.plans.errors_sql import ALL_ERRORS, TEST_ERRORS
from newsdesk.sources.versions import get_current_folder
from tests.comparing import (
    read_per_model,
    read_csv,
    read_json_lines,
    collect_rows,
    run_sql,
)
from tests.running import collected_bytes, session_settings
from tests.sample_data import read_rows, write_tables


def group_by_model(rows):
    grouped = defaultdict(list)
    for row in rows:
        grouped[row.pop("model")].append(row)
    return grouped


@pytest.fixture(scope="module")
def all_listed(odd_dir):
    return group_by_model(run_sql(f"{TEST_ERRORS} ORDER BY pos", odd_dir).to_pylist())


def test_exports_errors_in_order_per_model(spark, odd_dir, all_listed, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        jobs.export_misclassified(spark, odd_dir, tmp_path)
    version_dir = Path(get_current_folder(spark, tmp_path))
    assert len(list(version_dir.glob("errors/model=constant/part-*"))) > 1
    without_errors = dict.fromkeys(["007", "perfect: two", "broken"], [])
    assert (
        read_per_model(version_dir / "errors", read_csv) == all_listed | without_errors
    )
    n_unmatched = len(run_sql(ALL_ERRORS, odd_dir)) - sum(map(len, all_listed.values()))
    assert len(read_rows(version_dir, "quarantine")) == n_unmatched > 0


def test_published_files_match_summary(
    spark, odd_dir, odd_tables, all_listed, tmp_path
):
    rows = collect_rows(jobs.publish_results(spark, odd_dir, tmp_path))
    version_dir = Path(get_current_folder(spark, tmp_path))
    published_metrics = read_per_model(version_dir / "metrics", read_json_lines)
    samples = read_per_model(version_dir / "errors", read_csv)
    for row in rows:
        expected_metrics = {
            name: row[name] for name in ("accuracy", "macro_f1", "confusion_matrix")
        }
        sample = samples[row["model"]]
        assert published_metrics[row["model"]] == [expected_metrics]
        assert len(sample) == row["n_sampled"]
        assert sample == [
            error for error in all_listed.get(row["model"], []) if error in sample
        ]
    (best_model,) = (row["model"] for row in rows if row["is_best"])
    assert read_per_model(version_dir / "best_model_errors", read_csv) == {
        best_model: samples[best_model]
    }
    n_valid = sum(sum(map(sum, row["confusion_matrix"])) for row in rows)
    n_scores = len(
        {(score["model"], score["row_id"]) for score in odd_tables["model_scores"]}
    )
    assert len(read_rows(version_dir, "quarantine")) == n_scores - n_valid


def test_republishing_drops_stale_model_partitions(
    spark, odd_dir, odd_tables, tmp_path
):
    jobs.publish_results(spark, odd_dir, tmp_path / "out")
    scores = [score for score in odd_tables["model_scores"] if score["model"] == "cnn"]
    cnn_only_dir = write_tables(
        tmp_path / "data", odd_tables | {"model_scores": scores}
    )
    jobs.publish_results(spark, cnn_only_dir, tmp_path / "out")
    version_dir = Path(get_current_folder(spark, tmp_path / "out"))
    assert {path.name for path in version_dir.rglob("model=*")} == {"model=cnn"}
    assert read_csv(version_dir / "best_model_errors/model=cnn") == read_csv(
        version_dir / "errors/model=cnn"
    )


def test_sampled_errors_are_ordered_by_row_id(spark, odd_dir, reordered_dir):
    rows = sorted(jobs.sample_errors(spark, odd_dir).collect())
    expected = group_by_model(
        run_sql(f"{ALL_ERRORS} ORDER BY row_id", odd_dir).to_pylist()
    )
    assert {row.model for row in rows} == set(expected)
    for model, model_errors in expected.items():
        sample = [row[1:] for row in rows if row.model == model]
        ids = {row[2] for row in sample}
        matched = [
            (e["row_id"], e["label"], e["prediction"])
            for e in model_errors
            if e["row_id"] in ids
        ]
        assert len(sample) == min(10, len(model_errors))
        assert sample == [
            (sample_no, len(model_errors), *error)
            for sample_no, error in enumerate(matched, 1)
        ]
    assert sorted(jobs.sample_errors(spark, reordered_dir).collect()) == rows


@pytest.fixture
def twins(spark):
    model = explode(lit(["a", "b"])).alias("model")
    return spark.range(50).select(col("id").alias("row_id"), model)


def read_csv_headers(spark, output_dir) -> dict[str, set[str]]:
    def read_headers(partition_dir):
        return {
            part.read_text().split("\n")[0] for part in partition_dir.glob("part-*")
        }

    return read_per_model(
        Path(get_current_folder(spark, output_dir)) / "errors", read_headers
    )


def test_exports_all_saved_model_errors_with_optional_text(spark, odd_dir, tmp_path):
    job = scoring.misclassified_samples
    base_header = "pos,true_label,predicted_label"
    with_title = job(
        spark, odd_dir, tmp_path, n_samples=None, text_column="title"
    ).collect()
    assert sorted(row.sample_no for row in with_title) == list(
        range(1, with_title[0].n_errors + 1)
    )
    assert read_csv_headers(spark, tmp_path) == {
        "cnn": {f"{base_header},row_index,title"}
    }
    without_text = job(
        spark, odd_dir, tmp_path, n_samples=0, text_column="none", include_text=False
    )
    assert sorted(without_text.collect()) == sorted(row[:5] for row in with_title)
    assert read_csv_headers(spark, tmp_path) == {"cnn": {base_header}}
    with pytest.raises(ValueError, match="Missing columns"):
        job(spark, odd_dir, text_column="none")


def test_text_join_rejects_duplicate_row_ids(spark, odd_tables, tmp_path):
    duplicated = {"news_articles": odd_tables["news_articles"] * 2}
    data_dir = write_tables(tmp_path, odd_tables | duplicated)
    with pytest.raises(ValueError, match="not aligned"):
        scoring.misclassified_samples(spark, data_dir)


def test_joins_text_only_for_aligned_models(spark, odd_tables, tmp_path):
    ids = sorted(
        a["row_id"] for a in odd_tables["news_articles"] if a["split"] == "test"
    )
    scores = [
        odd_tables["model_scores"][0] | {"model": model, "row_id": n, "label": label}
        for model, label, scored_ids in [
            ("whole", 1, ids),
            ("right", 0, ids),
            ("partial", 1, ids[1:]),
        ]
        for n in scored_ids
    ]
    scores = [score | {"logits": [1, 0, 0, 0]} for score in scores]
    data_dir = write_tables(tmp_path / "data", odd_tables | {"model_scores": scores})
    rows = jobs.guarded_error_report(spark, data_dir, tmp_path, n_samples=3).collect()
    sizes = Counter((row.model, row.with_text) for row in rows)
    assert sizes == {("whole", True): 3, ("partial", False): 3}
    assert all(row.row_index == ids[row.pos] for row in rows if row.with_text)
    base_header = "pos,true_label,predicted_label"
    text_headers = {f"{base_header},row_index,title"}
    assert read_csv_headers(spark, tmp_path) == {
        "whole": text_headers,
        "right": text_headers,
        "partial": {base_header},
    }

    assert (
        "title"
        not in jobs.guarded_error_report(spark, data_dir, include_text=False).columns
    )
    with pytest.raises(
        ValueError, match=f"{len(ids) - 1} rows of partial .* {len(ids)} articles"
    ):
        jobs.guarded_error_report(spark, data_dir, strict=True)
    with pytest.raises(ValueError, match="Missing columns"):
        jobs.guarded_error_report(spark, data_dir, text_column="none")


@pytest.mark.parametrize("few", [100, 0])
def test_key_positions_match_with_and_without_broadcast(spark, monkeypatch, few):
    monkeypatch.setattr(ranking, "MAX_BROADCAST_ROWS", few)
    lookup_keys = create_local_df(
        spark, [(-30,), (0,), (1,), (3,), (3,), (27,), (99,)], "id long"
    )
    positions = ranking.get_key_positions(lookup_keys, spark.range(-30, 30, 3), "id")
    matched = positions.join(lookup_keys, "id", "left_semi")
    assert sorted(matched.collect()) == [(-30, 0), (0, 10), (3, 11), (27, 19)]


def test_top_k_per_group_handles_large_k(spark):
    df = spark.range(5000).withColumn("group", col("id") % 10 == 0)
    top_k = ranking.top_k_per_group(df, ["group"], ["id"], 1800)
    assert dict(top_k.groupBy("group").agg(F.max("id")).collect()) == {
        True: 4990,
        False: 1999,
    }


def test_assigns_one_theme_per_misclassified_article(spark, odd_dir):
    rows = jobs.discover_error_categories(spark, odd_dir, n_themes=4).collect()
    misclassified = run_sql(
        f"FROM news_articles SEMI JOIN ({ALL_ERRORS}) USING (row_id)", odd_dir
    )
    assert sorted(row.row_id for row in rows) == sorted(
        misclassified["row_id"].to_pylist()
    )
    sizes = Counter(row.theme for row in rows)
    assert all(row.theme_articles == sizes[row.theme] for row in rows)
    assert sizes[0] >= sizes[1] >= sizes[2] >= sizes[3] > 0


def test_themes_recover_synthetic_topics(spark):
    texts = [f"the goal match n{n}" for n in range(30)] + [
        f"the bank rate m{n}" for n in range(20)
    ]
    corpus = create_local_df(
        spark, enumerate([*texts, None, "?"]), "row_id long, description string"
    )
    rows = sorted(find_themes(with_tokens(corpus), n_themes=2, n_words=2).collect())
    assert [row.theme for row in rows] == [0] * 30 + [1] * 20 + [NO_THEME] * 2
    words = {row.theme: sorted(row.theme_words) for row in rows}
    assert words == {0: ["goal", "match"], 1: ["bank", "rate"], NO_THEME: []}


def test_k_means_matches_mllib_without_collecting_full_centers(spark):
    rng = random.Random(0)
    common_words = [f"w{n}" for n in range(30)]
    texts = [
        " ".join(rng.sample(common_words, 6) * 10 + [f"r{n}x{m}" for m in "abcd"])
        for n in range(400)
    ]
    corpus = create_local_df(spark, enumerate(texts), "row_id long, description string")
    documents = with_tokens(corpus.coalesce(1))
    vectors = materialize(
        documents.select(TfIdf.fit(documents).vectors().alias("features"))
    )
    model = KMeans(k=8, seed=1, maxIter=100, distanceMeasure="cosine").fit(vectors)
    with collected_bytes(spark) as sizes:
        centers = fit_centers(vectors, 8, 1, 100)
    np.testing.assert_allclose(centers, model.clusterCenters(), atol=1e-12)
    assert len(sizes) == model.summary.numIter > 3
    assert sum(sizes) < 2 * centers.nbytes
    assignments = assign_clusters(model.transform(vectors), centers)
    assert assignments.filter("cluster = prediction").count() == len(texts)


@pytest.mark.parametrize("job", [jobs.sample_errors, jobs.discover_error_categories])
def test_empty_scores_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
