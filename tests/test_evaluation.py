import numpy as np
import pytest
from pyspark.errors import PySparkException

from newsdesk.cluster import create_local_df
from newsdesk.operators import evaluation
from newsdesk.plans import metrics
from newsdesk.plans.inputs_sql import PREDICTIONS
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows, run_sql


def make_predictions(spark, **matrices):
    rows = [
        (model, label, prediction)
        for model, matrix in matrices.items()
        for (label, prediction), n in np.ndenumerate(matrix)
        for _ in range(n)
    ]
    return create_local_df(spark, rows, "model string, label int, prediction int")


def test_evaluates_and_ranks_full_size_confusion_matrices(spark):
    # Test-split confusion counts of a CNN and an LSTM on a four-topic news corpus.
    cnn = [
        [1681, 68, 71, 80],
        [66, 1780, 26, 28],
        [95, 14, 1531, 260],
        [69, 27, 154, 1650],
    ]
    lstm = [
        [1683, 57, 94, 66],
        [33, 1812, 37, 18],
        [66, 17, 1655, 162],
        [64, 21, 188, 1627],
    ]
    ranked = evaluation.with_places(
        evaluation.evaluate(make_predictions(spark, CNN=cnn, LSTM=lstm))
    )
    first, second = ranked.orderBy("place").collect()
    assert (first.model, first.confusion_matrix, second.confusion_matrix) == (
        "LSTM",
        lstm,
        cnn,
    )
    assert (first.accuracy, first.macro_f1) == pytest.approx(
        (0.891711, 0.891837), abs=1e-6
    )
    assert (second.accuracy, second.macro_f1) == pytest.approx(
        (0.873947, 0.873906), abs=1e-6
    )


def test_macro_f1_is_unweighted_and_empty_rows_normalize_to_zero(spark):
    matrix = [[2, 1, 0, 0], [0, 1, 0, 1], [1, 0, 0, 0], [0, 0, 0, 0]]
    result = evaluation.evaluate(make_predictions(spark, only=matrix))
    assert result.select("accuracy", "macro_f1").first() == pytest.approx((0.5, 7 / 24))
    zero_support = evaluation.normalize_confusion_matrix(result).filter(
        "true_label = 'Sci/Tech'"
    )
    assert [row.share for row in zero_support.collect()] == [0.0] * 4


def test_omits_absent_classes_and_breaks_ties_by_name_descending(spark):
    matrix = [[3, 0, 1], [0, 0, 0], [0, 0, 2]]
    result = evaluation.evaluate(make_predictions(spark, LSTM=matrix, CNN=matrix))
    best = (
        evaluation.with_places(result)
        .filter("is_best")
        .select("model", "confusion_matrix")
    )
    assert best.collect() == [("LSTM", [[3, 1], [0, 2]])]


def test_supports_custom_class_count_and_rejects_out_of_range_classes(spark):
    predictions = make_predictions(spark, only=np.eye(6, dtype=int))
    assert evaluation.evaluate(predictions, by=[], n_classes=6).first().macro_f1 == 1
    with pytest.raises(PySparkException, match="between 0 and 3"):
        evaluation.evaluate(predictions).collect()


def test_confidence_intervals_match_row_level_bootstrap(spark, odd_dir, reordered_dir):
    rows = collect_rows(metrics.metric_intervals(spark, odd_dir))
    predictions = run_sql(PREDICTIONS, odd_dir).to_pylist()
    assert {row["model"] for row in rows} == {row["model"] for row in predictions}
    rng = np.random.default_rng(0)
    for row in rows:
        model_predictions = (
            record for record in predictions if record["model"] == row["model"]
        )
        pairs = sorted(
            (record["label"], record["prediction"]) for record in model_predictions
        )
        bootstrap_indices = rng.integers(len(pairs), size=(4000, len(pairs)))
        resampled = [
            brute_force.compute_metrics([pairs[i] for i in indices])
            for indices in bootstrap_indices
        ]
        for name in ("accuracy", "macro_f1"):
            percentiles = np.percentile(
                [sample[name] for sample in resampled], [0.5, 6, 94, 99.5]
            )
            assert row[name] == pytest.approx(brute_force.compute_metrics(pairs)[name])
            assert percentiles[0] <= row[f"{name}_low"] <= percentiles[1]
            assert percentiles[2] <= row[f"{name}_high"] <= percentiles[3]
    assert_same_rows(
        collect_rows(metrics.metric_intervals(spark, reordered_dir)), rows, tolerance=0
    )
