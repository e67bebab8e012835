"""Classification metrics for rows with a 0-based ``label`` and ``prediction``.

A single aggregation computes each group's confusion matrix. All other metrics are derived from it,
so the input is scanned once and the same code works for streaming. Each cell needs its own
aggregate, so this suits a handful of classes, not hundreds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    inline_outer,
    lit,
    posexplode_outer,
    raise_error,
    row_number,
    try_divide,
    when,
)

from newsdesk.defaults import CLASS_NAMES, N_CLASSES
from newsdesk.functions.labels import class_name, is_valid_label
from newsdesk.functions.scores import are_valid_logits, argmax

# Macro F1 values that agree to this many decimals are a tie.
F1_DECIMALS = 9

# Per-class totals, for classes that occur as a label or a prediction.
_CLASS_COUNTS_SQL = """
    filter(
        transform(counts, (cells, label) -> struct(
            label AS label,
            aggregate(cells, 0L, (total, n) -> total + n) AS n_true,
            aggregate(counts, 0L, (total, other) -> total + other[label]) AS n_predicted,
            cells[label] AS n_correct)),
        class -> class.n_true + class.n_predicted > 0)
"""
_MACRO_F1_SQL = """
    try_divide(
        aggregate(classes, 0D, (total, c) -> total + 2 * c.n_correct / (c.n_true + c.n_predicted)),
        size(classes))
"""
_CONFUSION_MATRIX_SQL = (
    "transform(classes.label, t -> transform(classes.label, p -> counts[t][p]))"
)
_N_CORRECT_EXPR = "aggregate(classes.n_correct, 0L, (total, n) -> total + n)"
_N_ROWS_EXPR = "aggregate(flatten(counts), 0L, (total, n) -> total + n)"


def is_valid_score(n_classes: int) -> Column:
    """Check that a score has a valid label and one finite logit per class."""
    return is_valid_label("label", n_classes, base=0) & are_valid_logits(
        "logits", n_classes
    )


def get_valid_predictions(
    scores: DataFrame, *extra_cols: Column | str, n_classes: int = N_CLASSES
) -> DataFrame:
    """Return ``model, row_id, label, prediction`` and ``extra_cols`` for each valid score."""
    return scores.filter(is_valid_score(n_classes)).select(
        "model", "row_id", "label", argmax("logits").alias("prediction"), *extra_cols
    )


def get_deduplicated_predictions(
    scores: DataFrame, *extra_cols: Column | str, n_classes: int = N_CLASSES
) -> DataFrame:
    """Return valid predictions without duplicates from retried writes.

    The logits are dropped before the shuffle.
    """
    return get_valid_predictions(scores, *extra_cols, n_classes=n_classes).distinct()


def evaluate(
    predictions: DataFrame, by: Sequence[str] = ("model",), n_classes: int = N_CLASSES
) -> DataFrame:
    """Compute ``n_rows, n_correct, accuracy, macro_f1, confusion_matrix, classes`` per group.

    A class that occurs as neither label nor prediction in a group is excluded from its matrix and
    macro average. Matrix rows are true classes. An out-of-range label or prediction fails the job.
    """
    classes = range(n_classes)
    cell_exprs = (
        [f"count_if(label = {t} AND prediction = {p})" for p in classes]
        for t in classes
    )
    counts = array(*(expr(f"array({', '.join(row)})") for row in cell_exprs))
    class_counts = when(
        expr(_N_ROWS_EXPR) == col("n_rows"), expr(_CLASS_COUNTS_SQL)
    ).otherwise(
        raise_error(f"Labels and predictions must lie between 0 and {n_classes - 1}.")
    )
    return (
        predictions.groupBy(*by)
        .agg(count("*").alias("n_rows"), counts.alias("counts"))
        .withColumn("classes", class_counts)
        .withColumn("n_correct", expr(_N_CORRECT_EXPR))
        .select(
            *by,
            "n_rows",
            "n_correct",
            try_divide("n_correct", "n_rows").alias("accuracy"),
            expr(_MACRO_F1_SQL).alias("macro_f1"),
            expr(_CONFUSION_MATRIX_SQL).alias("confusion_matrix"),
            "classes",
        )
    )


def with_places(metrics: DataFrame) -> DataFrame:
    """Rank models (one row each) by macro F1, adding ``place`` and ``is_best``.

    Ties are broken by model name, descending: the LSTM ranks above the CNN, the SVM above the LR.
    """
    window = Window.orderBy(F.round("macro_f1", F1_DECIMALS).desc(), desc("model"))
    ranked_df = metrics.withColumn("place", row_number().over(window))
    return ranked_df.withColumn("is_best", col("place") == 1)


def compute_class_metrics(
    metrics: DataFrame, class_names: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Compute precision, recall and F1 per model and class from the result of :func:`evaluate`."""
    n_correct = col("n_correct")
    n_true = col("n_true")
    n_predicted = col("n_predicted")
    return metrics.select("model", inline_outer("classes")).select(
        "model",
        "label",
        class_name("label", class_names).alias("class_name"),
        n_true,
        n_predicted,
        n_correct,
        _safe_divide(n_correct, n_predicted).alias("class_precision"),
        _safe_divide(n_correct, n_true).alias("class_recall"),
        _safe_divide(2 * n_correct, n_true + n_predicted).alias("f1"),
    )


def explode_confusion_matrix(metrics: DataFrame) -> DataFrame:
    """Return one row per cell, including zeros, with its count and its share of the true class."""
    true_class = get("classes", "row")
    predicted_class = get("classes", "column")
    return (
        metrics.select("*", posexplode_outer("confusion_matrix").alias("row", "cells"))
        .select("*", posexplode_outer("cells").alias("column", "n"))
        .select(
            "model",
            true_class["label"].alias("label"),
            predicted_class["label"].alias("prediction"),
            "n",
            _safe_divide(col("n"), true_class["n_true"]).alias("share"),
        )
    )


def normalize_confusion_matrix(
    metrics: DataFrame, class_names: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Return the row-normalized confusion matrix in long format, for plotting as a heatmap."""
    return explode_confusion_matrix(metrics).select(
        "model", *label_name_columns(class_names), "share"
    )


def label_name_columns(class_names: Sequence[str] = CLASS_NAMES) -> list[Column]:
    return [
        class_name("label", class_names).alias("true_label"),
        class_name("prediction", class_names).alias("predicted_label"),
    ]


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
