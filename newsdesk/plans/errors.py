"""Error analysis jobs that inspect stored model scores and publish reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    desc,
    get,
    lit,
    row_number,
    when,
)

from newsdesk import files
from newsdesk.cluster import (
    collect_bounded,
    run_concurrently,
    frees_scratch,
    materialize,
    repartition_if_needed,
)
from newsdesk.defaults import N_CLASSES, SEED
from newsdesk.functions.labels import class_name, is_valid_label, default_class_names
from newsdesk.functions.scores import are_valid_logits, argmax
from newsdesk.operators import errors, evaluation
from newsdesk.operators.convergence import MAX_ITERATIONS
from newsdesk.operators.corpus import require_columns, with_tokens
from newsdesk.operators.ranking import number_rows, top_k_per_group
from newsdesk.operators.themes import find_themes
from newsdesk.plans import inputs
from newsdesk.plans.results import MAX_MODELS, Scoreboard
from newsdesk.sources import reports
from newsdesk.sources.tables import read_table, write_table
from newsdesk.sources.versions import publishing


@frees_scratch
def publish_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_samples: int = 10,
    seed: int = SEED,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Evaluate stored test scores and publish metrics, the best model and error samples.

    Scores that are invalid or have no matching test article are written to ``quarantine``.
    """
    scores = read_table(spark, data_dir, "model_scores")
    test = inputs.read_articles(spark, data_dir, "test")

    def write_report(publish_dir: str) -> DataFrame:
        predictions = evaluation.get_deduplicated_predictions(
            scores, n_classes=n_classes
        )
        test_predictions = materialize(predictions.join(test, "row_id", "left_semi"))
        sampled_errors = errors.sample_per_model(
            errors.misclassified(test_predictions), n_samples, seed
        )
        scoreboard, formatted_samples = run_concurrently(
            spark,
            lambda: Scoreboard(
                test_predictions, class_names=default_class_names(n_classes)
            ),
            lambda: materialize(
                _format_errors_for_export(sampled_errors, test, n_classes)
            ),
        )
        scoreboard.write(publish_dir, formatted_samples)
        sample_counts = formatted_samples.groupBy("model").agg(
            count("*").cast("int").alias("n_sampled")
        )
        sample_counts = spark.createDataFrame(
            collect_bounded(sample_counts, MAX_MODELS, "sample sizes")
        )
        return (
            scoreboard.summary()
            .join(sample_counts, "model", "left")
            .fillna({"n_sampled": 0})
        )

    with publishing(spark, output_dir) as publish_dir:
        summary, _ = run_concurrently(
            spark,
            lambda: write_report(publish_dir),
            lambda: write_table(
                _find_rejected_scores(scores, test, n_classes),
                publish_dir,
                "quarantine",
            ),
        )
    return summary


@frees_scratch
def export_misclassified(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Export all test errors for each model to CSV, with class names and raw text.

    Writes CSV files to ``errors`` (header-only for models with no errors) and the same rows to
    the ``error_list`` table. Errors with no matching test article are written to ``quarantine``.
    """
    misclassified = errors.misclassified(
        inputs.read_predictions(spark, data_dir, n_classes)
    )
    test = inputs.read_articles(spark, data_dir, "test")

    def write_errors(publish_dir: str) -> DataFrame:
        models = read_table(spark, data_dir, "model_scores").select("model").distinct()
        model_names = collect_bounded(models, MAX_MODELS, "models")["model"].to_pylist()
        error_report = write_table(
            _format_errors_for_export(misclassified, test, n_classes),
            publish_dir,
            "error_list",
        )
        reports.write_errors_csv(
            error_report, files.join(publish_dir, "errors"), model_names
        )
        return error_report

    unmatched_errors = misclassified.join(test, "row_id", "left_anti").withColumn(
        "reason", lit("no_test_article")
    )
    with publishing(spark, output_dir) as publish_dir:
        error_report, _ = run_concurrently(
            spark,
            lambda: write_errors(publish_dir),
            lambda: write_table(unmatched_errors, publish_dir, "quarantine"),
        )
    return error_report


@frees_scratch
def guarded_error_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_samples: int | None = None,
    seed: int = SEED,
    text_column: str = "title",
    include_text: bool = True,
    strict: bool = False,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Report each model's errors, including text only if its scores align with the test split.

    ``pos`` is an error's row position within the model's scores. A model whose row IDs do not
    exactly match the test split is reported without text, or fails the job if ``strict`` is set.
    All errors are included unless ``n_samples`` is positive. Writes CSV files to ``errors`` and
    the rows to the ``error_list`` table.
    """
    test = inputs.read_articles(spark, data_dir, "test")
    if include_text:
        require_columns(test, text_column)
    is_valid = evaluation.is_valid_score(n_classes)
    prediction = when(is_valid, argmax("logits")).alias("prediction")
    scores = read_table(spark, data_dir, "model_scores")
    distinct_predictions = materialize(
        scores.select("model", "row_id", "label", prediction).distinct()
    )
    if strict:
        errors.require_aligned(distinct_predictions, test)
    alignment_rows = collect_bounded(
        errors.id_alignment(distinct_predictions, test), MAX_MODELS, "models"
    ).to_pylist()
    models_with_text = {
        row["model"] for row in alignment_rows if row["lines_up"] and include_text
    }

    misclassified = errors.misclassified(
        number_rows(distinct_predictions, ["row_id"], ["model"])
    )
    sampled_errors = errors.sample_per_model(misclassified, n_samples, seed)
    with_text = col("model").isin(sorted(models_with_text)).alias("with_text")
    output_columns = [
        "model",
        "pos",
        *evaluation.label_name_columns(default_class_names(n_classes)),
        with_text,
    ]
    error_report = sampled_errors.filter(~with_text).select(*output_columns)
    if include_text:
        texts = test.select(
            col("row_id").alias("row_index"), col(text_column).alias("_text")
        )
        matched_errors = sampled_errors.filter(with_text).join(
            texts, col("row_id") == col("row_index")
        )
        errors_with_text = matched_errors.select(
            *output_columns, "row_index", col("_text").alias(text_column)
        )
        error_report = errors_with_text.unionByName(
            error_report, allowMissingColumns=True
        )
    with publishing(spark, output_dir) as publish_dir:
        error_report, csv_dir = write_table(
            error_report, publish_dir, "error_list"
        ), files.join(publish_dir, "errors")
        models_without_text = [
            row["model"]
            for row in alignment_rows
            if row["model"] not in models_with_text
        ]
        reports.write_errors_csv(
            error_report.filter("NOT with_text"),
            csv_dir,
            models_without_text,
            text=None,
        )
        if models_with_text:
            reports.write_errors_csv(
                error_report.filter("with_text"), csv_dir, models_with_text, text_column
            )
    return error_report


def sample_errors(
    spark: SparkSession,
    data_dir: str,
    n_samples: int = 10,
    seed: int = SEED,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Return a reproducible uniform sample of each model's errors."""
    if n_samples < 1:
        raise ValueError(
            "n_samples must be at least 1; export_misclassified lists all errors."
        )
    misclassified = errors.misclassified(
        inputs.read_predictions(spark, data_dir, n_classes)
    )
    error_counts = misclassified.groupBy("model").agg(count("*").alias("n_errors"))
    sample_no = row_number().over(Window.partitionBy("model").orderBy("row_id"))
    return (
        errors.sample_per_model(misclassified, n_samples, seed)
        .withColumn("sample_no", sample_no)
        .join(error_counts, "model")
        .select("model", "sample_no", "n_errors", "row_id", "label", "prediction")
    )


def check_score_alignment(
    spark: SparkSession, data_dir: str, n_classes: int = N_CLASSES
) -> DataFrame:
    """Check that each model's scores align with the test split before downstream use."""
    test = inputs.read_articles(spark, data_dir, "test")
    return errors.score_alignment(
        read_table(spark, data_dir, "model_scores"), test, n_classes
    )


def hard_articles(
    spark: SparkSession, data_dir: str, n_classes: int = N_CLASSES
) -> DataFrame:
    """Find articles scored by at least two models and misclassified by a majority of them."""
    predictions = inputs.read_predictions(spark, data_dir, n_classes)
    hard_examples = errors.verdicts_per_article(predictions, n_classes).filter(
        (col("n_models") >= 2) & (2 * col("n_wrong") > col("n_models"))
    )
    predicted_label = class_name("prediction", default_class_names(n_classes)).alias(
        "predicted_label"
    )
    return (
        materialize(hard_examples)
        .join(inputs.read_articles(spark, data_dir), "row_id")
        .select("row_id", "n_models", "n_wrong", predicted_label, "description")
    )


def worst_errors(
    spark: SparkSession, data_dir: str, k: int = 20, n_classes: int = N_CLASSES
) -> DataFrame:
    """Return each model's top ``k`` test errors by logit margin, with the raw article text."""
    margin = (array_max("logits") - get("logits", "label")).alias("margin")
    scores = read_table(spark, data_dir, "model_scores")
    predictions = evaluation.get_deduplicated_predictions(
        scores, margin, n_classes=n_classes
    )
    test = inputs.read_articles(spark, data_dir, "test").select("row_id", "description")
    misclassified = errors.misclassified(predictions).join(test, "row_id", "left_semi")
    label_columns = evaluation.label_name_columns(default_class_names(n_classes))
    return (
        materialize(
            top_k_per_group(misclassified, ["model"], [desc("margin"), "row_id"], k)
        )
        .join(test, "row_id")
        .select("model", "place", "row_id", *label_columns, "margin", "description")
    )


def error_category_tokens(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    min_errors: int = 3,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Return distinctive tokens for each confusion pair to help define error categories."""
    misclassified = errors.misclassified(
        inputs.read_predictions(spark, data_dir, n_classes)
    )
    return errors.confusion_markers(
        misclassified, inputs.read_documents(spark, data_dir, "test"), k, min_errors
    )


def discover_error_categories(
    spark: SparkSession,
    data_dir: str,
    n_themes: int = 12,
    seed: int = SEED,
    max_tokens: int | None = None,
    max_iterations: int = MAX_ITERATIONS,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Cluster articles misclassified by at least one model into themes by text similarity.

    Returns one row per article with its theme, the theme's size and keywords, the number of models
    that misclassified it, the true class and the most frequent incorrect prediction. Articles with
    no informative tokens are assigned to theme -1. The vocabulary size is unlimited unless
    ``max_tokens`` is set. Clustering runs until convergence, up to ``max_iterations``.
    """
    predictions = inputs.read_predictions(spark, data_dir, n_classes)
    misclassified_articles = materialize(
        errors.verdicts_per_article(predictions, n_classes).filter("n_wrong > 0")
    )
    texts = repartition_if_needed(
        inputs.read_articles(spark, data_dir), "row_id"
    ).select("row_id", "description")
    documents = with_tokens(texts.join(misclassified_articles, "row_id")).drop(
        "description"
    )
    limits = {"max_tokens": max_tokens, "max_iterations": max_iterations}
    return find_themes(documents, n_themes, seed=seed, **limits).select(
        "row_id",
        "theme",
        "theme_words",
        "theme_articles",
        "n_models",
        "n_wrong",
        *evaluation.label_name_columns(default_class_names(n_classes)),
    )


def _format_errors_for_export(
    misclassified: DataFrame, test: DataFrame, n_classes: int
) -> DataFrame:
    error_details = errors.describe_errors(
        misclassified, test, names=default_class_names(n_classes)
    )
    return error_details.fillna({"description": ""}).select(
        "model", *errors.report_columns()
    )


def _find_rejected_scores(
    scores: DataFrame, test: DataFrame, n_classes: int
) -> DataFrame:
    """Return distinct scores that are invalid or match no test article, with a rejection reason.

    Only row IDs are joined to the articles, so logits are shuffled only for rejected rows.
    """
    reason = when(~is_valid_label("label", n_classes, base=0), "bad_label")
    reason = reason.when(~are_valid_logits("logits", n_classes), "bad_logits")
    scores_with_reason = scores.withColumn("reason", reason)
    unmatched_ids = materialize(
        scores.select("row_id").distinct().join(test, "row_id", "left_anti")
    )
    unmatched_scores = scores_with_reason.filter("reason IS NULL").join(
        unmatched_ids, "row_id", "left_semi"
    )
    rejected_scores = scores_with_reason.filter("reason IS NOT NULL").unionByName(
        unmatched_scores
    )
    return rejected_scores.fillna({"reason": "no_test_article"}).distinct()
