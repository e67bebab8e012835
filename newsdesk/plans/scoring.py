"""Batch inference jobs. Models are loaded from ``model_dir``, which defaults to ``data_dir``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode_outer,
    get,
    lit,
    rank,
    size,
)

from newsdesk import files
from newsdesk.cluster import (
    run_concurrently,
    frees_scratch,
    materialize,
    get_shuffle_partitions,
)
from newsdesk.defaults import SEED
from newsdesk.functions.labels import class_name
from newsdesk.functions.scores import argmax
from newsdesk.functions.text import length_band
from newsdesk.operators import errors
from newsdesk.operators.classifiers import explain_errors, predict, predict_with_each
from newsdesk.operators.corpus import (
    filter_labelled,
    get_latest_messages,
    require_columns,
    with_tokens,
)
from newsdesk.operators.evaluation import evaluate, with_places
from newsdesk.operators.ranking import number_rows
from newsdesk.plans import inputs
from newsdesk.sources import reports
from newsdesk.sources.model_store import load_model, load_models
from newsdesk.sources.tables import read_corpus, write_table
from newsdesk.sources.versions import publishing


def score_cnn(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every article with the saved CNN."""
    return _score_articles(spark, data_dir, model_dir, "cnn")


def score_lstm(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every article with the saved LSTM."""
    return _score_articles(spark, data_dir, model_dir, "lstm")


def score_linear(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every article with the saved linear model over TF-IDF features."""
    return _score_articles(spark, data_dir, model_dir, "linear")


def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    kinds: Sequence[str] = ("cnn", "lstm", "linear"),
) -> DataFrame:
    """Evaluate the saved CNN, LSTM and linear model on the labelled test articles.

    Writes the ``predictions`` table and one JSON document per model under ``metrics``.
    """
    models = load_models(spark, model_dir or data_dir, kinds)
    n_classes = len(models[kinds[0]].class_names)
    test = inputs.read_labelled_documents(spark, data_dir, "test", n_classes)
    with publishing(spark, output_dir) as folder:
        predictions = write_table(
            predict_with_each(test, models), folder, "predictions"
        )
        metrics = evaluate(predictions, n_classes=n_classes)
        reports.write_metrics_json(metrics, files.join(folder, "metrics"))
    return metrics.drop("classes")


@frees_scratch
def misclassified_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    kind: str = "cnn",
    n_samples: int | None = 20,
    seed: int = SEED,
    text_column: str = "description",
    include_text: bool = True,
) -> DataFrame:
    """Sample the test articles a saved model misclassifies, with class names and raw text.

    Returns all errors if ``n_samples`` is None, zero or negative. Including text requires the
    predictions to align with the labelled test articles. Writes ``errors`` as CSV and the
    ``sample`` table.
    """
    test = inputs.read_articles(spark, data_dir, "test")
    report_text_column = text_column if include_text else None
    require_columns(test, *filter(None, [report_text_column]))
    model = load_model(spark, model_dir or data_dir, kind)
    labelled = filter_labelled(test, len(model.class_names))
    scored = predict(inputs.tokenize_articles(labelled), model)
    predictions = materialize(scored.select("row_id", "label", "prediction"))

    def sample_errors() -> DataFrame:
        class_names = model.class_names
        window = Window.orderBy("pos")
        sampled = errors.sample_misclassified(
            predictions, test, n_samples, seed, report_text_column, class_names
        )
        if n_samples is None or n_samples <= 0:
            return number_rows(sampled, ["pos"], name="sample_no")
        return sampled.limit(n_samples).withColumn("sample_no", rank().over(window) - 1)

    checks = (
        [lambda: errors.require_aligned(predictions, labelled)]
        if report_text_column
        else []
    )
    count_errors = errors.misclassified(predictions).count
    sample, n_errors, *_ = run_concurrently(spark, sample_errors, count_errors, *checks)
    sample = sample.select(
        (col("sample_no") + 1).cast("int").alias("sample_no"),
        lit(n_errors).cast("long").alias("n_errors"),
        *errors.report_columns(report_text_column),
    )
    with publishing(spark, output_dir) as folder:
        sample, path = write_table(sample, folder, "sample"), files.join(
            folder, "errors"
        )
        reports.write_errors_csv(
            sample.withColumn("model", lit(kind)), path, [kind], report_text_column
        )
    return sample


def explain_cnn_errors(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Find the phrase that contributed most to each of the saved CNN's test misclassifications."""
    model = load_model(spark, model_dir or data_dir, "cnn")
    test = inputs.read_labelled_documents(
        spark, data_dir, "test", len(model.class_names)
    )
    truncated_tokens = F.slice("tokens", 1, model.network.max_length).alias("tokens")
    # The generator blocks predicate pushdown, so each article is scored only once.
    prediction = explode_outer(array("prediction")).alias("prediction")
    scored = predict(test, model).select(
        "row_id", "label", prediction, truncated_tokens
    )
    return explain_errors(errors.misclassified(scored), model).drop("tokens")


def classify_new_articles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify feed articles missing from the corpus, using the better of the saved CNN and LSTM.

    The model is selected by macro F1 on the test split, defaulting to the LSTM on a tie or when
    there is no labelled test data. Writes the ``predictions`` table.
    """
    models = load_models(spark, model_dir or data_dir, ["cnn", "lstm"])
    class_names = models["cnn"].class_names
    test = inputs.read_labelled_documents(spark, data_dir, "test", len(class_names))
    metrics = evaluate(predict_with_each(test, models), n_classes=len(class_names))
    best_row = with_places(metrics).filter("is_best").first()
    best_kind = best_row["model"] if best_row else "lstm"

    feed = read_corpus(spark, data_dir, "news_feed")
    new_articles = get_latest_messages(
        feed.select("row_id", "sent_at", "message_id", "description")
    ).join(inputs.read_articles(spark, data_dir), "row_id", "left_anti")
    documents = with_tokens(
        new_articles.repartition(get_shuffle_partitions(spark), "row_id")
    )
    predictions = predict(documents, models[best_kind]).select(
        "row_id",
        "message_id",
        lit(best_kind).alias("model"),
        "prediction",
        class_name("prediction", class_names).alias("class_name"),
    )
    with publishing(spark, output_dir) as folder:
        return write_table(predictions, folder, "predictions")


def lstm_padding_effect(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare the saved LSTM's predictions with and without a padding mask, by length bucket."""
    model = load_model(spark, model_dir or data_dir, "lstm")
    padded_prediction = argmax("padded")
    masked_prediction = argmax("masked")
    return (
        inputs.read_labelled_documents(spark, data_dir, "test", len(model.class_names))
        .select(
            "label",
            length_band(size("tokens")).alias("min_tokens"),
            model.with_masking(False).logits(spark).alias("padded"),
            model.with_masking(True).logits(spark).alias("masked"),
        )
        .groupBy("min_tokens")
        .agg(
            count("*").alias("n_rows"),
            count_if(padded_prediction == col("label")).alias("n_correct_padded"),
            count_if(masked_prediction == col("label")).alias("n_correct_masked"),
            count_if(padded_prediction != masked_prediction).alias("n_changed"),
        )
    )


def _score_articles(
    spark: SparkSession, data_dir: str, model_dir: str | None, kind: str
) -> DataFrame:
    model = load_model(spark, model_dir or data_dir, kind)
    logits = (
        get("logits", i).alias(f"logit_{i}") for i in range(len(model.class_names))
    )
    return predict(inputs.read_documents(spark, data_dir), model).select(
        "row_id", *logits, "prediction"
    )
