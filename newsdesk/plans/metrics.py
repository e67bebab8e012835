"""Jobs that evaluate models from their stored scores.

Metrics include only scores with a valid label and one finite logit per class. Duplicate scores
are counted once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, size, when

from newsdesk.defaults import N_CLASSES, SEED
from newsdesk.functions import scores
from newsdesk.functions.labels import class_name, is_valid_label, default_class_names
from newsdesk.functions.text import length_band
from newsdesk.operators import comparison, evaluation
from newsdesk.operators.joins import prefilter_by_keys
from newsdesk.plans import inputs
from newsdesk.sources.tables import read_table


def predict_classes(
    spark: SparkSession, data_dir: str, n_classes: int = N_CLASSES
) -> DataFrame:
    """Convert stored logits to class IDs and names. Invalid logits yield a null prediction."""
    prediction = when(
        scores.are_valid_logits("logits", n_classes), scores.argmax("logits")
    )
    predicted_name = class_name("prediction", default_class_names(n_classes))
    has_valid_label = is_valid_label("label", n_classes, base=0)
    is_correct = when(has_valid_label, col("prediction") == col("label"))
    return (
        read_table(spark, data_dir, "model_scores")
        .select("model", "row_id", "label", prediction.alias("prediction"))
        .distinct()
        .withColumns({"class_name": predicted_name, "is_correct": is_correct})
        .drop("label")
    )


def rank_models(
    spark: SparkSession, data_dir: str, n_classes: int = N_CLASSES
) -> DataFrame:
    """Compute accuracy and macro F1 per model, rank the models and flag the best one."""
    ranked = evaluation.with_places(_compute_metrics(spark, data_dir, n_classes))
    return ranked.select("model", "n_rows", "accuracy", "macro_f1", "place", "is_best")


def per_class_metrics(
    spark: SparkSession, data_dir: str, n_classes: int = N_CLASSES
) -> DataFrame:
    """Compute precision, recall and F1 per model and class, as a breakdown of macro F1."""
    return evaluation.compute_class_metrics(
        _compute_metrics(spark, data_dir, n_classes), default_class_names(n_classes)
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, n_classes: int = N_CLASSES
) -> DataFrame:
    """Compute each model's confusion matrix, including cells with a zero count."""
    return evaluation.explode_confusion_matrix(
        _compute_metrics(spark, data_dir, n_classes)
    ).drop("share")


def confusion_normalized(
    spark: SparkSession, data_dir: str, n_classes: int = N_CLASSES
) -> DataFrame:
    """Compute each model's confusion matrix, normalized by true class and with class names."""
    metrics = _compute_metrics(spark, data_dir, n_classes)
    return evaluation.normalize_confusion_matrix(
        metrics, default_class_names(n_classes)
    )


def cross_entropy(
    spark: SparkSession, data_dir: str, n_classes: int = N_CLASSES
) -> DataFrame:
    """Compute each model's mean and maximum softmax cross-entropy."""
    model_scores = read_table(spark, data_dir, "model_scores")
    loss = scores.cross_entropy(n_classes=n_classes).alias("loss")
    return (
        evaluation.get_deduplicated_predictions(model_scores, loss, n_classes=n_classes)
        .groupBy("model")
        .agg(
            count("*").alias("n_rows"),
            avg("loss").alias("mean_loss"),
            F.max("loss").alias("max_loss"),
        )
    )


def metric_intervals(
    spark: SparkSession,
    data_dir: str,
    level: float = 0.95,
    seed: int = SEED,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Compute bootstrap confidence intervals for accuracy and macro F1, for comparing models."""
    metric_columns = (
        metric + suffix
        for metric in ("accuracy", "macro_f1")
        for suffix in ("", "_low", "_high")
    )
    intervals = comparison.with_confidence_intervals(
        _compute_metrics(spark, data_dir, n_classes), level, seed
    )
    return intervals.select("model", "n_rows", *metric_columns)


def compare_model_pairs(
    spark: SparkSession, data_dir: str, n_classes: int = N_CLASSES
) -> DataFrame:
    """Compare each pair of models on the articles that both scored."""
    return comparison.compare_models(
        inputs.read_predictions(spark, data_dir, n_classes)
    )


def metrics_by_outlet(
    spark: SparkSession, data_dir: str, n_classes: int = N_CLASSES
) -> DataFrame:
    """Compute accuracy and macro F1 per model and outlet."""
    outlets = inputs.read_articles(spark, data_dir).select("row_id", "outlet")
    predictions = inputs.read_predictions(spark, data_dir, n_classes).join(
        outlets, "row_id"
    )
    metrics = evaluation.evaluate(predictions, ["model", "outlet"], n_classes)
    return metrics.select("model", "outlet", "n_rows", "accuracy", "macro_f1")


def accuracy_by_length(
    spark: SparkSession, data_dir: str, n_classes: int = N_CLASSES
) -> DataFrame:
    """Compute accuracy per model and length bucket, including empty and truncated texts."""
    model_scores = read_table(spark, data_dir, "model_scores")
    documents = prefilter_by_keys(
        inputs.read_documents(spark, data_dir), model_scores, "row_id"
    )
    lengths = documents.select("row_id", size("tokens").alias("length"))
    is_misclassified = col("prediction") != col("label")
    return (
        evaluation.get_deduplicated_predictions(model_scores, n_classes=n_classes)
        .join(lengths, "row_id")
        .groupBy("model", length_band(col("length")).alias("min_tokens"))
        .agg(
            count("*").alias("n_rows"),
            count_if(is_misclassified).alias("n_errors"),
            (count_if(~is_misclassified) / count("*")).alias("accuracy"),
        )
    )


def _compute_metrics(spark: SparkSession, data_dir: str, n_classes: int) -> DataFrame:
    return evaluation.evaluate(
        inputs.read_predictions(spark, data_dir, n_classes), n_classes=n_classes
    )
