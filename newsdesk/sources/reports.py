"""Write JSON and CSV reports for use outside Spark."""

from collections.abc import Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame

from newsdesk import files
from newsdesk.operators.errors import report_columns

# Standard CSV: doubled quotes, literal backslashes and untrimmed values.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_json(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as JSON Lines, keeping null fields."""
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.json(path, ignoreNullFields=False)


def write_metrics_json(metrics_df: DataFrame, path: str) -> None:
    """Write accuracy, macro F1 and the confusion matrix as JSON, partitioned by model."""
    report_df = metrics_df.select("model", "accuracy", "macro_f1", "confusion_matrix")
    write_json(report_df, path, ["model"])


def write_history_json(histories_df: DataFrame, path: str) -> None:
    """Write the loss history and stopping epoch as JSON, partitioned by model."""
    report_df = histories_df.select("model", "train_loss", "val_loss", "stopped_epoch")
    write_json(report_df, path, ["model"])


def write_errors_csv(
    errors_df: DataFrame,
    path: str,
    models: Iterable[str],
    text: str | None = "description",
) -> None:
    """Write misclassified rows as CSV, partitioned by model.

    Reading a partition's files in name order yields rows in ascending ``pos``. Large outputs are
    range-partitioned so that no model is limited to a single task. Any of ``models`` with no
    errors gets a header-only file. ``path`` may already contain partitions for other models.
    """
    spark = errors_df.sparkSession
    columns = report_columns(text)
    (
        errors_df.select("model", *columns)
        .orderBy("model", "pos")
        .write.partitionBy("model")
        .options(**CSV_OPTIONS)
        .csv(path, mode="append")
    )
    existing_partitions = {unquote(name) for name in files.list_names(spark, path)}
    for model in models:
        if f"model={model}" not in existing_partitions:
            header_only_path = files.join(
                path, f"model={quote(model, safe='')}", "part-00000.csv"
            )
            files.write_bytes(
                spark, header_only_path, f"{','.join(columns)}\n".encode()
            )
