"""Jobs that process the loss logs and history documents of training runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsdesk import files
from newsdesk.defaults import EARLY_STOPPING_PATIENCE
from newsdesk.operators import history
from newsdesk.operators.ranking import number_rows
from newsdesk.sources import reports
from newsdesk.sources.tables import read_table
from newsdesk.sources.versions import publishing


def epoch_train_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logged batch losses into one training loss per run and epoch."""
    return history.train_losses(read_table(spark, data_dir, "loss_log"))


def early_stopping(
    spark: SparkSession, data_dir: str, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Find each logged run's early stopping epoch and best epoch for the given ``patience``."""
    val_losses = history.validation_losses(read_table(spark, data_dir, "loss_log"))
    return history.stop_decisions(val_losses, patience)


def patience_sweep(
    spark: SparkSession, data_dir: str, patiences: Sequence[int] = (1, 2, 3, 4, 5)
) -> DataFrame:
    """Compare patience values across all logged runs by epochs saved and improvements missed."""
    val_log = read_table(spark, data_dir, "loss_log").filter(col("phase") == "val")
    return history.compare_patiences(history.validation_losses(val_log), patiences)


def export_histories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    patience: int = EARLY_STOPPING_PATIENCE,
) -> DataFrame:
    """Build each run's history from the raw log and write it to ``histories`` as a JSON line."""
    documents = history.history_documents(
        read_table(spark, data_dir, "loss_log"), patience
    )
    with publishing(spark, output_dir) as folder:
        path = files.join(folder, "histories")
        reports.write_json(documents, path)
    return spark.read.schema(documents.schema).json(path, mode="FAILFAST")


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation loss per epoch for plotting, flagging the stopping epoch."""
    return history.curves(
        read_table(spark, data_dir, "run_histories"), ["history_id", "model"]
    )


def best_epoch_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's runs by best validation loss and report the gap to the final loss."""
    histories = read_table(spark, data_dir, "run_histories")
    runs = history.best_epochs(histories, ["history_id", "model"])
    ranked = number_rows(runs, ["best_val_loss", "history_id"], ["model"], "place")
    return ranked.withColumn("place", col("place") + 1)
