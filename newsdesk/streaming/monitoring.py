"""Streaming jobs that monitor model scores and training logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newsdesk import files
from newsdesk.cluster import estimate_size_bytes, staged
from newsdesk.defaults import N_CLASSES, EARLY_STOPPING_PATIENCE
from newsdesk.functions.dates import utc_date
from newsdesk.functions.labels import default_class_names
from newsdesk.operators import history
from newsdesk.operators.errors import misclassified
from newsdesk.operators.evaluation import (
    evaluate,
    label_name_columns,
    get_valid_predictions,
)
from newsdesk.sources.keyed_table import KeyedTable
from newsdesk.sources.tables import read_corpus, table_path, write_table
from newsdesk.sources.versions import VersionStore, resolve_output_folder
from newsdesk.streaming import runner

SCORE_KEY = ("model", "row_id")
ERROR_SCHEMA = (
    "model string, row_id bigint, scored_at timestamp, true_label string, predicted_label string,"
    " article_found boolean, description string"
)


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Upsert each model's accuracy and macro F1 per UTC day into ``daily_metrics``."""
    key = ["model", "scored_day"]
    scores_df = runner.read_stream(spark, data_dir, "model_scores")
    scored_day = utc_date("scored_at").alias("scored_day")
    predictions_df = get_valid_predictions(scores_df, scored_day, n_classes=n_classes)
    metrics_df = evaluate(
        runner.deduplicate_stream(predictions_df, SCORE_KEY), key, n_classes
    )
    daily_metrics_df = metrics_df.select(*key, "n_rows", "accuracy", "macro_f1")
    return runner.upsert_into_table(
        daily_metrics_df, resolve_output_folder(spark, output_dir), "daily_metrics", key
    )


def stream_misclassified(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Append deduplicated misclassifications, with the raw article text, to the ``errors`` table.

    Article text is copied into a table bucketed by id, once per corpus version, so a micro-batch
    reads only the buckets containing its articles. Each batch is written to a separate folder and
    committed with its batch id, so a batch replayed after a restart is not appended twice.
    """
    root = resolve_output_folder(spark, output_dir)
    scores_df = runner.read_stream(spark, data_dir, "model_scores")
    predictions_df = get_valid_predictions(scores_df, "scored_at", n_classes=n_classes)
    misclassified_df = runner.deduplicate_stream(
        misclassified(predictions_df), SCORE_KEY
    )
    label_columns = label_name_columns(default_class_names(n_classes))
    batch_store = VersionStore(spark, files.join(root, "errors"))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Fully consume every batch, even a replayed one, so the query can commit its state.
        with staged(batch_df) as errors_df:
            latest = batch_store.latest()
            if (latest and batch_id <= latest.notes["batch_id"]) or errors_df.isEmpty():
                return
            candidate_texts_df = _get_article_text_table(spark, data_dir, root).read(
                near=errors_df
            )
            texts_df = candidate_texts_df.join(errors_df, "row_id", "left_semi")
            texts_df = texts_df.withColumn("article_found", lit(True))
            enriched_df = errors_df.join(texts_df, "row_id", "left").select(
                *SCORE_KEY, "scored_at", *label_columns, "article_found", "description"
            )
            with batch_store.publish({"batch_id": batch_id}) as folder:
                write_table(
                    enriched_df.fillna({"article_found": False}), folder, "rows"
                )

    runner.for_each_batch(misclassified_df, root, append_batch)
    paths = (table_path(version.path, "rows") for version in batch_store.committed())
    return spark.read.schema(ERROR_SCHEMA).parquet(*paths)


def stream_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    patience: int = EARLY_STOPPING_PATIENCE,
) -> DataFrame:
    """Stream training logs and upsert each run's early stopping decision into ``decisions``.

    The ``epochs`` table holds the latest validation loss per epoch. A late or re-logged epoch can
    reverse a decision, so every run in a micro-batch is re-evaluated over all its epochs. Both
    tables are bucketed by run, and a batch reads only the buckets containing its runs.
    """
    root = resolve_output_folder(spark, output_dir)
    losses_df = history.validation_losses(
        runner.read_stream(spark, data_dir, "loss_log")
    )
    epochs_table = KeyedTable(
        spark, files.join(root, "epochs"), ["run_id", "epoch"], losses_df.schema
    )
    decisions_table = KeyedTable(
        spark, files.join(root, "decisions"), ["run_id"], history.STOP_SCHEMA
    )

    def update_decisions(batch_df: DataFrame, _: int) -> None:
        with staged(batch_df) as updates_df:
            epochs_table.upsert(updates_df)
            run_epochs_df = epochs_table.read(near=updates_df).join(
                updates_df, "run_id", "left_semi"
            )
            decisions_table.upsert(history.stop_decisions(run_epochs_df, patience))

    runner.for_each_batch(losses_df, root, update_decisions)
    return decisions_table.read()


def _get_article_text_table(
    spark: SparkSession, data_dir: str, root: str
) -> KeyedTable:
    corpus_df = read_corpus(spark, data_dir)
    texts_df = corpus_df.select("row_id", "description")

    def open_table(folder: str) -> KeyedTable:
        n_bytes = estimate_size_bytes(corpus_df)
        return KeyedTable(
            spark, folder, ["row_id"], texts_df.schema, expected_bytes=n_bytes
        )

    corpus_fingerprint = files.fingerprint(spark, table_path(data_dir, "news_articles"))
    text_store = VersionStore(spark, files.join(root, "texts"))
    return open_table(
        text_store.reuse_or_build(
            corpus_fingerprint, lambda folder: open_table(folder).upsert(texts_df)
        )
    )
