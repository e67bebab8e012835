"""Read and write Parquet tables in a data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from newsdesk import files

# Tables with a fixed schema. Corpus tables are excluded: their text column has two possible names.
SCHEMAS = {
    "news_lines": "file_name string, line_no bigint, line string",
    "model_scores": (
        "model string, row_id bigint, label int, logits array<double>, scored_at timestamp"
    ),
    "loss_log": (
        "entry_id bigint, run_id bigint, epoch int, phase string, batch int, n_rows int,"
        " loss double, logged_at timestamp"
    ),
    "run_histories": (
        "history_id bigint, model string, train_loss array<double>, val_loss array<double>,"
        " stopped_epoch int"
    ),
    "saved_vocab": "token string, token_id bigint",
    "token_weights": (
        "token_id bigint, cnn_vector array<float>, lstm_vector array<float>, idf double,"
        " linear_coef array<float>"
    ),
    "layer_weights": "tensor string, shape array<int>, weights array<float>",
}

FEED_SCHEMA = (
    "message_id bigint, row_id bigint, label bigint, title string, text string, outlet string,"
    " sent_at timestamp, received_at timestamp"
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table's ``<name>.parquet`` file or folder."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back, so that downstream steps don't recompute it."""
    path = table_path(folder, name)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def with_description(corpus_df: DataFrame) -> DataFrame:
    """Rename the ``text`` column to ``description`` unless ``description`` already exists."""
    if "description" in corpus_df.columns:
        return corpus_df
    if "text" not in corpus_df.columns:
        raise ValueError(
            f"No text column: expected description or text in {corpus_df.columns}."
        )
    return corpus_df.withColumnRenamed("text", "description")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "news_articles"
) -> DataFrame:
    """Read a corpus table, normalizing its text column name to ``description``."""
    return with_description(read_table(spark, data_dir, name))
