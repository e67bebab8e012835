"""Streaming jobs that process incoming corpus lines and feed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size, try_divide, when

from newsdesk.cluster import collect_bounded, get_shuffle_partitions
from newsdesk.defaults import MAX_LENGTH, N_CLASSES
from newsdesk.functions.dates import utc_date
from newsdesk.functions.labels import class_name, label_to_class_id
from newsdesk.kernels.lookup import TokenLookup
from newsdesk.operators.classifiers import predict
from newsdesk.operators.corpus import (
    get_latest_messages,
    to_validation_results,
    with_tokens,
)
from newsdesk.operators.encoding import build_lookup, count_unknown, encode_tokens
from newsdesk.operators.vocabulary import (
    MAX_BROADCAST_TOKENS,
    count_term_and_document_frequencies,
)
from newsdesk.sources.model_store import load_model, read_vocabulary
from newsdesk.sources.versions import resolve_output_folder
from newsdesk.streaming import runner


def stream_ingest_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Append corpus lines to the validated corpus as their files arrive.

    The ``lines`` table has the partitions ``part=corpus`` and ``part=quarantine``; the latter holds
    rejected lines with their rejection reason. Both are committed atomically, so no line is lost.
    """
    partition_col = when(col("reason").isNull(), "corpus").otherwise("quarantine")
    raw_lines_df = runner.read_stream(spark, data_dir, "news_lines")
    validated_df = to_validation_results(raw_lines_df, n_classes).withColumn(
        "part", partition_col
    )
    stored_df = runner.append_to_table(
        validated_df,
        resolve_output_folder(spark, output_dir),
        "lines",
        ["part", "split"],
    )
    accepted_df = stored_df.filter(col("part") == "corpus")
    return accepted_df.select("file_name", "line_no", "split", "label", "description")


def stream_encode_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Encode deduplicated messages with the saved vocabulary and append them to ``encoded``.

    ``model_dir`` is a saved model, or the output of a job that fitted a vocabulary.
    """
    token_ids = encode_tokens(
        _load_token_lookup(spark, model_dir or data_dir), MAX_LENGTH
    )
    label = label_to_class_id("label", n_classes).alias("label")
    encoded_df = _read_messages(spark, data_dir, "row_id", "label").select(
        "message_id", "row_id", label, token_ids.alias("token_ids")
    )
    return runner.append_to_table(
        encoded_df, resolve_output_folder(spark, output_dir), "encoded"
    )


def stream_classify_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Upsert the saved CNN's prediction for each article's latest message into ``topics``."""
    model = load_model(spark, model_dir or data_dir, "cnn")
    feed_df = runner.deduplicate_within_batches(
        runner.read_stream(spark, data_dir, "news_feed"), ["message_id"]
    )
    messages_df = with_tokens(
        feed_df.repartition(get_shuffle_partitions(spark), "message_id"), "text"
    )
    # Score before aggregating so the state store holds a class per article instead of its text.
    scored_df = predict(messages_df, model).select(
        "row_id", "message_id", "sent_at", "prediction"
    )
    topic = class_name("prediction", model.class_names)
    topics_df = get_latest_messages(scored_df).withColumn("class_name", topic)
    return runner.upsert_into_table(
        topics_df, resolve_output_folder(spark, output_dir), "topics", ["row_id"]
    )


def stream_token_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``token_counts`` so a vocabulary can be refitted without rereading the feed."""
    messages_df = _read_messages(spark, data_dir, "sent_at").select("sent_at", "tokens")
    counts_df = count_term_and_document_frequencies(
        messages_df, "n_messages", F.min("sent_at").alias("first_sent_at")
    )
    root = resolve_output_folder(spark, output_dir)
    return runner.upsert_into_table(counts_df, root, "token_counts", ["token"])


def stream_unknown_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Track the feed's out-of-vocabulary token rate per UTC day in ``unknown_rate``."""
    lookup = _load_token_lookup(spark, model_dir or data_dir)
    daily_stats_df = (
        _read_messages(spark, data_dir, "sent_at")
        .select(
            utc_date("sent_at").alias("sent_day"),
            size("tokens").alias("length"),
            count_unknown(lookup).alias("unknown"),
        )
        .groupBy("sent_day")
        .agg(
            count("*").alias("n_messages"),
            F.sum("length").alias("n_tokens"),
            F.sum("unknown").alias("n_unknown"),
            try_divide(F.sum("unknown"), F.sum("length")).alias("unknown_share"),
            count_if(col("length") > MAX_LENGTH).alias("n_truncated"),
        )
    )
    root = resolve_output_folder(spark, output_dir)
    return runner.upsert_into_table(daily_stats_df, root, "unknown_rate", ["sent_day"])


def _read_messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    feed_df = runner.read_stream(spark, data_dir, "news_feed").select(
        "message_id", "text", *columns
    )
    return with_tokens(runner.deduplicate_stream(feed_df, ["message_id"]), "text")


def _load_token_lookup(spark: SparkSession, model_dir: str) -> TokenLookup:
    vocabulary_df = read_vocabulary(spark, model_dir)
    return build_lookup(
        collect_bounded(vocabulary_df, MAX_BROADCAST_TOKENS, "the vocabulary")
    )
