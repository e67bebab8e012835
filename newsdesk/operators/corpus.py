"""Validating, normalizing and updating a labelled corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    size,
    struct,
    substring_index,
    when,
)

from newsdesk.cluster import get_shuffle_partitions
from newsdesk.defaults import MAX_LENGTH, N_CLASSES
from newsdesk.functions.labels import label_to_class_id, is_valid_label
from newsdesk.functions.text import clean_text, tokenize
from newsdesk.operators.ranking import get_latest_per_key, number_range_partitioned_rows
from newsdesk.operators.records import parse_records

ACCEPTED, BLANK = "accepted", "blank"
REJECTION_REASONS = MALFORMED, BAD_LABEL, NO_TEXT = "malformed", "bad_label", "no_text"

LINE_ORDER = ("file_name", "line_no")
MESSAGE_ORDER = ("sent_at", "message_id")


def require_columns(df: DataFrame, *names: str) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"Missing columns {missing}; found {df.columns}.")


def with_tokens(corpus: DataFrame, text_col: str = "description") -> DataFrame:
    return corpus.withColumn("tokens", tokenize(text_col))


def preprocess(corpus: DataFrame, text_col: str = "description") -> DataFrame:
    """Clean the text column and add a ``tokens`` column."""
    return corpus.withColumns(
        {text_col: clean_text(text_col), "tokens": tokenize(text_col)}
    )


def filter_by_split(corpus: DataFrame, split: str) -> DataFrame:
    return corpus.filter(col("split") == split)


def filter_labelled(corpus: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Keep rows with a label from 1 to ``n_classes`` and convert it to a 0-based class id."""
    require_columns(corpus, "label")
    valid_df = corpus.filter(is_valid_label(n_classes=n_classes))
    return valid_df.withColumn("label", label_to_class_id(n_classes=n_classes))


def filter_unlabelled(corpus: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Return the rows that :func:`filter_labelled` drops, with a ``reason`` column."""
    require_columns(corpus, "label")
    reason = when(col("label").isNull(), "missing_label").otherwise("unknown_label")
    return corpus.filter(~is_valid_label(n_classes=n_classes)).withColumn(
        "reason", reason
    )


def validate_lines(lines: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Parse raw lines and add their ``split`` and the ``verdict`` of the first matching rule."""
    verdict = (
        when(col("is_blank"), BLANK)
        .when(~col("is_object"), MALFORMED)
        .when(~is_valid_label(n_classes=n_classes), BAD_LABEL)
        .when(col("description").isNull(), NO_TEXT)
        .otherwise(ACCEPTED)
    )
    return parse_records(lines).withColumns(
        {"split": substring_index("file_name", "/", 1), "verdict": verdict}
    )


def to_validation_results(lines: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Return each non-blank line's parsed record if accepted, or its raw text and reason if not."""
    is_accepted = col("verdict") == ACCEPTED
    return (
        validate_lines(lines, n_classes)
        .filter(~col("is_blank"))
        .select(
            "file_name",
            "line_no",
            "split",
            when(is_accepted, col("label")).cast("int").alias("label"),
            when(is_accepted, col("title")).alias("title"),
            when(is_accepted, col("description")).alias("description"),
            when(~is_accepted, col("verdict")).alias("reason"),
            when(~is_accepted, col("line")).alias("line"),
        )
    )


def number_records(
    lines: DataFrame, group_cols: Sequence[str], n_classes: int
) -> DataFrame:
    """Validate lines and add ``pos``, which numbers each group's accepted records in line order.

    Lines are range-partitioned before parsing, so sampling the range bounds doesn't parse them too.
    """
    partitioned_df = lines.repartitionByRange(
        get_shuffle_partitions(lines.sparkSession), *LINE_ORDER
    )
    return number_range_partitioned_rows(
        to_validation_results(partitioned_df, n_classes),
        LINE_ORDER,
        ["reason", *group_cols],
    )


def profile_corpus(corpus: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Compute row counts, label distribution and text length statistics per split and raw label."""
    length = col("length")
    return (
        corpus.withColumn("length", size(tokenize("description")))
        .groupBy("split", "label")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("description").isNull()).alias("n_null_text"),
            count_if(length == 0).alias("n_no_tokens"),
            count_if(length > MAX_LENGTH).alias(f"n_over_{MAX_LENGTH}"),
            F.sum(length).alias("n_tokens"),
            F.max(length).alias("max_tokens"),
        )
        .select(
            "split",
            "label",
            is_valid_label(n_classes=n_classes).alias("label_valid"),
            "n_rows",
            (col("n_rows") / F.sum("n_rows").over(Window.partitionBy("split"))).alias(
                "share"
            ),
            "n_null_text",
            "n_no_tokens",
            f"n_over_{MAX_LENGTH}",
            "n_tokens",
            "max_tokens",
        )
    )


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return each article's latest message by event time, despite duplicates or late arrivals."""
    return get_latest_per_key(feed, ["row_id"], MESSAGE_ORDER)


def validate_updates(feed: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Add a rejection ``reason`` to each update message; null if the message is valid."""
    has_valid_label = is_valid_label(n_classes=n_classes)
    reason = when(~has_valid_label, BAD_LABEL).when(
        col("description").isNull(), NO_TEXT
    )
    return feed.withColumn("reason", reason)


def compute_corpus_upserts(corpus: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert so that ``corpus`` reflects the latest ``updates``.

    Each corpus row records the message that wrote it and is only replaced by a newer one, so
    duplicate and out-of-order updates are safe. Existing articles keep their split; new ones
    default to ``train``.
    """
    existing_df = corpus.select(
        "row_id", "split", struct(*MESSAGE_ORDER).alias("_stored")
    )
    return (
        get_latest_messages(
            updates.select(*(name for name in corpus.columns if name != "split"))
        )
        .join(existing_df, "row_id", "left")
        .filter(
            col("_stored.message_id").isNull()
            | (struct(*MESSAGE_ORDER) > col("_stored"))
        )
        .fillna({"split": "train"})
        .select(*corpus.columns)
    )
