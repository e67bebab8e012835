"""Jobs that count tokens, fit vocabularies, and measure vocabulary coverage and truncation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, size

from newsdesk.cluster import materialize, repartition_if_needed
from newsdesk.defaults import EXPERIMENT_MAX_TOKENS, N_CLASSES
from newsdesk.operators import sketches, vocabulary
from newsdesk.operators.corpus import filter_by_split, get_latest_messages, with_tokens
from newsdesk.plans import inputs
from newsdesk.sources.tables import read_corpus, read_table, write_table
from newsdesk.sources.versions import publishing


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token in the training texts and record its first occurrence."""
    train = inputs.read_documents(spark, data_dir, "train")
    return vocabulary.unpack_first_seen(
        vocabulary.count_tokens(train, with_articles=True)
    )


def build_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_tokens: int = EXPERIMENT_MAX_TOKENS,
) -> DataFrame:
    """Fit the frequency-ranked vocabulary on the training texts and write it as ``vocabulary``."""
    fitted_vocab = vocabulary.fit_vocabulary(
        inputs.read_documents(spark, data_dir, "train"), max_tokens
    )
    with publishing(spark, output_dir) as folder:
        return write_table(fitted_vocab, folder, "vocabulary")


def refresh_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_tokens: int = EXPERIMENT_MAX_TOKENS,
) -> DataFrame:
    """Refit the vocabulary on the latest training texts and compare it with the saved one.

    Feed messages for test articles are excluded. Each run writes a new version of ``vocabulary``
    and leaves the saved vocabulary unchanged.
    """
    fitted_vocab, counts = refit_vocabulary(spark, data_dir, max_tokens)
    with publishing(spark, output_dir) as folder:
        new_vocab = write_table(fitted_vocab, folder, "vocabulary")
    return vocabulary.compare_vocabularies(
        read_table(spark, data_dir, "saved_vocab"), new_vocab, counts
    )


def refit_vocabulary(
    spark: SparkSession, data_dir: str, max_tokens: int
) -> tuple[DataFrame, DataFrame]:
    """Fit a vocabulary on the latest training texts and return it with the token counts."""
    articles = inputs.read_articles(spark, data_dir)
    feed = read_corpus(spark, data_dir, "news_feed")
    updates = get_latest_messages(
        feed.select("row_id", "sent_at", "message_id", "description")
    ).join(filter_by_split(articles, "test"), "row_id", "left_anti")
    unchanged = repartition_if_needed(
        filter_by_split(articles, "train"), "row_id"
    ).join(feed.select("row_id").distinct(), "row_id", "left_anti")
    texts = unchanged.select("row_id", "description").union(
        updates.select("row_id", "description")
    )
    counts = materialize(vocabulary.count_tokens(with_tokens(texts)))
    return (
        vocabulary.with_reserved_entries(vocabulary.rank_tokens(counts, max_tokens)),
        counts,
    )


def vocabulary_coverage(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (1000, 5000, 10000, 20000, 50000),
) -> DataFrame:
    """Compute the out-of-vocabulary rate per split for each candidate vocabulary size."""
    documents = inputs.read_documents(spark, data_dir)
    counts = vocabulary.count_tokens(filter_by_split(documents, "train"))
    return vocabulary.compute_coverage(documents, counts, sizes)


def sequence_length_costs(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = (32, 64, 128, 256)
) -> DataFrame:
    """Compute truncation and padding statistics per split for each candidate sequence length."""
    n_articles = col("count")
    length = col("length")
    max_length = col("max_length")
    return (
        inputs.read_documents(spark, data_dir)
        .groupBy("split", size("tokens").alias("length"))
        .count()
        .withColumn("max_length", explode(lit(list(lengths))))
        .groupBy("split", "max_length")
        .agg(
            F.sum(n_articles).alias("n_articles"),
            F.sum(n_articles * (length > max_length).cast("int")).alias("n_truncated"),
            F.sum(n_articles * least(length, max_length)).alias("tokens_kept"),
            F.sum(n_articles * greatest(length - max_length, lit(0))).alias(
                "tokens_cut"
            ),
        )
        .withColumn(
            "pad_share", 1 - col("tokens_kept") / (col("n_articles") * max_length)
        )
    )


def unknown_tokens_by_outlet(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return each outlet's ``k`` most frequent tokens that are not in the saved vocabulary."""
    saved_vocab = read_table(spark, data_dir, "saved_vocab")
    top_tokens = vocabulary.top_unknown_tokens(
        inputs.read_documents(spark, data_dir), saved_vocab, "outlet", k
    )
    unknown_share = col("unknown_share").alias("outlet_unknown_share")
    return top_tokens.select("outlet", "place", "token", "n", unknown_share)


def top_tokens_per_class(
    spark: SparkSession, data_dir: str, k: int = 50, n_classes: int = N_CLASSES
) -> DataFrame:
    """Return the most distinctive training tokens per class to sanity-check labels and features."""
    train = inputs.read_labelled_documents(spark, data_dir, "train", n_classes)
    return vocabulary.top_distinctive_tokens(train, k, n_classes)


def approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct token counts for the train split, test split and full corpus."""
    return sketches.distinct_tokens(
        inputs.read_documents(spark, data_dir), ["train", "test"]
    )


def approx_vocabulary(
    spark: SparkSession, data_dir: str, max_tokens: int = EXPERIMENT_MAX_TOKENS
) -> DataFrame:
    """Fit an approximate vocabulary without keeping a count for every rare token."""
    return sketches.find_frequent_tokens(
        inputs.read_documents(spark, data_dir, "train"), max_tokens
    )


def approx_length_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of text length in tokens to help choose a sequence length."""
    return sketches.estimate_length_quantiles(
        inputs.read_documents(spark, data_dir), percentiles
    )
