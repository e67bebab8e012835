"""Jobs that transform raw articles into model input."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    inline,
    least,
    lit,
    size,
    transform,
    when,
)

from newsdesk.cluster import run_concurrently, repartition_if_needed
from newsdesk.defaults import (
    EXPERIMENT_MAX_TOKENS,
    MAX_LENGTH,
    MAX_TOKENS,
    N_CLASSES,
    SEED,
    UNKNOWN_ID,
)
from newsdesk.functions.labels import is_valid_label
from newsdesk.operators import splitting
from newsdesk.operators.corpus import (
    filter_by_split,
    filter_labelled,
    preprocess,
    require_columns,
    filter_unlabelled,
    with_tokens,
)
from newsdesk.operators.encoding import Encoder, featurize
from newsdesk.operators.tfidf import TfIdf
from newsdesk.plans import inputs
from newsdesk.plans.vocabulary import build_vocabulary
from newsdesk.sources.model_store import read_vocabulary
from newsdesk.sources.tables import read_corpus, table_path, write_table
from newsdesk.sources.versions import resolve_output_folder, publishing

ENCODED_SCHEMA = (
    "row_id bigint, split string, label int, n_tokens int, token_ids array<int>"
)
VOCABULARY_SCHEMA = "token string, token_id int, n bigint"


@dataclass(frozen=True)
class PreparedCorpus:
    """Encoded train, dev and test rows, and the vocabulary used to encode them."""

    encoded: DataFrame
    vocabulary: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "PreparedCorpus":
        encoded = spark.read.schema(ENCODED_SCHEMA).parquet(
            table_path(folder, "encoded")
        )
        vocabulary = spark.read.schema(VOCABULARY_SCHEMA).parquet(
            table_path(folder, "vocabulary")
        )
        return cls(
            encoded.select("row_id", "split", "label", "n_tokens", "token_ids"),
            vocabulary,
        )

    def split(self, name: str) -> DataFrame:
        return filter_by_split(self.encoded, name)

    def capped(self, max_tokens: int) -> "PreparedCorpus":
        """Return a copy with the vocabulary truncated and dropped IDs mapped to ``UNKNOWN_ID``.

        Equivalent to refitting, since a smaller vocabulary is always a prefix of a larger one.
        """
        ids = transform(
            "token_ids", lambda x: when(x < max_tokens, x).otherwise(UNKNOWN_ID)
        )
        return PreparedCorpus(
            self.encoded.withColumn("token_ids", ids),
            self.vocabulary.filter(col("token_id") < max_tokens),
        )


def write_prepared_data(
    articles: DataFrame,
    folder: str,
    max_tokens: int = EXPERIMENT_MAX_TOKENS,
    max_length: int = MAX_LENGTH,
    seed: int = SEED,
    n_classes: int = N_CLASSES,
    target: Column | None = None,
) -> None:
    """Hold out a dev set, fit the vocabulary on the remaining train rows, and encode all splits.

    ``target`` optionally remaps the 0-based ``label``; dev is then stratified by the new label.
    """
    spark = articles.sparkSession
    require_columns(articles, "row_id", "split", "label", "description")
    labelled, unlabelled = filter_labelled(articles, n_classes), filter_unlabelled(
        articles, n_classes
    )
    if target is not None:
        labelled = labelled.withColumn("label", target)

    def encode_and_write() -> None:
        dev_split = splitting.fit_dev_split(
            filter_by_split(labelled, "train"), seed=seed
        )
        split = when(col("split") == "train", dev_split.side).otherwise("test")
        documents = inputs.tokenize_articles(
            labelled.filter(col("split").isin("train", "test"))
        )
        documents = documents.withColumn("split", split)
        encoder = Encoder.fit(filter_by_split(documents, "train"), max_tokens)
        encoded = encoder.transform(documents, max_length).select(
            "row_id", "split", "label", size("tokens").alias("n_tokens"), "token_ids"
        )
        run_concurrently(
            spark,
            lambda: write_table(encoded, folder, "encoded", ["split"]),
            lambda: write_table(encoder.vocabulary, folder, "vocabulary"),
        )

    run_concurrently(
        spark, encode_and_write, lambda: write_table(unlabelled, folder, "quarantine")
    )


def prepare_training_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_tokens: int = EXPERIMENT_MAX_TOKENS,
    max_length: int = MAX_LENGTH,
    seed: int = SEED,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Encode the raw corpus as token ID sequences for train, dev and test.

    Writes ``encoded`` (partitioned by split), ``vocabulary`` (fitted on train only, excluding dev
    and test) and ``quarantine`` (articles without a valid label).
    """
    articles = inputs.read_articles(spark, data_dir)
    with publishing(spark, output_dir) as folder:
        write_prepared_data(articles, folder, max_tokens, max_length, seed, n_classes)
    return PreparedCorpus.read(spark, folder).encoded


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    dev_share: float = splitting.DEV_SHARE,
    seed: int = SEED,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Split the labelled training articles into train and dev with exact class proportions."""
    labels = _read_train_labels(spark, data_dir, n_classes)
    dev_split = splitting.fit_dev_split(labels, dev_share, seed)
    return labels.select(
        "*", dev_split.quota.alias("class_dev_rows"), dev_split.side.alias("split")
    )


def epoch_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 2,
    batch_size: int = 256,
    seed: int = SEED,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Assign each labelled training article a batch and a position in it, reshuffling per epoch."""
    row_ids = _read_train_labels(spark, data_dir, n_classes).select("row_id")
    return splitting.assign_batches(row_ids, range(1, epochs + 1), batch_size, seed)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each article, keep only ASCII letters, digits and whitespace, and trim it."""
    articles = repartition_if_needed(inputs.read_articles(spark, data_dir), "row_id")
    return preprocess(articles).select("row_id", col("description").alias("cleaned"))


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered tokens and token count of each cleaned article."""
    documents = inputs.read_documents(spark, data_dir)
    return documents.select("row_id", "tokens", size("tokens").alias("n_tokens"))


def encode_with_saved_vocab(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Encode every article with a saved vocabulary, count unknown tokens and flag truncation.

    ``model_dir`` points to a saved model or the output of a job that fitted a vocabulary.
    """
    encoder = Encoder(read_vocabulary(spark, model_dir or data_dir))
    return encoder.transform(inputs.read_documents(spark, data_dir), max_length).select(
        "row_id",
        "token_ids",
        least(size("tokens"), lit(max_length)).alias("n_kept"),
        _count_unknown_tokens(encoder),
        (size("tokens") > max_length).alias("truncated"),
    )


def encode_with_fitted_vocab(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Encode each feed message with a stored vocabulary fitted on the corpus.

    Reads the vocabulary from ``vocabulary_dir`` if given; otherwise builds one in ``output_dir``.
    """
    if vocabulary_dir is None:
        vocabulary_dir = resolve_output_folder(spark, output_dir)
        build_vocabulary(spark, data_dir, vocabulary_dir)
    encoder = Encoder(read_vocabulary(spark, vocabulary_dir))
    feed = read_corpus(spark, data_dir, "news_feed")
    # Key by message_id: the encoder needs a unique row_id, and articles can have several messages.
    messages = feed.selectExpr(
        "message_id AS row_id", "row_id AS article", "description"
    )
    encoded = encoder.transform(with_tokens(messages.distinct()))
    return encoded.select(
        "row_id", "article", "token_ids", _count_unknown_tokens(encoder)
    ).toDF("message_id", "row_id", "token_ids", "n_unknown")


def featurize_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Fit a vocabulary on the train split, encode all articles, and write ``vocabulary`` for reuse."""
    documents = inputs.read_documents(spark, data_dir)
    encoded, vocabulary = featurize(
        documents, filter_by_split(documents, "train"), max_tokens=max_tokens
    )
    with publishing(spark, output_dir) as folder:
        write_table(vocabulary, folder, "vocabulary")
    return encoded.select("row_id", "split", "token_ids")


def featurize_long_documents(
    spark: SparkSession, data_dir: str, max_tokens: int = EXPERIMENT_MAX_TOKENS
) -> DataFrame:
    """Fit a vocabulary on the full texts in the ``documents`` table and encode each document."""
    corpus = read_corpus(spark, data_dir, "documents").withColumn(
        "row_id", col("doc_id")
    )
    encoded, _ = featurize(inputs.tokenize_articles(corpus), max_tokens=max_tokens)
    return encoded.select("doc_id", size("tokens").alias("n_tokens"), "token_ids")


def tfidf_vectors(
    spark: SparkSession, data_dir: str, max_tokens: int = EXPERIMENT_MAX_TOKENS
) -> DataFrame:
    """Fit TF-IDF on the train split and return L2-normalized weights per article and token."""
    documents = inputs.read_documents(spark, data_dir)
    tfidf = TfIdf.fit(filter_by_split(documents, "train"), max_tokens)
    return documents.select("row_id", inline(tfidf.terms()))


def _count_unknown_tokens(encoder: Encoder) -> Column:
    known_ids = array_remove("token_ids", lit(encoder.unknown_id).cast("long"))
    return (size("token_ids") - size(known_ids)).alias("n_unknown")


def _read_train_labels(spark: SparkSession, data_dir: str, n_classes: int) -> DataFrame:
    train = inputs.read_articles(spark, data_dir, "train").filter(
        is_valid_label("label", n_classes)
    )
    return train.select("row_id", col("label").cast("int"))
