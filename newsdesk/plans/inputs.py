"""Input table readers shared by the batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from newsdesk.cluster import repartition_if_needed
from newsdesk.defaults import N_CLASSES
from newsdesk.operators.corpus import filter_by_split, filter_labelled, with_tokens
from newsdesk.operators.evaluation import get_deduplicated_predictions
from newsdesk.sources.tables import read_corpus, read_table


def read_articles(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    corpus = read_corpus(spark, data_dir)
    return corpus if split is None else filter_by_split(corpus, split)


def read_documents(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Read articles and tokenize their full text into a ``tokens`` column."""
    return tokenize_articles(read_articles(spark, data_dir, split))


def read_labelled_documents(
    spark: SparkSession, data_dir: str, split: str, n_classes: int = N_CLASSES
) -> DataFrame:
    """Read documents with a valid label and convert it to a 0-based class index."""
    return filter_labelled(read_documents(spark, data_dir, split), n_classes)


def tokenize_articles(corpus: DataFrame) -> DataFrame:
    return with_tokens(repartition_if_needed(corpus, "row_id"))


def read_predictions(
    spark: SparkSession, data_dir: str, n_classes: int = N_CLASSES
) -> DataFrame:
    """Read predictions from stored model scores, deduplicated by model and article."""
    return get_deduplicated_predictions(
        read_table(spark, data_dir, "model_scores"), n_classes=n_classes
    )
