"""Preprocess a raw corpus into token ids for language model training.

Each stage takes the previous stage's output and the input table directory. Every stage except the
last preserves its input columns. Handling of null, empty and duplicate rows follows the
underlying operator, and an empty corpus produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from newsdesk.cluster import frees_scratch, new_shared_path, repartition_if_needed
from newsdesk.llm.columns import stash_columns
from newsdesk.llm.decontamination import find_contamination
from newsdesk.llm.language import MIN_SCORE, fit_language_model, identify_language
from newsdesk.llm.passages import remove_repeated_passages
from newsdesk.llm.pieces import encode_pieces
from newsdesk.llm.simhash import drop_near_duplicates
from newsdesk.sources.tables import read_table, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the corpus's labels and drop texts that match no language.

    Null texts and texts with no letters are always dropped. If the corpus has no labels, that is
    the only filter applied.
    """
    docs = repartition_if_needed(docs, "doc_id")
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    text_df, restore_columns = stash_columns(docs, "text")
    return restore_columns(
        identify_language(text_df, model).filter(col("score") >= MIN_SCORE)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest document id in each group."""
    return drop_near_duplicates(repartition_if_needed(docs, "doc_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, and drop documents left blank as a result."""
    text_df, restore_columns = stash_columns(
        repartition_if_needed(docs, "doc_id"), "doc_id", "text", "n_chars"
    )
    is_modified = col("n_removed_words") > 0
    deduped_df = remove_repeated_passages(text_df).filter(
        ~is_modified | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return restore_columns(deduped_df)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with the ``benchmark`` table."""
    text_df, restore_columns = stash_columns(
        repartition_if_needed(docs, "doc_id"), "doc_id", "text"
    )
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return restore_columns(
        find_contamination(text_df, benchmark_df).filter("n_hit = 0")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids``."""
    return encode_pieces(repartition_if_needed(docs, "doc_id")).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, writing one table per stage to a new folder."""
    folder = output_dir or new_shared_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), folder, name)
    return docs
