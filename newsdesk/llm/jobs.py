"""Jobs that run the operators on the tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    size,
)

from newsdesk.cluster import repartition_if_needed
from newsdesk.llm.chat import format_conversations
from newsdesk.llm.decontamination import find_contamination
from newsdesk.llm.language import fit_language_model, identify_language
from newsdesk.llm.passages import remove_repeated_passages
from newsdesk.llm.pieces import decode_pieces, encode_pieces
from newsdesk.llm.quality_classifier import fit_quality_model, score_quality
from newsdesk.llm.quality_rules import apply_quality_rules
from newsdesk.llm.simhash import find_near_duplicates
from newsdesk.llm.style_tree import extract_main_text
from newsdesk.llm.token_trees import count_tokens
from newsdesk.sources.tables import read_table


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its BPE token count and the trees used for incremental updates."""
    return count_tokens(_read_documents(spark, data_dir))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each conversation as token ids, with a loss mask over the assistant turns."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap: matched words, items and spans."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site template boilerplate."""
    pages = repartition_if_needed(read_table(spark, data_dir, "pages"), "page_id")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics for each document and flag outliers by language and source."""
    return apply_quality_rules(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(0, of=5))
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a third from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    weights = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(docs, weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to its text."""
    return decode_pieces(encode_pieces(_read_documents(spark, data_dir))).select(
        "doc_id",
        "ids",
        coalesce(array_size("ids"), lit(0)).alias("n_ids"),
        col("decoded").eqNullSafe(col("text")).alias("round_trip"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
