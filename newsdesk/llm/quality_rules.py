"""Flag documents whose text statistics are outliers for their language and source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from newsdesk.cluster import materialize
from newsdesk.llm.robust_covariance import (
    SUPPORT_FRACTION,
    chi_square_quantile,
    fit_groups,
    squared_distance,
)
from newsdesk.llm.shuffles import intermediate_tables
from newsdesk.llm.text_statistics import with_text_statistics
from newsdesk.operators.joins import join_skewed_lookup

# Maps each feature expression to a standard deviation floor, which allows for normal variation in
# prose even in a very uniform group. The log and arcsine square root transforms stabilize variance.
# Length is deliberately excluded because it does not make a document lower quality.
STATISTIC_FLOORS = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_digits / word_chars))": 0.1,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}
TAIL_PROBABILITY = 1e-5


def apply_quality_rules(
    docs: DataFrame,
    support: float = SUPPORT_FRACTION,
    tail_probability: float = TAIL_PROBABILITY,
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``distance`` and ``kept`` for each row.

    Fits a robust mean and covariance per ``lang`` and ``source`` over all documents that pass the
    base rules, using the most concentrated ``support`` fraction. A document is kept unless its
    Mahalanobis ``distance`` exceeds the ``tail_probability`` cutoff for normally distributed data.

    Documents that fail the base rules, including null and empty texts, have a null distance and
    are not kept. A null language or source is a regular grouping value. A document alone in its
    group is the group's center and is kept. Duplicate rows each count toward the fit and get the
    same result. Other columns are ignored.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1.")
    n_features = len(STATISTIC_FLOORS)
    group_key = xxhash64(to_json(struct("lang", "source")))
    docs_with_stats = with_text_statistics(
        docs.select("doc_id", "text", group_key.alias("group"))
    )
    feature_vector = when(~col("base_failed"), array(*map(expr, STATISTIC_FLOORS)))
    statistics = materialize(
        docs_with_stats.drop("text").withColumn("vector", feature_vector)
    )
    with intermediate_tables(docs) as store:
        vectors = statistics.filter("NOT base_failed").select(
            "group", "vector", "doc_id"
        )
        estimates = materialize(
            fit_groups(vectors, [*STATISTIC_FLOORS.values()], store, support)
        )
    is_inlier = (
        col("distance") <= chi_square_quantile(1 - tail_probability, n_features) ** 0.5
    )
    return (
        join_skewed_lookup(statistics, estimates, "group")
        .withColumn("distance", F.round(sqrt(squared_distance(n_features)), 6))
        .withColumn("kept", ~col("base_failed") & is_inlier)
        .drop("group", "vector", "center", "whitening")
    )
