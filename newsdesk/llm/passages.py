"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. For each hash function, Cartesian trees group a document's passages into compact windows.
2. An interval join intersects the windows of a band's hash functions and combines their
   signatures. Passages with the same signature share all MinHash values in that band.
3. Each candidate is verified against the first window with its signature. A passage shared by a
   million documents therefore needs a million comparisons rather than an all-pairs comparison.
4. Candidates with no exact match in that first window are then compared with each other by exact
   hash, so exact duplicates are still found when the first window is only similar.
5. Windows with words not yet marked for removal are verified against all distinct earlier windows
   with the same signature, to find near duplicates that the first window did not match.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from newsdesk.cluster import materialize, get_shuffle_partitions
from newsdesk.llm.columns import (
    add_columns,
    arrow_schema,
    set_default_arrow_batch_size,
    vectorize_row_function,
    slices,
    temp_column_name,
    utf8,
)
from newsdesk.llm.compact_windows import (
    NORMALIZATION_TABLE,
    compact_windows,
    intersect,
    passage_hashes,
    permute,
    find_first_positions,
    shingle_hashes,
    find_similar_passages,
)
from newsdesk.llm.shuffles import (
    Store,
    broadcast_if_small,
    intermediate_tables,
    join_salted,
    join_skewed,
)
from newsdesk.llm.spans import character_spans, merge_spans, find_true_runs
from newsdesk.llm.window_index import UnresolvedWindow, WindowIndex

# 32 bits of each 64-bit shingle hash are enough to compare two passages.
TOKEN_DTYPE = np.dtype("<u4")

# Approximate limit on how many tokens longer a source range can be than the region it is compared to.
MAX_DRIFT = 512

# Signatures with more windows are split into blocks of about this size, which are compared pairwise.
BLOCK_WINDOWS = 1_000

SPANS_TYPE = "array<struct<start: long, end: long>>"
# `origin` is the document's first window with the same signature, packed as first * 2**32 + last.
# It is null for that window itself.
WINDOWS_SCHEMA = (
    "doc_id long, signature long, first int, last int, origin long, band int"
)
MATCH_RESULTS_SCHEMA = (
    f"repeats {SPANS_TYPE}, open_starts array<int>, open_hashes array<long>"
)
REPEATS_SCHEMA = "doc_id long, span struct<start: long, end: long>"


@dataclass(frozen=True)
class PassageSearch:
    """Match thresholds and MinHash LSH parameters for passage deduplication.

    A passage has at least ``min_words`` words, split on ASCII whitespace with A-Z lowercased. Two
    passages are duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``similarity``. A pair is verified if all ``band_hashes`` MinHash values
    match in any of the ``n_bands`` bands. Exact duplicates always qualify; with the defaults,
    recall is 95% at the minimum length and similarity.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    n_bands: int = 3
    band_hashes: int = 2

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("shingle_words must be from 1 to min_words.")
        if min(self.n_bands, self.band_hashes) < 1:
            raise ValueError("n_bands and band_hashes must be at least 1.")

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ``doc_id``.

    Adds ``n_removed_words`` and ``removed_spans``, the character ranges removed from the original
    text. Surrounding whitespace and the first occurrence of each passage are preserved.

    Null, empty and short texts, rows with a null id and duplicates within a single document are
    left unchanged. Rows with the same id are treated as copies and all get the same result.
    """
    spans_col = temp_column_name()
    cleaned_text_col = temp_column_name()
    duplicates = find_repeated_passages(docs, search).withColumnRenamed(
        "word_spans", spans_col
    )
    has_duplicates = col(spans_col).isNotNull()
    deduplicated = add_columns(
        docs.join(duplicates, "doc_id", "left"),
        [when(has_duplicates, utf8("text")), col(spans_col)],
        f"{cleaned_text_col} string, n_removed_words long, removed_spans {SPANS_TYPE}",
        lambda: vectorize_row_function(_remove_spans),
    )
    return deduplicated.withColumn("text", coalesce(cleaned_text_col, "text")).drop(
        spans_col, cleaned_text_col
    )


def find_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return ``doc_id`` and possibly overlapping ``word_spans`` for documents with duplicates."""
    set_default_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), utf8("text").alias("text")).dropna()
    with intermediate_tables(docs) as store:
        duplicates, excerpts = _match_first_occurrences(texts, search, store)
        additional_spans = _match_other_occurrences(excerpts, search, store)
        spans = duplicates.select("doc_id", explode("word_spans").alias("span")).union(
            additional_spans
        )
        return materialize(_collect_spans_by_document(spans))


def _match_first_occurrences(
    texts: DataFrame, search: PassageSearch, store_result: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate spans from steps 1 to 4 and the excerpts to compare in step 5."""
    with intermediate_tables(texts) as store:
        windows = _find_shared_windows(texts, search, store)
        with intermediate_tables(texts) as store_temp:
            candidates = windows.filter("source_id < doc_id OR source_first < first")
            regions = store_temp(_merge_candidate_regions(candidates, search))
            tokens = store(_extract_region_tokens(regions, texts, search, store_temp))
            match_results = store_temp(_verify(regions, tokens, search, store_temp))
            verified_spans = match_results.select(
                "doc_id", explode("repeats").alias("span")
            )
            exact_spans = _match_unresolved_passages(match_results, search, store_temp)
            duplicates = store_result(
                _merge_word_spans(
                    _collect_spans_by_document(verified_spans.union(exact_spans))
                )
            )
        # If a signature has only two windows, they have already been compared.
        pending_windows = windows.filter("n_windows > 2")
        return duplicates, store_result(
            _extract_unresolved_and_earlier_windows(
                pending_windows, duplicates, tokens, search, store
            )
        )


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(collect_set("span").alias("word_spans"))


def _merge_word_spans(duplicates: DataFrame) -> DataFrame:
    def merge(starts: list[int], ends: list[int]) -> tuple:
        return (merge_spans(zip(starts, ends)),)

    inputs = [col("word_spans.start"), col("word_spans.end")]
    return add_columns(
        duplicates,
        inputs,
        f"word_spans {SPANS_TYPE}",
        lambda: vectorize_row_function(merge),
    )


def _find_shared_windows(
    texts: DataFrame, search: PassageSearch, store: Store
) -> DataFrame:
    """Return the ``n_windows`` windows per cross-document signature; the first is the source."""
    windows = texts.mapInArrow(
        partial(_windows, search, arrow_schema(WINDOWS_SCHEMA)), WINDOWS_SCHEMA
    )
    with intermediate_tables(texts) as store_all_bands:
        windows, shared_by_band = store_all_bands(windows), []
        # Signatures only match within a band, so only one band's shuffle is on disk at a time.
        for band in range(search.n_bands):
            with intermediate_tables(texts) as store_temp:
                band_windows = windows.filter(col("band") == band).drop("band")
                shared_by_band.append(
                    store(_join_source_windows(band_windows, store_temp))
                )
    return reduce(DataFrame.union, shared_by_band)


def _join_source_windows(windows: DataFrame, store: Store) -> DataFrame:
    packed_bounds = shiftleft(col("first").cast("long"), 32) + col("last")
    origin = min_by(coalesce("origin", packed_bounds), "doc_id").alias("origin")
    sources = store(_first_holders(windows, "signature", origin))
    sources_with_counts = sources.withColumn("n_windows", col("n_rows"))
    return (
        join_skewed(windows.drop("origin"), sources_with_counts, "signature")
        .withColumn("source_first", shiftright("origin", 32).cast("int"))
        .withColumn("source_last", (col("origin") % 2**32).cast("int"))
        .drop("origin")
    )


def _first_holders(rows: DataFrame, key: str, *details: Column) -> DataFrame:
    """Return keys found in multiple documents, with their ``n_rows`` and smallest document id."""
    doc_id_bounds = F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    key_stats = rows.groupBy(key).agg(
        count("*").alias("n_rows"), *doc_id_bounds, *details
    )
    return key_stats.filter("source_id < last_id").drop("last_id")


def _windows(
    search: PassageSearch, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (chunk for batch in batches for chunk in slices(batch)):
        doc_hashes = shingle_hashes(chunk["text"].to_pylist(), search.shingle_words)
        tokens, bounds = np.concatenate(doc_hashes), np.cumsum(
            [0, *map(len, doc_hashes)]
        )
        for band in range(search.n_bands):
            hash_indices = range(
                band * search.band_hashes, (band + 1) * search.band_hashes
            )
            windows_per_hash = (
                compact_windows(permute(tokens, i), bounds, search.width)
                for i in hash_indices
            )
            first, last, signature = reduce(intersect, windows_per_hash)
            doc_indices = np.searchsorted(bounds, first, "right") - 1
            first = first - bounds[doc_indices]
            last = last - bounds[doc_indices]
            signature_groups = np.unique_all(permute(doc_indices, -1) ^ signature)
            origin_indices = signature_groups.indices[signature_groups.inverse_indices]
            origin = pa.array(
                (first << 32 | last)[origin_indices],
                mask=origin_indices == np.arange(len(doc_indices)),
            )
            columns = [
                chunk["doc_id"].to_numpy()[doc_indices],
                signature.view(np.int64),
                first,
                last,
            ]
            yield pa.record_batch(
                [*columns, origin, np.full(len(doc_indices), band)], schema
            )


def _merge_candidate_regions(candidates: DataFrame, search: PassageSearch) -> DataFrame:
    """Merge a document's overlapping candidates that map to nearby offsets in the same source."""
    partition_cols = ["doc_id", "source_id", "shift"]
    window_spec = Window.partitionBy(partition_cols).orderBy("first", "last")
    prev_max_last = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.withColumn(
            "shift", expr(f"int(rint((source_first - first) / {MAX_DRIFT}))")
        )
        .withColumn("after_gap", col("first") > prev_max_last + search.width)
        .withColumn("region", count_if("after_gap").over(window_spec))
        .groupBy(*partition_cols, "region")
        .agg(
            *(F.min(name).alias(name) for name in ("first", "source_first")),
            *(F.max(name).alias(name) for name in ("last", "source_last")),
        )
        .drop("shift", "region")
    )


def _verify(
    regions: DataFrame, tokens: DataFrame, search: PassageSearch, store: Store
) -> DataFrame:
    """Compare each region with its source, passing only the two token ranges for each row."""

    def slice_tokens(first_col: str, last_col: str) -> Column:
        start = (col(first_col) - col("offset")) * TOKEN_DTYPE.itemsize
        length = (col(last_col) - col(first_col) + search.width) * TOKEN_DTYPE.itemsize
        return substring("tokens", start + 1, length)

    # Matches within a document are not duplicates, so all passages in such a region stay unresolved.
    source = when(
        col("source_id") < col("doc_id"), slice_tokens("source_first", "source_last")
    )
    sources = tokens.withColumnRenamed("doc_id", "source_id")
    regions_with_source = join_salted(regions, sources, "source_id", store).withColumn(
        "source", source
    )
    # Both joins shuffle the tokens; staging in between frees the first join's shuffle files.
    regions_with_source = store(
        regions_with_source.select("doc_id", "first", "last", "source")
    )
    # Force a sort-merge join: duplicated source tokens compress so well that the table can look
    # small enough to broadcast.
    pairs = regions_with_source.join(tokens.hint("merge"), "doc_id")
    inputs = [col("first"), slice_tokens("first", "last"), col("source")]
    match_results = add_columns(
        pairs,
        inputs,
        MATCH_RESULTS_SCHEMA,
        lambda: vectorize_row_function(partial(_compare, search)),
    )
    return match_results.select("doc_id", "repeats", "open_starts", "open_hashes")


def _extract_region_tokens(
    regions: DataFrame, texts: DataFrame, search: PassageSearch, store: Store
) -> DataFrame:
    """Return ``tokens``, starting at ``offset``, for each candidate or source document."""
    sides = regions.select("doc_id", "first", "last").union(
        regions.select("source_id", "source_first", "source_last")
    )
    end = F.max("last") + search.width
    token_ranges = store(
        sides.groupBy("doc_id").agg(F.min("first").alias("offset"), end.alias("end"))
    )

    def extract_tokens(column: pa.Array, offsets: pa.Array, ends: pa.Array) -> tuple:
        doc_hashes = shingle_hashes(column.to_pylist(), search.shingle_words)
        ranges = zip(doc_hashes, offsets.to_pylist(), ends.to_pylist())
        truncated_hashes = (hashes[start:end] >> 32 for hashes, start, end in ranges)
        return ([hashes.astype(TOKEN_DTYPE).tobytes() for hashes in truncated_hashes],)

    inputs = [col("text"), col("offset"), col("end")]
    matched_texts = texts.join(broadcast_if_small(token_ranges), "doc_id")
    tokenized = add_columns(
        matched_texts, inputs, "tokens binary", lambda: extract_tokens
    )
    return tokenized.select("doc_id", "offset", "tokens")


def _compare(
    search: PassageSearch, first: int, region: bytes, source: bytes | None
) -> tuple:
    """Return duplicate word spans, plus the starts and hashes of passages with no exact match."""
    region_tokens = np.frombuffer(region, TOKEN_DTYPE)
    source_tokens = np.frombuffer(source or b"", TOKEN_DTYPE)
    if region == source:
        return [(first, first + len(region_tokens) + search.shingle_words - 1)], [], []
    hashes = passage_hashes(region_tokens, search.width)
    is_exact = (
        find_first_positions(hashes, passage_hashes(source_tokens, search.width)) >= 0
    )
    token_spans = [
        (start, end - 1 + search.width)
        for start, end in find_true_runs(is_exact).tolist()
    ]
    if not is_exact.all():
        token_spans += find_similar_passages(
            region_tokens, source_tokens, search.width, search.similarity
        )
    word_spans = [
        (first + start, first + end + search.shingle_words - 1)
        for start, end in token_spans
    ]
    return (
        merge_spans(word_spans),
        (first + np.flatnonzero(~is_exact)).astype(np.int32),
        hashes[~is_exact],
    )


def _match_unresolved_passages(
    match_results: DataFrame, search: PassageSearch, store: Store
) -> DataFrame:
    unresolved = match_results.select(
        "doc_id", inline(arrays_zip("open_starts", "open_hashes"))
    )
    passages = unresolved.toDF("doc_id", "start", "passage")
    start = col("start").cast("long")
    return (
        join_skewed(passages, store(_first_holders(passages, "passage")), "passage")
        .filter("source_id < doc_id")
        .select(
            "doc_id",
            struct(start.alias("start"), (start + search.min_words).alias("end")),
        )
    )


def _match_other_occurrences(
    excerpts: DataFrame, search: PassageSearch, store: Store
) -> DataFrame:
    """Match unresolved windows against all distinct earlier windows with the same signature."""
    grouped_excerpts = excerpts.groupBy("signature", "tokens", "own")
    distinct_windows = store(grouped_excerpts.agg(F.min("doc_id").alias("doc_id")))
    signature_counts = distinct_windows.groupBy("signature").count()
    hot_signatures = broadcast_if_small(
        store(signature_counts.filter(col("count") > BLOCK_WINDOWS))
    )
    single_block_windows = distinct_windows.join(
        hot_signatures, "signature", "left_anti"
    ).withColumn("cell", lit(0))
    hot_windows = distinct_windows.join(hot_signatures, "signature", "left_semi")
    sources = hot_windows.filter("own IS NULL")
    candidates = store(_promising(hot_windows, search))
    return (
        single_block_windows.unionByName(
            _assign_block_pairs(sources.unionByName(candidates), store)
        )
        .repartition(get_shuffle_partitions(excerpts.sparkSession), "signature", "cell")
        .sortWithinPartitions("signature", "cell", "doc_id")
        .mapInArrow(
            partial(_search_block_pairs, search, arrow_schema(REPEATS_SCHEMA)),
            REPEATS_SCHEMA,
        )
    )


def _extract_unresolved_and_earlier_windows(
    windows: DataFrame,
    duplicates: DataFrame,
    tokens: DataFrame,
    search: PassageSearch,
    store: Store,
) -> DataFrame:
    """Return ``tokens`` for unresolved windows and for earlier windows with the same signature.

    A window is unresolved if it has words not yet marked for removal. Only these windows have
    ``own``, which holds their start offset and the spans marked so far (``cut``).
    """
    start = col("first")
    end = col("last") + search.min_words
    overlapping_spans = F.filter(
        "word_spans", lambda span: (span["start"] < end) & (start < span["end"])
    )
    is_covered = exists(
        "word_spans", lambda span: (span["start"] <= start) & (end <= span["end"])
    )
    window_state = struct("doc_id", "first", overlapping_spans.alias("cut")).alias(
        "own"
    )
    unresolved = store(
        windows.filter("source_id < doc_id")
        .join(duplicates, "doc_id", "left")
        .filter(~is_covered.eqNullSafe(True))
        .select("doc_id", "signature", "first", "last", "n_windows", window_state)
    )
    unresolved_signatures = unresolved.groupBy("signature").agg(
        F.max("n_windows").alias("n_rows"), F.max("doc_id").alias("last_id")
    )
    earlier_windows = join_skewed(
        windows, store(unresolved_signatures), "signature"
    ).filter("doc_id < last_id")
    windows_by_doc = (
        unresolved.unionByName(earlier_windows, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(collect_list(struct("signature", "first", "last", "own")).alias("held"))
        .join(tokens, "doc_id")
    )

    def extract_excerpts(
        doc_tokens: bytes, offset: int, firsts: list[int], lasts: list[int]
    ) -> tuple:
        token_size = TOKEN_DTYPE.itemsize
        ranges = (
            (first - offset, last - offset + search.width)
            for first, last in zip(firsts, lasts)
        )
        return (
            [doc_tokens[low * token_size : high * token_size] for low, high in ranges],
        )

    inputs = [col(name) for name in ("tokens", "offset", "held.first", "held.last")]
    return (
        add_columns(
            windows_by_doc,
            inputs,
            "tokens array<binary>",
            lambda: vectorize_row_function(extract_excerpts),
        )
        .select("doc_id", inline(arrays_zip("held", "tokens")))
        .select("doc_id", "held.signature", "held.own", "tokens")
    )


def _promising(sides: DataFrame, search: PassageSearch) -> DataFrame:
    """Keep unresolved windows that share enough tokens with the union of all earlier windows.

    The rest, such as a common quote surrounded by unique text, cannot match any single source.
    """
    token_size = TOKEN_DTYPE.itemsize
    byte_positions = sequence(lit(1), F.length("tokens"), lit(token_size))
    first_seen_tokens = (
        sides.withColumn("place", explode(byte_positions))
        .groupBy(
            "signature", substring("tokens", col("place"), token_size).alias("token")
        )
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("signature", "doc_id")
        .agg(collect_list("token").alias("new"))
    )

    def is_candidate(
        tokens: bytes, window_state: dict, new_tokens: list[bytes] | None
    ) -> tuple:
        window = _build_unresolved_window(search, tokens, window_state)
        seen_earlier = (
            find_first_positions(
                window.tokens, np.frombuffer(b"".join(new_tokens or []), TOKEN_DTYPE)
            )
            < 0
        )
        return (bool(window.could_gain(seen_earlier)),)

    unresolved = sides.filter("own IS NOT NULL").join(
        first_seen_tokens, ["signature", "doc_id"], "left"
    )
    inputs = [col("tokens"), col("own"), col("new")]
    flagged = add_columns(
        unresolved,
        inputs,
        "could_gain boolean",
        lambda: vectorize_row_function(is_candidate),
    )
    return flagged.filter("could_gain").select(sides.columns)


def _assign_block_pairs(sides: DataFrame, store: Store) -> DataFrame:
    """Replicate windows so that every (unresolved block, source block) pair shares a ``cell``."""
    is_unresolved = col("own").isNotNull()
    block_counts = sides.groupBy("signature").agg(
        ceil(count_if(is_unresolved) / BLOCK_WINDOWS).alias("n_open"),
        ceil(count_if(~is_unresolved) / BLOCK_WINDOWS).alias("n_sources"),
    )
    n_unresolved = col("n_open")
    n_sources = col("n_sources")
    other_block = col("other")
    block = pmod(
        xxhash64("tokens", "own"),
        when(is_unresolved, n_unresolved).otherwise(n_sources),
    )
    other_blocks = sequence(
        lit(0), when(is_unresolved, n_sources).otherwise(n_unresolved) - 1
    )
    block_pair_id = when(is_unresolved, block * n_sources + other_block).otherwise(
        other_block * n_sources + block
    )
    return (
        sides.join(
            broadcast_if_small(store(block_counts.filter("n_open > 0"))), "signature"
        )
        .withColumn("other", explode(other_blocks))
        .select(*sides.columns, block_pair_id.alias("cell"))
    )


def _search_block_pairs(
    search: PassageSearch, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row for batch in batches for chunk in slices(batch) for row in chunk.to_pylist()
    )
    for _, block_pair_rows in groupby(rows, itemgetter("signature", "cell")):
        if duplicates := list(_search_block_pair(search, list(block_pair_rows))):
            yield pa.RecordBatch.from_pylist(duplicates, schema)


def _search_block_pair(search: PassageSearch, rows: list[dict]) -> Iterator[dict]:
    sources = [row for row in rows if not row["own"]]
    if not sources:
        return
    index = WindowIndex([np.frombuffer(row["tokens"], TOKEN_DTYPE) for row in sources])
    for row in filter(itemgetter("own"), rows):
        window = _build_unresolved_window(search, row["tokens"], row["own"])
        first = row["own"]["first"]
        n_earlier = bisect_left(sources, row["doc_id"], key=itemgetter("doc_id"))
        for start, end in index.repeats(window, n_earlier):
            span = {
                "start": first + start,
                "end": first + end + search.shingle_words - 1,
            }
            yield {"doc_id": row["doc_id"], "span": span}


def _build_unresolved_window(
    search: PassageSearch, tokens: bytes, window_state: dict
) -> UnresolvedWindow:
    """Build a window where a token is resolved if its whole shingle is marked for removal."""
    first = window_state["first"]
    overlap = search.shingle_words - 1
    resolved_spans = (
        (span["start"] - first, span["end"] - first - overlap)
        for span in window_state["cut"] or []
    )
    return UnresolvedWindow(
        np.frombuffer(tokens, TOKEN_DTYPE),
        resolved_spans,
        search.width,
        search.similarity,
    )


def _remove_spans(text: bytes | None, repeats: list[dict] | None) -> tuple:
    if not repeats:
        return None, 0, []
    original = text.decode(errors="replace")
    word_spans = merge_spans((span["start"], span["end"]) for span in repeats)
    char_spans = character_spans(text, NORMALIZATION_TABLE, word_spans)
    bounds = [0, *(bound for span in char_spans for bound in span), len(original)]
    cleaned_text = "".join(
        original[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return cleaned_text, sum(end - start for start, end in word_spans), char_spans
