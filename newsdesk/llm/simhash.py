"""Near-duplicate detection using SimHash and an inverted index on (byte position, byte value).

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes.
A single index would have only 2,048 posting lists, each growing with the corpus, so the index is
sharded. A shard holds the fingerprints that match at a set of fixed byte positions, chosen so that
every near-duplicate pair shares at least one shard. Each shard indexes the remaining positions,
counts matching bytes per pair, and checks the exact distance of pairs with at least ``8 - d``.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from newsdesk.cluster import materialize
from newsdesk.llm.columns import (
    add_columns,
    slice_by_weight,
    vectorize_row_function,
    stash_columns,
    utf8,
)
from newsdesk.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_sets,
)
from newsdesk.llm.shuffles import Store, intermediate_tables, join_skewed
from newsdesk.llm.spans import expand_ranges

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
N_BYTES = 8

SHARD_ROWS = 4096
PAIRS_PER_BLOCK = 2**20


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    ``text`` is split on ASCII whitespace with A-Z lowercased. A fingerprint bit is set if it is set
    in more than half of the shingles' XXH64 hashes. Documents within Hamming distance
    ``max_distance`` share an edge, and ``component_id`` is the smallest id in a connected component.
    Fingerprints are deduplicated before indexing, and shards larger than ``shard_rows`` are split;
    neither step loses a match. The text is never shuffled.

    A text shorter than ``shingle_words`` is a single shingle. Null and blank texts have fingerprint
    zero and are matched normally. Duplicate rows are preserved. A row with a null id adds no edges:
    it gets the component of an identical fingerprint, or null. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 <= max_distance <= N_BYTES - 3:
        raise ValueError(
            "shingle_words must be at least 1, and max_distance from 0 to 5."
        )
    fingerprinted = add_columns(
        docs.select(col("doc_id").cast("long"), "text"),
        [utf8("text")],
        "fingerprint long",
        lambda: vectorize_row_function(
            lambda text: (fingerprint(text, shingle_words),)
        ),
    )
    fingerprints = materialize(fingerprinted.select("doc_id", "fingerprint"))
    with intermediate_tables(docs) as store:
        distinct = store(
            fingerprints.groupBy("fingerprint")
            .agg(F.min("doc_id").alias("node"), count("*").alias("n_rows"))
            .filter("node IS NOT NULL")
        )
        edges = (
            _assign_shards(distinct.drop("n_rows"), max_distance, shard_rows, store)
            .repartition("fixed", "shard")
            .sortWithinPartitions("fixed", "shard")
            .mapInArrow(partial(_build_shard_edges, max_distance), EDGE_SCHEMA)
        )
        components = materialize(
            distinct.join(connected_components(edges, store), "node", "left")
            .filter("n_rows > 1 OR root IS NOT NULL")
            .select("fingerprint", "n_rows", coalesce("root", "node").alias("root"))
        )
    return join_skewed(fingerprints, components, "fingerprint", "left").select(
        "doc_id", "fingerprint", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_near_duplicates` component.

    Retained rows are unchanged. Rows sharing an id are deduplicated to one, and all rows with a
    null id are kept.
    """
    components = find_near_duplicates(docs, **settings).filter("doc_id IS NOT NULL")
    duplicate_ids = materialize(
        components.groupBy("doc_id")
        .agg(
            expr("min(component_id) = doc_id").alias("first"),
            count("*").alias("n_rows"),
        )
        .filter("NOT first OR n_rows > 1")
    )
    docs, restore = stash_columns(docs, "doc_id")
    deduped = docs.join(duplicate_ids, "doc_id", "left_anti")
    repeated_root_ids = duplicate_ids.filter("first")
    if not repeated_root_ids.isEmpty():
        candidates = docs.join(repeated_root_ids, "doc_id", "left_semi")
        canonical = min_by(struct("*"), to_json(struct("*"))).alias("chosen")
        deduped = deduped.unionByName(
            candidates.groupBy("doc_id").agg(canonical).select("chosen.*")
        )
    return restore(deduped)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _free_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Choose sets of ``max_distance + 2`` byte positions by greedy set cover.

    Every combination of ``max_distance`` positions is contained in at least one set.
    """
    uncovered = set(combinations(range(N_BYTES), max_distance))
    selected = []
    while uncovered:
        best = max(
            combinations(range(N_BYTES), max_distance + 2),
            key=lambda free: len(
                uncovered.intersection(combinations(free, max_distance))
            ),
        )
        uncovered.difference_update(combinations(best, max_distance))
        selected.append(best)
    return selected


def _fixed_mask(free_positions: Iterable[int]) -> int:
    mask = bytes(
        0 if position in free_positions else 255 for position in range(N_BYTES)
    )
    return int.from_bytes(mask, "little", signed=True)


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, shard_rows: int, store: Store
) -> DataFrame:
    """Return one row per fingerprint and shard, keyed by the ``fixed`` mask and masked-byte hash.

    An oversized shard is split by fixing one more byte. This is done for each of
    ``max_distance + 1`` positions, since a near-duplicate pair must match in at least one of them.
    """
    layouts = _free_positions(max_distance)

    def build_masks(free_sets):
        return array(*(lit(_fixed_mask(free)).cast("long") for free in free_sets))

    subshard_masks = map_from_arrays(
        build_masks(layouts),
        array(
            *(
                build_masks(set(free) - {position} for position in free[1:])
                for free in layouts
            )
        ),
    )
    shard_key = xxhash64("fixed", col("fingerprint").bitwiseAND(col("fixed")))
    entries = fingerprints.withColumn(
        "fixed", explode(build_masks(layouts))
    ).withColumn("shard", shard_key)
    shard_sizes = entries.groupBy("shard").agg(count("*").alias("n_rows"))
    oversized_shards = store(shard_sizes.filter(col("n_rows") > shard_rows))
    if oversized_shards.isEmpty():
        return entries
    masks = when(col("crowded"), subshard_masks[col("fixed")]).otherwise(array("fixed"))
    return (
        join_skewed(
            entries, oversized_shards.withColumn("crowded", lit(True)), "shard", "left"
        )
        .select("fingerprint", "node", explode(masks).alias("fixed"))
        .withColumn("shard", shard_key)
    )


def _build_shard_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield star edges connecting near-duplicates, with fewer edges than fingerprints per shard."""
    for entries in _rebatch_by_shard(batches):
        shard_ids = _shard_numbers(entries)
        has_candidates = np.bincount(shard_ids)[shard_ids] > 1
        fingerprints, fixed_masks, nodes = (
            entries[name].to_numpy()[has_candidates]
            for name in ("fingerprint", "fixed", "node")
        )
        roots = np.arange(len(nodes))
        for left, right, n_shared in _count_shared_bytes(
            shard_ids[has_candidates], fingerprints, fixed_masks
        ):
            is_candidate = n_shared >= N_BYTES - max_distance
            left = left[is_candidate]
            right = right[is_candidate]
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            union_sets(roots, left[is_match], right[is_match])
        yield build_star_edges(nodes, roots)


def _shard_numbers(entries: pa.Table) -> np.ndarray:
    masks = entries["fixed"].to_numpy()
    shard_keys = entries["shard"].to_numpy()
    return np.cumsum(
        np.r_[False, (masks[1:] != masks[:-1]) | (shard_keys[1:] != shard_keys[:-1])]
    )


def _rebatch_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no shard spans a batch boundary."""
    pending = []
    for batch in batches:
        entries = pa.Table.from_batches([*pending, batch])
        last_shard_start = int(_shard_numbers(entries).argmax())
        if last_shard_start:
            yield entries.slice(0, last_shard_start)
        pending = entries.slice(last_shard_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _count_shared_bytes(
    shard_ids: np.ndarray, fingerprints: np.ndarray, fixed_masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of row pairs that share a posting list, with their matching byte counts."""
    is_free = fixed_masks.view(np.uint8).reshape(-1, N_BYTES) == 0
    n_fixed = N_BYTES - is_free.sum(axis=1)
    rows, positions = np.nonzero(is_free)
    byte_values = fingerprints.view(np.uint8).reshape(-1, N_BYTES)[is_free]
    terms = (shard_ids[rows] * N_BYTES + positions) * 256 + byte_values

    order = np.argsort(terms, kind="stable")
    postings = rows[order]
    candidate_starts = np.argsort(order) + 1
    n_candidates = np.searchsorted(terms[order], terms, "right") - candidate_starts

    for block in slice_by_weight(np.bincount(rows, n_candidates), PAIRS_PER_BLOCK):
        probes = slice(*np.searchsorted(rows, [block.start, block.stop]))
        left = np.repeat(rows[probes], n_candidates[probes])
        right = postings[expand_ranges(candidate_starts[probes], n_candidates[probes])]
        pairs, match_counts = np.unique(
            left * len(fingerprints) + right, return_counts=True
        )
        left, right = np.divmod(pairs, len(fingerprints))
        yield left, right, n_fixed[left] + match_counts
