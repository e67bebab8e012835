"""Main text extraction from web pages using a site style tree (based on Yi, Liu and Li, 2003).

A host's pages are merged into one tree, with a node for each position in their layout. Template
content repeats across pages while authored content varies, so entropy distinguishes the two.
For a node that has text on ``m`` distinct pages:

- *presentation* is the base ``m + 1`` entropy of its child layouts across those pages;
- *content* is ``exp(-H)``, where ``H`` is the entropy of a text's distribution over those pages,
  averaged over the node's texts: 1 if each page has unique text, and ``1 / m`` if all are identical.

Entropy is uninformative for single-page hosts and misclassifies reader comments as articles, so a
node's *importance* is also weighted by the fraction of its text not marked up as links or
boilerplate. The tree is a table built by aggregations, so no task has to collect an entire host.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    exp,
    explode,
    inline,
    lit,
    log,
    log1p,
    lower,
    regexp_extract,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from newsdesk.cluster import collect_if_small, materialize
from newsdesk.llm.columns import (
    add_columns,
    vectorize_row_function,
    temp_column_name,
    sanitize_utf8,
)
from newsdesk.llm.html_blocks import Container, select_main_subtree, parse_blocks
from newsdesk.llm.shuffles import Store, intermediate_tables, join_skewed

MIN_IMPORTANCE = 0.6
PRESENTATION_WEIGHT = 0.5
MAX_BROADCAST_NODES = 2_000_000

# Text gets the full prose score if at least this fraction of it is outside links.
MIN_UNLINKED_SHARE = 0.5

PAGE_NODES_SCHEMA = "nodes array<struct<node: long, layout: long, texts: array<long>, length: long, prose: double>>"

_NUMBER = re.compile(r"[0-9]+")


def extract_main_text(
    pages: DataFrame,
    min_importance: float = MIN_IMPORTANCE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Add the main ``text`` (one block per line) and ``n_chars`` to ``page_id, url, html`` rows.

    A node is noise if its importance is at most ``min_importance`` times that of its host's main
    node. Its text is dropped, so subtrees containing only noise are pruned entirely. Of what
    remains, the subtree under the headline is kept. Up to ``max_broadcast_nodes`` noise nodes are
    broadcast to avoid shuffling the pages; above that limit, they are joined to their pages.

    Null, empty and textless pages produce an empty string. Pages whose ``url`` is null or has no
    host are treated as one site. Duplicate rows get identical results. Pages with the same host and
    ``html`` are counted once, so re-ingesting a page does not change any extracted text.
    """
    with intermediate_tables(pages) as store:
        nodes = store(extract_page_nodes(pages))
        tree = build_style_tree(nodes, store)
        is_noise = col("importance") <= min_importance * col("main_importance")
        noise = store(tree.filter(is_noise).select("node", "n_rows"))
        collected_noise = collect_if_small(noise.select("node"), max_broadcast_nodes)
        if collected_noise is not None:
            return _remove_boilerplate(
                pages, np.sort(collected_noise["node"].to_numpy()), lit(None)
            )
        grouped_noise = join_skewed(
            nodes.select("page", "node"), noise, "node"
        ).groupBy("page")
        join_key = temp_column_name()
        noise_col = temp_column_name()
        noise_by_page = materialize(
            grouped_noise.agg(collect_set("node")).toDF(join_key, noise_col)
        )
    joined = pages.withColumn(join_key, _page_key()).join(
        noise_by_page, join_key, "left"
    )
    return _remove_boilerplate(joined, np.zeros(0, np.int64), col(noise_col)).drop(
        join_key, noise_col
    )


def extract_page_nodes(pages: DataFrame) -> DataFrame:
    """Return one row per page and node with text, with layout and text hashes and a prose score."""
    inputs = [_host(), sanitize_utf8("html")]
    parsed = add_columns(
        pages,
        inputs,
        PAGE_NODES_SCHEMA,
        lambda: vectorize_row_function(_describe_nodes),
    )
    site_hash = xxhash64(_host()).alias("site")
    html_hash = xxhash64("html").alias("markup")
    return parsed.select(
        _page_key().alias("page"), site_hash, html_hash, "nodes"
    ).select("page", "site", "markup", inline("nodes"))


def build_style_tree(nodes: DataFrame, store: Store) -> DataFrame:
    """Compute each node's page count, both entropy scores, ``importance`` and ``main_importance``.

    ``main_importance`` is the importance of the site's main node, which maximizes importance times
    text length. Only the page count ``n_rows`` includes duplicates; the rest use distinct pages.
    """
    dedup_keys = ["site", "markup", "node", "layout", "texts", "length", "prose"]
    distinct = store(
        nodes.groupBy(dedup_keys).agg(F.count("*").alias("n_rows")).drop("markup")
    )
    count = col("count")
    sums = (F.sum(name).alias(name) for name in ("prose", "length"))
    layout_stats = (
        distinct.groupBy("site", "node", "layout")
        .agg(F.count("*").alias("count"), F.sum("n_rows").alias("n_rows"), *sums)
        .groupBy("site", "node")
        .agg(
            F.sum(count).alias("n_distinct"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("length").alias("length"),
            (F.sum("prose") / F.sum(count)).alias("prose"),
            (log(F.sum(count)) - F.sum(count * log(count)) / F.sum(count)).alias(
                "of_layouts"
            ),
        )
    )
    text_stats = (
        distinct.select("node", explode("texts").alias("text"))
        .groupBy("node", "text")
        .count()
        .groupBy("node")
        .agg(avg(log(count)).alias("of_texts"))
    )
    presentation = col("of_layouts") / log1p("n_distinct")
    content = exp(-col("of_texts"))
    diversity = content + (1 - content) * PRESENTATION_WEIGHT * presentation
    scored = store(
        layout_stats.join(text_stats, "node").select(
            "site",
            "node",
            "n_rows",
            "length",
            presentation.alias("presentation"),
            content.alias("content"),
            F.round(diversity * col("prose"), 9).alias("importance"),
        )
    )
    main_importance = F.max(struct(col("importance") * col("length"), "importance"))[
        "importance"
    ]
    site_stats = scored.groupBy("site").agg(
        main_importance.alias("main_importance"), F.count("*").alias("n_rows")
    )
    return join_skewed(scored, store(site_stats), "site")


def _host() -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
    return coalesce(
        lower(regexp_extract(sanitize_utf8("url"), host_pattern, 1)), lit("")
    )


def _page_key() -> Column:
    return xxhash64("page_id", "url", "html")


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) - 2**63


def _node_key(host: str, container: Container) -> int:
    return _hash(f"{host} {container.is_furniture}", container.path)


def _describe_nodes(host: str, page: str | None) -> tuple:
    blocks_by_container = defaultdict(list)
    for block in parse_blocks(page or ""):
        blocks_by_container[block.container].append(block)
    nodes = []
    for container, blocks in blocks_by_container.items():
        # Normalize numbers, since dates and counters in template text vary between pages.
        text_hashes = {_hash(_NUMBER.sub("0", block.text)) for block in blocks}
        length = sum(len(block.text) for block in blocks)
        layout_hash = _hash(" ".join(container.layout))
        unlinked_share = 1 - sum(block.link_chars for block in blocks) / length
        prose_score = (
            0.0
            if container.is_furniture
            else min(unlinked_share / MIN_UNLINKED_SHARE, 1.0)
        )
        nodes.append(
            (
                _node_key(host, container),
                layout_hash,
                list(text_hashes),
                length,
                prose_score,
            )
        )
    return (nodes,)


def _remove_boilerplate(
    pages: DataFrame, global_noise: np.ndarray, own: Column
) -> DataFrame:
    broadcast_noise = pages.sparkSession.sparkContext.broadcast(global_noise)
    return add_columns(
        pages,
        [_host(), sanitize_utf8("html"), own],
        "text string, n_chars long",
        lambda: vectorize_row_function(
            partial(_extract_page_text, broadcast_noise.value)
        ),
    )


def _extract_page_text(
    noise: np.ndarray, host: str, page: str | None, own: Sequence[int] | None
) -> tuple:
    noise = np.sort(own) if own else noise
    blocks = parse_blocks(page or "")
    node_keys = np.array(
        [_node_key(host, block.container) for block in blocks], np.int64
    )
    is_content = noise.searchsorted(node_keys) == noise.searchsorted(node_keys, "right")
    text = "\n".join(
        block.text for block in select_main_subtree(list(compress(blocks, is_content)))
    )
    return text, len(text)
