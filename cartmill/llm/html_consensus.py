"""Extract the main content of web pages by voting on DOM paths per host.

Scoring a single page is unreliable: its comments may be longer than its article. But a host generates its pages from a
few templates, so the article's DOM path is the one that most of them score highest. Pages are read twice. The first
pass computes each page's paths and vote, and only these hashes are shuffled. The second extracts the text at each
page's winning path.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lower,
    posexplode,
    regexp_extract,
    size,
    struct,
    when,
    xxhash64,
)

from cartmill.llm.expressions import to_utf8_bytes
from cartmill.llm.html_page import Page
from cartmill.llm.lookups import join_lookup
from cartmill.runtime import checkpoint_dataframe

_HOST = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#@]*+@)?(\[[^\]/]*+\]|[^/?#:\s]++)"


def extract_articles(pages: DataFrame) -> DataFrame:
    """Extract the article from each page's full ``html`` into ``text``, replacing any existing column of that name.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are removed. Character
    references are decoded, whitespace within a block (including ``<br>``) collapses to one space, and blocks are joined
    with newlines. Of its paths that contain text, a page uses the one with the most votes on its host, breaking ties by
    its own score. If its ``url`` has no host, it falls back to its highest-scoring container. HTML that is null, empty
    or has no article gives an empty string. Duplicate rows each vote and are all returned, other columns pass through,
    and empty input gives empty output.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array, preferred_paths: pa.Array) -> pa.Array:
        tag_cache = Page.openings()
        rows = zip(html_batch, preferred_paths.to_pylist(), strict=True)
        return pa.array(
            [Page(_decode_html(markup), tag_cache).text(path) for markup, path in rows],
            pa.string(),
        )

    keyed = pages.select(struct("*").alias("page"), _host().alias("host"), _digest())
    with_overrides = join_lookup(
        keyed,
        _find_consensus_overrides(compute_page_votes(pages)),
        ["host", "digest"],
        ["page.url"],
    )
    with_text = col("page").withField(
        "text", extract(to_utf8_bytes("page.html"), "path")
    )
    return with_overrides.select(with_text.alias("page")).select("page.*")


def compute_page_votes(pages: DataFrame) -> DataFrame:
    """Return a checkpoint of each page's ``host``, HTML ``digest`` and ``paths`` hashes. The first path is its vote."""

    @arrow_udf("array<long>")
    def rank_paths(html_batch: pa.Array) -> pa.Array:
        tag_cache = Page.openings()
        return pa.array(
            [Page(_decode_html(markup), tag_cache).paths() for markup in html_batch],
            pa.list_(pa.int64()),
        )

    pages_with_host = pages.filter(_host().isNotNull())
    return checkpoint_dataframe(
        pages_with_host.select(
            _host().alias("host"),
            _digest(),
            rank_paths(to_utf8_bytes("html")).alias("paths"),
        )
    )


def count_conflicting_votes(page_votes: DataFrame) -> DataFrame:
    """Count ``votes`` per ``host`` and ``path``, for hosts whose pages disagree.

    When a host is unanimous, each page already picks the winning path. Excluding those hosts, including the many with
    a single page, keeps this table small enough to broadcast for a far larger crawl.
    """
    votes = page_votes.filter(size("paths") > 0).select(
        "host", col("paths")[0].alias("path")
    )
    vote_counts = votes.groupBy("host", "path").agg(count("*").alias("votes"))
    conflicting_hosts = vote_counts.groupBy("host").count().filter(col("count") > 1)
    return (
        join_lookup(vote_counts, conflicting_hosts, ["host"], ["path"])
        .filter(col("count").isNotNull())
        .drop("count")
    )


def _find_consensus_overrides(page_votes: DataFrame) -> DataFrame:
    """Return ``host``, ``digest`` and the winning ``path`` for each distinct page that voted for a different path."""
    candidates = page_votes.select(
        "host", "digest", posexplode("paths").alias("rank", "path")
    )
    with_votes = join_lookup(
        candidates, count_conflicting_votes(page_votes), ["host", "path"], ["digest"]
    ).filter(col("votes").isNotNull())
    best_candidate = F.min(
        struct((-col("votes")).alias("order"), "rank", "path")
    ).alias("choice")
    best_paths = with_votes.groupBy("host", "digest").agg(best_candidate)
    return best_paths.filter(col("choice.rank") > 0).select(
        "host", "digest", "choice.path"
    )


def _digest() -> Column:
    return xxhash64("html").alias("digest")


def _host() -> Column:
    hostname = lower(regexp_extract("url", _HOST, 1))
    return when(hostname != "", xxhash64(hostname))


def _decode_html(markup: pa.BinaryScalar) -> str:
    return markup.as_py().decode("utf-8-sig", errors="replace")
