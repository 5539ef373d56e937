"""Join results computed on narrow tables back to their source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count_if, struct, xxhash64

from cartmill.operators.joins import salted_join
from cartmill.runtime import checkpoint_dataframe

# Lookup tables hold a few numbers and digests per row and no text, so this many rows stay under 100 MB.
MAX_BROADCAST_ROWS = 500_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    max_lookup_rows: int | None = None,
) -> DataFrame:
    """Left-join ``lookup`` to ``rows``, broadcasting it if it is small and salting hot keys otherwise.

    ``lookup`` must have one fixed-width row per join key. ``max_lookup_rows`` is a known upper bound on its row count;
    if omitted, the table is checkpointed and counted.
    """
    if max_lookup_rows is None:
        lookup = checkpoint_dataframe(lookup)
        max_lookup_rows = lookup.count()
    if max_lookup_rows <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(on), "left")
    return salted_join(rows, lookup, on, spread_by, keep_unmatched=True)


def row_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Keys sort by id, nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("no_id"), doc_id, xxhash64("text").alias("text_hash")
    ).alias("row_key")


def select_rows_by_key(
    docs: DataFrame, all_keys: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Return one row of ``docs`` for each ``row_key`` in ``selected_keys``.

    ``all_keys`` is a checkpointed DataFrame with the key of every row. ``selected_keys.n_rows`` is the row count per
    key, and only rows with duplicate keys are deduplicated. The rest avoid a shuffle if either the selected or the
    excluded keys can be broadcast, and are shuffled once otherwise.
    """

    def semi_join(keys: DataFrame, n_keys: int) -> DataFrame:
        return keyed_docs.join(
            keys.hint("broadcast" if n_keys <= MAX_BROADCAST_ROWS else "shuffle_hash"),
            "row_key",
            "semi",
        )

    selected_keys = checkpoint_dataframe(selected_keys.select("row_key", "n_rows"))
    is_duplicate = col("n_rows") > 1
    n_unique, n_duplicated = selected_keys.agg(
        count_if(~is_duplicate), count_if(is_duplicate)
    ).first()
    keyed_docs = docs.select(row_key(), struct("*").alias("doc"))
    if all_keys.count() - n_unique <= min(n_unique, MAX_BROADCAST_ROWS):
        excluded_keys = all_keys.join(
            selected_keys.filter(~is_duplicate).hint("shuffle_hash"), "row_key", "anti"
        )
        selected_docs = keyed_docs.join(
            broadcast(excluded_keys.select("row_key")), "row_key", "anti"
        )
    else:
        selected_docs = semi_join(selected_keys.filter(~is_duplicate), n_unique)
    if n_duplicated:
        selected_docs = selected_docs.union(
            semi_join(selected_keys.filter(is_duplicate), n_duplicated).dropDuplicates(
                ["row_key"]
            )
        )
    return selected_docs.select("doc.*")
