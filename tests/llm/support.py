"""Small corpus tables and brute-force helpers. All texts, chats and credentials in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartmill.runtime import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "block copies count doc fingerprint host key label node page place position rank row row_key size".split()


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        (doc_id, text, None, next(iter(rest), None), text and len(text) or None)
        for doc_id, text, *rest in rows
    ]
    return create_local_dataframe(spark, records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("theirs") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def prose(n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    syllables = "an ber chi do el fa gu hi jo ka lu mé no pa ré si tu vo wa zü".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def find_connected_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = [-1] * n_nodes
    for start in range(n_nodes):
        frontier = [start] if labels[start] < 0 else []
        while frontier:
            for node in frontier:
                labels[node] = start
            frontier = [
                dst
                for dst in range(n_nodes)
                if labels[dst] < 0 and any(has_edge(src, dst) for src in frontier)
            ]
    return labels


def run_embedding_sql(query: str, embeddings: pa.Table | str) -> list[tuple]:
    """Run a DuckDB query on an Arrow table or Parquet file of embeddings and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.register(
            "embeddings",
            pq.read_table(embeddings) if isinstance(embeddings, str) else embeddings,
        )
        return sorted(connection.execute(query).fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        marker in get_executed_plan(df) for marker in ("Python", "Pandas", "InArrow")
    )
