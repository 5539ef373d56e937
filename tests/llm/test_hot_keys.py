"""Check for task skew when a third of all rows share one source, text, vector, host or conversation."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, lit, md5, when, xxhash64

from cartmill.llm import queries
from cartmill.llm.collisions import find_embedding_components
from cartmill.llm.curriculum import (
    build_round_robin_schedule,
    plan_curriculum,
    build_training_order,
)
from cartmill.llm.html_consensus import extract_articles
from cartmill.llm.simhash import drop_near_duplicates
from cartmill.llm.threshold_search import top_k_inner_product
from cartmill.llm.token_counts import count_tokens
from cartmill.llm.tokenizer_file import TokenizerFile
from cartmill.llm.tool_calls import format_chats
from cartmill.runtime import checkpoint_dataframe, new_scratch_path
from tests.support.task_metrics import find_skewed_stages

ROWS = 9000

OPERATORS = {
    "curriculum": lambda df: build_training_order(
        plan_curriculum(df, build_round_robin_schedule(df, queries.WEIGHT_CURVES))
    ),
    "search": lambda df: top_k_inner_product(
        df.filter("vec_id % 100 = 0"), df, block_rows=200
    ),
    "chats": lambda df: format_chats(df, {}, turns_per_part=100),
    "token_counts": lambda df: count_tokens(
        df,
        TokenizerFile.read("piece_bpe_32k.model"),
        new_scratch_path(df.sparkSession, "cache"),
    ),
    "simhash": drop_near_duplicates,
    "embeddings": lambda df: find_embedding_components(df, cell_rows=200),
    "articles": extract_articles,
}


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    """Build a skewed DataFrame that combines the columns of all the corpus tables."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    key_hash = md5(key.cast("string"))
    columns = dict.fromkeys(["doc_id", "vec_id", "turn"], col("id")) | dict.fromkeys(
        ["text", "source", "html"], key_hash
    )
    columns |= {
        "conv_id": key,
        "role": lit("user"),
        "url": concat_ws("/", key_hash, "id"),
    }
    columns["embedding"] = array(
        *(xxhash64(lit(dim), key_hash) / 2.0**63 for dim in range(24))
    )
    return checkpoint_dataframe(spark.range(ROWS).withColumns(columns))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_avoids_skew_on_hot_key(spark, rows, as_if_huge, name):
    assert not find_skewed_stages(spark, lambda: OPERATORS[name](rows).toArrow(), ROWS)
