from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from cartmill.llm import queries
from cartmill.llm.token_counts import count_tokens
from cartmill.llm.tokenizer_file import TokenizerFile
from cartmill.runtime import new_scratch_path
from tests.llm.support import make_documents, prose, with_conflicting_columns
from tests.support.checks import read_rows, collect_tuples

ROWS = [
    (1, "Hello  world\n"),
    (2, " Hello\tworld"),
    (3, None),
    (4, ""),
    (None, "é <|endoftext|> </s>"),
    (None, "é <|ENDOFTEXT|> </s>"),
    (5, "twice"),
    (5, "twice"),
    (5, "another text under that id"),
    (6, prose(30_000)),
]


def make_reference_token_counter(tokenizer_file: TokenizerFile):
    if tokenizer_file.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=tokenizer_file.content)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_buffer(tokenizer_file.content)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def expected_counts(tokenizer_file: TokenizerFile, rows: list[tuple]) -> Counter:
    token_counter = make_reference_token_counter(tokenizer_file)
    return Counter(
        (doc_id, len((text or "").encode()), token_counter(text))
        for doc_id, text in rows
    )


@pytest.fixture
def cache(spark) -> str:
    return new_scratch_path(spark, "cache")


def test_shared_cache_isolates_counts_by_tokenizer(spark, cache):
    docs = with_conflicting_columns(
        make_documents(spark, ROWS), "n_tokens", "content_digest"
    )
    cache_sizes = []
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"):
        tokenizer_file = TokenizerFile.read(name)
        assert Counter(
            collect_tuples(count_tokens(docs, tokenizer_file, cache))
        ) == expected_counts(tokenizer_file, ROWS)
        cache_sizes.append(spark.read.parquet(cache).count())
    # Rows 1 and 2 share a cache entry only for the first tokenizer, because it alone ignores whitespace.
    assert cache_sizes == [7, 7 + 8, 7 + 8 + 8]


def test_tokenizes_only_cache_misses(spark, cache, as_if_huge):
    tokenizer_file = TokenizerFile.read(queries.TOKENIZER)
    modified_cache_path = new_scratch_path(spark, "cache")
    count_tokens(make_documents(spark, [(1, "a b c")]), tokenizer_file, cache)
    modified_cache_df = spark.read.parquet(cache).withColumn(
        "n_tokens", lit(99).cast("long")
    )
    modified_cache_df.union(modified_cache_df).write.partitionBy(
        "tokenizer_digest"
    ).parquet(modified_cache_path)

    docs = make_documents(spark, [(7, "a  b c"), (8, "d e"), (8, "d e"), (9, "d e")])
    assert sorted(
        collect_tuples(count_tokens(docs, tokenizer_file, modified_cache_path))
    ) == [(7, 6, 99), (8, 3, 2), (8, 3, 2), (9, 3, 2)]
    assert spark.read.parquet(modified_cache_path).count() == 3


def test_custom_tokenizer_falls_back_to_library_without_truncation(spark, cache):
    tokenizer = Tokenizer(models.WordLevel({"?": 0}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(2)
    tokenizer_file = TokenizerFile("tokenizers", tokenizer.to_str().encode())
    assert collect_tuples(
        count_tokens(make_documents(spark, [(1, "a b, c")]), tokenizer_file, cache)
    ) == [(1, 6, 4)]


def test_empty_input_returns_no_rows(spark, cache):
    assert (
        count_tokens(
            make_documents(spark, []), TokenizerFile.read(queries.TOKENIZER), cache
        ).collect()
        == []
    )


def test_counts_match_reference_on_sample_data(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    actual = collect_tuples(queries.token_counts(spark, sample_dir))
    assert Counter(row[:3] for row in actual) == expected_counts(
        TokenizerFile.read(queries.TOKENIZER), rows
    )
    assert all(over_limit == (n_tokens > 2048) for *_, n_tokens, over_limit in actual)
