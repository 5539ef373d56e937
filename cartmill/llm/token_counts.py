"""Token counts through a cache, so that no content is encoded twice for the same tokenizer."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartmill.llm.batches import cache_per_worker, slice_by_size
from cartmill.llm.bpe import SLICE_BYTES, Encoder, is_supported
from cartmill.llm.expressions import null_to_empty, sanitize_utf8
from cartmill.llm.lookups import join_lookup, select_rows_by_key, row_key
from cartmill.llm.tokenizer_file import TokenizerFile
from cartmill.operators.joins import prefilter_by_batch_keys
from cartmill.runtime import checkpoint_dataframe
from cartmill.sources.paths import make_folder

CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of its whole ``text``.

    ``cache_dir`` is a Parquet table of counts by content and tokenizer version; it is created if absent. One text for
    each digest that it lacks is encoded, and those counts are appended before this returns. The append is one commit,
    and entries that two concurrent runs both add do no harm.

    No special tokens are added and nothing is truncated. A null text counts as empty, null ids are kept, repeated
    rows come back as often, other columns are ignored, and no rows give no rows.
    """
    spark = docs.sparkSession
    version = tokenizer.version_digest()
    wordwise = tokenizer.works_word_by_word()
    text = null_to_empty("text")
    digest = ["content_digest"]
    n_bytes = octet_length(text).cast("long").alias("n_bytes")
    digested = content_digest(text, wordwise).alias("content_digest")
    keyed = checkpoint_dataframe(docs.select(row_key(), n_bytes, digested))
    n_docs = keyed.count()

    def stored() -> DataFrame:
        return prefilter_by_batch_keys(
            _read_cache(spark, cache_dir, version), keyed, digest, n_docs
        )

    rows = keyed.groupBy("content_digest", "row_key").agg(count("*").alias("n_rows"))
    contents = rows.groupBy("content_digest").agg(
        F.min(struct("n_rows", "row_key")).alias("first")
    )
    misses = (
        contents.join(stored(), digest, "left")
        .filter(col("n_tokens").isNull())
        .select("first.*")
    )
    texts = select_rows_by_key(docs.select("doc_id", "text"), keyed, misses).select(
        digested, sanitize_utf8("text").alias("content")
    )
    counted = _compute_token_counts(texts, tokenizer).withColumn(
        "tokenizer_digest", lit(version)
    )
    counted.write.partitionBy("tokenizer_digest").parquet(cache_dir, mode="append")

    counts = stored().groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))
    return join_lookup(keyed, counts, digest, ["row_key"]).select(
        "row_key.doc_id", "n_bytes", "n_tokens"
    )


def content_digest(text: Column, wordwise: bool) -> Column:
    """SHA-256 of a text. Its white space is normalised first if the tokenizer takes no notice of it."""
    if wordwise:
        text = trim(
            regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))", " ")
        )
    return unhex(sha2(text, 256))


def _read_cache(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    make_folder(spark, cache_dir)
    entries = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    return entries.filter(col("tokenizer_digest") == version).drop("tokenizer_digest")


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    counter = cache_per_worker(
        texts.sparkSession, lambda: _build_token_counter(tokenizer)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(pc.binary_length(batch["content"]), SLICE_BYTES):
                digests, contents = batch[rows].columns
                yield pa.record_batch(
                    {
                        "content_digest": digests,
                        "n_tokens": np.array(counter()(contents), np.int64),
                    }
                )

    return texts.mapInArrow(encode, "content_digest binary, n_tokens long")


def _build_token_counter(
    file: TokenizerFile,
) -> Callable[[pa.StringArray], Sequence[int]]:
    """Our own encoder gives the library's ids several times as fast, so it is used for the files that it supports."""
    if is_supported(file):
        encoder = Encoder(file)
        return lambda texts: encoder.encode(texts).value_lengths().to_numpy()
    if file.library == "sentencepiece":
        pieces = SentencePieceProcessor(model_proto=file.content)
        return lambda texts: [len(pieces.encode(text)) for text in texts.to_pylist()]
    tokenizer = Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False))
        for text in texts.to_pylist()
    ]
