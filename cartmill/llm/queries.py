"""Jobs that run the corpus operators on a directory of tables. Each job takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from cartmill.llm.bpe import encode_texts
from cartmill.llm.collisions import find_embedding_components
from cartmill.llm.curriculum import (
    build_round_robin_schedule,
    plan_curriculum,
    build_training_order,
)
from cartmill.llm.expressions import word_count
from cartmill.llm.html_consensus import extract_articles
from cartmill.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from cartmill.llm.simhash import find_simhash_components
from cartmill.llm.tables import read_table
from cartmill.llm.threshold_search import top_k_inner_product
from cartmill.llm.token_counts import count_tokens
from cartmill.llm.tokenizer_file import TokenizerFile
from cartmill.llm.toxicity import ToxicityModel, fit_toxicity
from cartmill.runtime import checkpoint_dataframe, new_scratch_path

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
# Source weights at the start, middle and end of training (means 5, 2 and 1). Low-weight sources ramp up at the end.
WEIGHT_CURVES = ((6, 5.5, 3), (1.5, 1.75, 3), (0.5, 0.75, 2))
MAX_EPOCHS = 3
TOXICITY_THRESHOLD = 0.5


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the training schedule, ordered by first use."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = checkpoint_dataframe(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    plan = plan_curriculum(
        doc_sizes,
        build_round_robin_schedule(doc_sizes, WEIGHT_CURVES),
        col("size"),
        max_epochs=MAX_EPOCHS,
    )
    first_epoch = build_training_order(plan, keep_undrawn=True).filter(
        coalesce("epoch", lit(0)) == 0
    )
    return first_epoch.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "position",
        "positions",
    )


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_inner_product(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10, scale=1024
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return token_digests(read_table(spark, data_dir, "documents"))


def token_digests(docs: DataFrame, *extra_outputs: str) -> DataFrame:
    outputs = ["n_tokens", "packed_ids", "decoded", *extra_outputs]
    return encode_texts(docs, TokenizerFile.read(TOKENIZER), outputs=outputs).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        *extra_outputs,
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context limit. Uses a new, empty cache by default."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs,
        TokenizerFile.read(TOKENIZER),
        cache_dir or new_scratch_path(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_simhash_components(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.95, its group, and whether deduplication keeps it."""
    return find_embedding_components(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted class, and whether it was held out from training."""
    scored = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of known-pattern matches, all spans, and their value spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column, start_field: str = "start") -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(
                    ":", span["kind"], span[start_field], span["end"]
                ),
            ),
            ",",
        )

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        format_spans(col("secrets"), "value_start").alias("value_spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
