"""Byte-pair encoding and decoding of full texts. See ``bpe_merges`` for the per-word dynamic programming algorithm."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from cartmill.llm.batches import BoundedCache, flat_map, cache_per_worker, slice_by_size
from cartmill.llm.bpe_merges import BYTE_OF_SYMBOL, MergeVocabulary
from cartmill.llm.expressions import sanitize_utf8
from cartmill.llm.tokenizer_file import WORD_PATTERN, TokenizerFile

OUTPUT_TYPES = {
    "n_tokens": "long",
    "ids": "array<int>",
    "packed_ids": "binary",
    "decoded": "string",
}

SLICE_BYTES = 2 << 20
_BEFORE_SPACE = re.compile(r"(?<=[!-~])(?= )")
# Matches anything outside the Latin and basic Cyrillic blocks and common punctuation. Those are already normalized,
# and their case and category are stable across Unicode versions, so they can skip the library's slow table lookups.
_NOT_PLAIN = r"[^\x00-\x{24F}\x{400}-\x{45F}\x{2010}-\x{2027}]"
# Prefix that distinguishes a special token from a word. This byte never occurs in valid UTF-8.
_SPECIAL = b"\xff"


def encode_texts(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    keep: Sequence[str] = ("doc_id",),
    outputs: Sequence[str] = ("n_tokens", "ids"),
) -> DataFrame:
    """Encode each ``text`` as the tokenizers library would, without adding special tokens, truncating or padding.

    Returns the ``keep`` columns and the requested ``outputs``, which replace columns of the same name: ``n_tokens``,
    ``ids``, ``packed_ids`` (little-endian 32-bit integers, as read by training data loaders) and ``decoded`` (the IDs
    decoded in the same pass). A null text is treated as empty and has no tokens. Each input row, including duplicates,
    yields one output row, with no shuffle. Raises ``ValueError`` if the tokenizer is not a plain byte-level BPE.
    """
    _check_supported(tokenizer)
    get_codec = cache_per_worker(
        docs.sparkSession, lambda: (Encoder(tokenizer), Decoder(tokenizer))
    )
    passthrough_cols = [name for name in keep if name not in outputs]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = get_codec()
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch.columns[-1]), SLICE_BYTES
            ):
                *columns, texts = batch[row_slice].columns
                ids = encoder.encode(texts)
                output_arrays = {
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "ids": ids,
                    "packed_ids": _pack_ids(ids),
                }
                columns += [
                    decoder.decode(ids) if name == "decoded" else output_arrays[name]
                    for name in outputs
                ]
                yield pa.record_batch(columns, names=[*passthrough_cols, *outputs])

    return docs.select(
        *passthrough_cols, sanitize_utf8("text").alias(outputs[0])
    ).mapInArrow(encode_batches, _schema(docs, passthrough_cols, outputs))


def decode_ids(
    encoded: DataFrame, tokenizer: TokenizerFile, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``ids`` into ``decoded``, including special tokens. Null lists and null or unknown IDs yield no text."""
    _check_supported(tokenizer)
    get_decoder = cache_per_worker(encoded.sparkSession, lambda: Decoder(tokenizer))
    passthrough_cols = [name for name in keep if name != "decoded"]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch.columns[-1].value_lengths(), SLICE_BYTES // 4
            ):
                *columns, ids = batch[row_slice].columns
                yield pa.record_batch(
                    [*columns, get_decoder().decode(ids)],
                    names=[*passthrough_cols, "decoded"],
                )

    ids_df = encoded.select(
        *passthrough_cols, coalesce("ids", array()).alias("decoded")
    )
    return ids_df.mapInArrow(
        decode_batches, _schema(encoded, passthrough_cols, ["decoded"])
    )


def _schema(
    df: DataFrame, passthrough_cols: Sequence[str], outputs: Sequence[str]
) -> StructType:
    output_fields = StructType.fromDDL(
        ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    )
    return StructType([*df.select(*passthrough_cols).schema, *output_fields])


def is_supported(tokenizer: TokenizerFile) -> bool:
    """Return whether this is a byte-level BPE with one of the two standard pre-tokenizers and no other options."""
    if tokenizer.library != "tokenizers":
        return False
    spec = json.loads(tokenizer.content)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    component_types = model["type"], pre_tokenizer.get(
        "pretokenizers", [pre_tokenizer]
    )[-1].get("type")
    preserves_spaces = (
        pre_tokenizer.get("use_regex")
        and not pre_tokenizer.get("add_prefix_space")
        and not spec["normalizer"]
    )
    unsupported_options = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[option]
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    unsupported_options += [
        token["normalized"] and spec["normalizer"] for token in spec["added_tokens"]
    ]
    return (
        component_types == ("BPE", "ByteLevel")
        and not any(unsupported_options)
        and (preserves_spaces or tokenizer.works_word_by_word())
    )


def _check_supported(tokenizer: TokenizerFile) -> None:
    if not is_supported(tokenizer):
        raise ValueError("The tokenizer is no plain byte-level BPE.")


def _build_tokenizer_without_model(spec: dict) -> Tokenizer:
    """Load just the normalizer, pre-tokenizer and decoder. Matching the library's output needs its Unicode tables."""
    empty_model = {
        "added_tokens": [],
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    return Tokenizer.from_str(json.dumps(spec | empty_model))


class Encoder:
    """Splits texts at whitespace that no token spans, then pre-tokenizes distinct chunks and encodes distinct words."""

    def __init__(self, tokenizer: TokenizerFile) -> None:
        spec = json.loads(tokenizer.content)
        pipeline = _build_tokenizer_without_model(spec)
        self._merges = MergeVocabulary(spec["model"])
        self._wordwise = tokenizer.works_word_by_word()
        self._normalize = (
            pipeline.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._split = pipeline.pre_tokenizer.pre_tokenize_str
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})").split
        self._words_by_library = BoundedCache(self._split_by_library, 100_000)
        self._has_shortcut = self._wordwise and self._split_by_library("A") == [b"a"]

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        if self._wordwise:
            chunks = pc.ascii_split_whitespace(texts)
        else:
            chunks = pa.array(
                [_BEFORE_SPACE.split(text) for text in texts.to_pylist()],
                pa.list_(pa.string()),
            )
        return flat_map(
            chunks,
            lambda distinct_chunks: flat_map(self._words(distinct_chunks), self._ids),
        )

    def _words(self, chunks: pa.StringArray) -> pa.ListArray:
        is_plain = (
            ~np.asarray(pc.match_substring_regex(chunks, _NOT_PLAIN))
            & self._has_shortcut
        )
        for special_token in self._special:
            is_plain &= ~np.asarray(pc.match_substring(chunks, special_token))
        fallback_words = [
            self._words_by_library[chunk]
            for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        words = pa.concat_arrays(
            [
                _split_plain(chunks.filter(is_plain)),
                pa.array(fallback_words, pa.list_(pa.binary())),
            ]
        )
        return words.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )

    def _split_by_library(self, chunk: str) -> list[bytes]:
        words = []
        for part in self._around_special(chunk):
            if part in self._special:
                words.append(_SPECIAL + part.encode())
            else:
                pre_tokens = self._split(self._normalize(part))
                words += [
                    word.translate(BYTE_OF_SYMBOL).encode("latin-1")
                    for word, _ in pre_tokens
                ]
        return words

    def _ids(self, words: pa.BinaryArray) -> pa.ListArray:
        special_tokens = pa.array(
            [_SPECIAL + token.encode() for token in self._special], pa.binary()
        )
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )
        indices = pc.coalesce(
            pc.index_in(words, special_tokens),
            np.arange(len(words), dtype=np.int32) + len(special_tokens),
        )
        return pa.concat_arrays([special_ids, self._merges.encode(words)]).take(indices)


def _split_plain(chunks: pa.StringArray) -> pa.ListArray:
    """Split all chunks into lowercase words in a single regex pass, using a newline to terminate each chunk."""
    lines = "\n".join([*chunks.to_numpy(zero_copy_only=False), ""]).lower()
    matches = pa.array(regex.findall(rf"\n|{WORD_PATTERN}", lines), pa.string())
    is_delimiter = np.asarray(pc.equal(matches, "\n"))
    offsets = np.concatenate([[0], np.cumsum(~is_delimiter)[is_delimiter]]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, matches.filter(~is_delimiter).cast(pa.binary())
    )


def _pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    offsets = ids.offsets.to_numpy() * 4
    values = ids.values.to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


class Decoder:
    def __init__(self, tokenizer: TokenizerFile) -> None:
        spec = json.loads(tokenizer.content)
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.string(),
        )
        self._to_text = _build_tokenizer_without_model(spec).decoder

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of IDs to text. If the tokenizer has no decoder, join the raw tokens with spaces."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        if tokens.null_count:
            offsets = offsets - np.searchsorted(
                np.flatnonzero(tokens.is_null()), offsets
            )
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        if self._to_text is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [self._to_text.decode(row) for row in token_lists.to_pylist()], pa.string()
        )
