from __future__ import annotations

import hashlib
import itertools
import json
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cartmill.llm import queries
from cartmill.llm.bpe import Encoder, decode_ids, encode_texts
from cartmill.llm.bpe_merges import MergeVocabulary
from cartmill.llm.tokenizer_file import TokenizerFile
from cartmill.runtime import create_local_dataframe
from tests.llm.support import (
    make_documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)
from tests.support.checks import read_rows, collect_dicts, collect_tuples

# Synthetic edge cases: special tokens, unusual whitespace, combining marks, case mapping, non-Latin scripts, long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's THEY'RE we'll 'd ''s 1234 5.6",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext| </w> x</w>y",
    "é ́ İstanbul ΟΔΟΣ ǅ ﬁ Å 가",
    "no break wide\u0085next\x1cfile\x00nul​zero﻿",
    "日本語のテキスト 👩‍👩‍👧 ½ ٣ \U0001fae8",
    "two  spaces \n\n and\ttabs   ",
    "a" * 5001 + " " + "ab" * 3000 + " " + "!" * 999,
    prose(30_000),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request) -> tuple[TokenizerFile, Tokenizer, Encoder]:
    file = TokenizerFile.read(request.param)
    return file, Tokenizer.from_buffer(file.content), Encoder(file)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_edge_case_encoding_and_decoding_match_reference(spark, tokenizer):
    file, reference, _ = tokenizer
    encoded = encode_texts(
        make_documents(spark, enumerate(EDGE_CASE_TEXTS)),
        file,
        outputs=["n_tokens", "ids", "packed_ids"],
    )
    rows = collect_dicts(decode_ids(encoded, file, keep=encoded.columns))
    assert [row["doc_id"] for row in rows] == list(range(len(EDGE_CASE_TEXTS)))
    for row, text in zip(rows, EDGE_CASE_TEXTS, strict=True):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert (row["n_tokens"], row["ids"], row["packed_ids"]) == (
            len(ids),
            ids,
            pack_token_ids(ids),
        )
        assert row["decoded"] == reference.decode(ids, skip_special_tokens=False)
    assert "Exchange" not in get_executed_plan(encoded)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.text() | st.text("aeinst' \n.1é"))
def test_arbitrary_text_encoding_matches_reference(tokenizer, text):
    _, reference, encoder = tokenizer
    assert encoder.encode(pa.array([text])).to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids
    ]


def test_common_character_splitting_matches_reference(tokenizer):
    _, reference, encoder = tokenizer
    texts = [f"a{char}{char}'s 1{char}. {char}" for char in map(chr, range(0x2100))]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in reference.encode_batch(texts)
    ]


@pytest.mark.parametrize("seed", range(8))
def test_random_merges_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) <= 6:
            tokens.append("".join(pair))
            merges.append(pair)
    vocab = {
        token: token_id
        for token_id, token in enumerate(
            [*pre_tokenizers.ByteLevel.alphabet(), *tokens[2:]]
        )
    }
    reference = models.BPE(vocab, merges)
    merge_vocab = MergeVocabulary({"vocab": vocab, "merges": merges})
    words = pa.array(map("".join, itertools.product("ab", repeat=10)), pa.binary())
    for batch in (words, words[::5]):
        expected = [
            [token.id for token in reference.tokenize(word.decode())]
            for word in batch.to_pylist()
        ]
        assert merge_vocab.encode(batch).to_pylist() == expected


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    file = TokenizerFile.read(queries.TOKENIZER)
    docs = with_conflicting_columns(
        make_documents(spark, [(1, "a b"), (1, "a b"), (None, "c")]), "n_tokens", "ids"
    )
    token_counts = encode_texts(
        docs, file, keep=["doc_id", "size", "n_tokens"], outputs=["n_tokens"]
    )
    assert collect_tuples(token_counts) == [
        (1, "theirs", 2),
        (1, "theirs", 2),
        (None, "theirs", 1),
    ]
    assert encode_texts(make_documents(spark, []), file).collect() == []


def test_unknown_ids_are_skipped(spark):
    rows = [(1, None), (2, [320, None, -4, 10**6, 49407]), (3, [321])]
    token_ids = create_local_dataframe(spark, rows, "doc_id long, ids array<int>")
    decoded = decode_ids(token_ids.coalesce(1), TokenizerFile.read(queries.TOKENIZER))
    assert collect_tuples(decoded) == [
        (1, ""),
        (2, "a</w> <|endoftext|>"),
        (3, "b</w>"),
    ]


def test_rejects_unsupported_tokenizers(spark):
    spec = json.loads(TokenizerFile.read(queries.TOKENIZER).content)
    spec["model"]["dropout"] = 0.1
    for file in (
        TokenizerFile("tokenizers", json.dumps(spec).encode()),
        TokenizerFile.read("piece_bpe_32k.model"),
    ):
        with pytest.raises(ValueError):
            encode_texts(make_documents(spark, []), file)


def test_sample_digests_match_reference(spark, sample_dir):
    reference = Tokenizer.from_buffer(TokenizerFile.read(queries.TOKENIZER).content)
    docs = read_rows(sample_dir, "documents")
    expected = []
    for doc, encoding in zip(
        docs, reference.encode_batch([doc["text"] or "" for doc in docs]), strict=True
    ):
        payloads = (
            pack_token_ids(encoding.ids),
            reference.decode(encoding.ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(encoding),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(collect_tuples(queries.bpe_round_trip(spark, sample_dir))) == sorted(
        expected
    )
