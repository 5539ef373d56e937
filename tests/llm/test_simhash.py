from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from cartmill.llm import queries
from cartmill.llm.components import add_component_min_label
from cartmill.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    find_hamming_links,
    find_simhash_components,
)
from cartmill.runtime import create_local_dataframe
from tests.llm.support import (
    find_connected_components,
    make_documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)
from tests.support.checks import read_rows, collect_tuples

LONG_TEXT = prose(70_000)
ROWS = [
    (9, LONG_TEXT),
    (4, LONG_TEXT + " and one more"),
    (3, None),
    (2, " \n"),
    (5, "Two WORDS"),
    (5, "Two WORDS"),
    (6, "two\twords "),
    (7, "É b c d"),
    (None, "é b c d"),
    (None, "alone"),
    (8, "alone"),
]


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def cluster_by_brute_force(rows: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    labels = find_connected_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    ids = [doc_id for doc_id, _ in rows]
    min_id_by_label = dict(
        sorted(
            (
                (label, doc_id)
                for label, doc_id in zip(labels, ids, strict=True)
                if doc_id is not None
            ),
            reverse=True,
        )
    )
    return list(zip(ids, fingerprints, map(min_id_by_label.get, labels), strict=True))


def test_sample_clusters_match_brute_force(spark, sample_dir):
    expected = cluster_by_brute_force(
        [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    )
    assert sorted(collect_tuples(queries.simhash_groups(spark, sample_dir))) == sorted(
        (doc_id, f"{bits:016x}", component) for doc_id, bits, component in expected
    )


def test_handles_edge_case_rows(spark):
    actual = collect_tuples(
        find_simhash_components(
            with_conflicting_columns(make_documents(spark, ROWS), "component_id")
        )
    )
    assert Counter(
        (doc_id, bits % 2**64, component) for doc_id, bits, component in actual
    ) == Counter(cluster_by_brute_force(ROWS))


def test_keeps_one_row_per_cluster(spark, as_if_huge):
    docs = with_conflicting_columns(make_documents(spark, ROWS))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [2, 4, 5, 7, 8, None]
    )


def test_uses_broadcast_anti_join_when_duplicates_are_rare(spark):
    rows = [(doc_id, prose(30, doc_id)) for doc_id in range(20)]
    deduplicated = drop_near_duplicates(
        make_documents(spark, [*rows, rows[0], (20, rows[1][1]), (None, rows[2][1])])
    )
    assert sorted(collect_tuples(deduplicated.select("doc_id", "text"))) == rows
    assert re.search("BroadcastHashJoin.*LeftAnti", get_executed_plan(deduplicated))


def test_handles_empty_input(spark):
    assert find_simhash_components(make_documents(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("max_distance", range(8))
def test_segment_ring_filter_has_no_false_negatives(max_distance):
    ring = SegmentRing(max_distance)
    rng = random.Random(0)
    masks = ring.chain_masks()
    for _ in range(500):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), max_distance))
        distances_by_start = (
            [(diff_bits & mask).bit_count() for mask in chains] for chains in masks
        )
        assert any(
            all(np.less_equal(distances, ring.budgets))
            for distances in distances_by_start
        )


@pytest.mark.parametrize("max_distance", [2, 3])
def test_oversized_buckets_preserve_connected_components(spark, max_distance):
    rng = random.Random(max_distance)
    base = rng.getrandbits(64)
    variable_bits = [*range(20), *range(56, 64)]
    fingerprints = sorted(
        {
            base ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(3, 6)))
            for _ in range(700)
        }
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = set(
        collect_tuples(
            find_hamming_links(
                create_local_dataframe(spark, zip(signed), "node long"),
                max_distance,
                bucket_limit=128,
            )
        )
    )

    expected = find_connected_components(
        len(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    symmetric_edges = edges | {edge[::-1] for edge in edges}
    assert (
        find_connected_components(
            len(fingerprints), lambda a, b: (signed[a], signed[b]) in symmetric_edges
        )
        == expected
    )
    assert 1 < len(set(expected)) < len(fingerprints) - 50


def test_labels_long_chain_and_star_components(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((900, leaf) for leaf in range(300, 600)),
        (1000, 1000),
    ]
    nodes = create_local_dataframe(
        spark,
        [(node, -node) for node in [*chain, *range(300, 600), 900, 1000]],
        "node long, label long",
    )
    labelled = add_component_min_label(
        nodes, create_local_dataframe(spark, edges, "node long, other long")
    )
    assert Counter(row.smallest for row in labelled.collect()) == {
        -199: 200,
        -900: 301,
        -1000: 1,
    }
