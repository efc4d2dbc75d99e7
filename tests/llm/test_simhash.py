import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from spendloom.llm import golay, queries
from spendloom.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import make_edge_case_rows, documents, generate_prose


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def close(a: int, b: int, max_distance: int = 3) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= max_distance


def test_nearest_codeword_is_within_hamming_distance_three():
    words = np.random.default_rng(0).integers(2**23, size=5000)
    message_bits = golay.nearby_codeword_indices(words)[:, 0] << golay.CHECK_BITS
    assert (
        np.bitwise_count(
            words ^ message_bits ^ golay.compute_syndromes(message_bits)
        ).max()
        == 3
    )


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_hamming_distance_share_bucket_key(distance):
    rng = np.random.default_rng(distance)
    if distance <= 3:
        bit_flips = [
            bits for n in range(distance + 1) for bits in combinations(range(64), n)
        ]
    else:
        bit_flips = [
            rng.choice(64, distance, replace=False).tolist() for _ in range(20_000)
        ]
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    fingerprints = rng.integers(-(2**63), 2**63, len(masks))
    has_shared_key = np.zeros(len(masks), bool)
    for original, flipped in zip(
        golay.fuzzy_keys(fingerprints, distance),
        golay.fuzzy_keys(fingerprints ^ masks, distance),
    ):
        composite_keys = [
            keys * len(masks) + indices for keys, indices in (original, flipped)
        ]
        has_shared_key[original[1][np.isin(*composite_keys)]] = True
    assert has_shared_key.all()


def test_skewed_bucket_components_match_all_pairs_comparison(spark):
    rng = np.random.default_rng(0)
    variable_bits = 1 << rng.choice(64, 30, replace=False)
    cluster = [
        -77 ^ int(np.bitwise_or.reduce(rng.choice(variable_bits, 6)))
        for _ in range(500)
    ]
    chain = [(1 << 3 * i) - 1 for i in range(21)]
    nodes = sorted({*cluster, *chain, *rng.integers(2**63, size=200).tolist()})
    fingerprints_df = spark.createDataFrame(
        [(node,) for node in nodes], "fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, piece_size=16).collect()
    expected = reference_connected_components(
        nodes, (pair for pair in combinations(nodes, 2) if close(*pair))
    )
    assert reference_connected_components(nodes, edges) == expected
    assert 200 < len(set(expected.values())) < len(nodes) - 50


def test_groups_edge_case_rows(spark):
    rows = make_edge_case_rows()
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    expected = [
        (doc_id, reference_simhash(text), 0 if doc_id in (1, 2) else doc_id)
        for doc_id, text in rows
    ]
    assert sorted(((a, b % 2**64, c) for a, b, c in actual), key=str) == sorted(
        expected, key=str
    )
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_prose(1, 5000)
    rows = [
        (9, text),
        (4, f"{text.upper()} x"),
        (7, text),
        (5, "a b"),
        (5, "a b"),
        (None, "c d"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == [
        rows[1],
        rows[3],
        rows[5],
    ]


def test_near_duplicates_query_matches_brute_force(spark, small_data):
    docs = queries.read_table(spark, small_data, "documents").collect()
    fingerprints = {doc.doc_id: reference_simhash(doc.text) for doc in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if close(fingerprints[a], fingerprints[b])
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_connected_components(
            fingerprints, edges
        ).items()
    ]
    actual = queries.near_duplicates(spark, small_data).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
