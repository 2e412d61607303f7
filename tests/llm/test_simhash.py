import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from gridcarbon.llm import golay, queries, simhash
from tests.llm.support import (
    assert_columns_pass_through,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import rows_of


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), seed=42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_golay_code_is_perfect():
    counts_per_codeword = sum(
        np.bincount(golay.decode(words), minlength=4096)
        for words in np.split(np.arange(1 << 23, dtype=np.int32), 64)
    )
    assert counts_per_codeword.tolist() == [2048] * 4096


def test_words_within_two_bits_share_one_of_at_most_six_keys():
    error_masks = np.array(
        [0, *(1 << a | 1 << b for a in range(23) for b in range(a + 1))]
    )
    for word in np.random.default_rng(0).integers(1 << 23, size=100):
        word_indices, keys = golay.nearby_codeword_indices(word ^ error_masks)
        assert set(np.bincount(word_indices)) <= {1, 6}
        assert len(set(word_indices[np.isin(keys, keys[word_indices == 0])])) == len(
            error_masks
        )


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(2, 16), (2, 10**6), (2, 1), (1, 3)]
)
def test_close_pairs_yield_same_components_as_brute_force(
    spark, monkeypatch, max_distance, bucket_limit
):
    monkeypatch.setattr(simhash, "BUCKET_LIMIT", bucket_limit)
    rng = random.Random(bucket_limit)
    centres = [rng.getrandbits(64) for _ in range(60)] + [0] * 80
    noisy_values = (
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for centre in centres * 6
    )
    fingerprints = sorted({(value + 2**63) % 2**64 - 2**63 for value in noisy_values})
    fingerprints_df = table(spark, "fingerprint long", zip(fingerprints))
    edges = simhash.find_close_pairs(fingerprints_df, max_distance).collect()
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close_pairs)


def test_sample_groups_match_brute_force(spark, small_data):
    docs = queries.read_table(spark, small_data, "documents").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in docs}
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    groups = reference_connected_components(fingerprints, close_pairs)
    assert close_pairs
    assert rows_of(queries.simhash_groups(spark, small_data)) == Counter(
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    )


def test_handles_edge_case_rows_and_skewed_group(spark, nothing_is_small):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(20, "copied")) for n in range(150, 99, -1)),
    ]
    results = simhash.find_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected_groups = {1: 0, 2: 0, **dict.fromkeys(range(100, 151), 100)}
    assert Counter(
        (row[0], row.fingerprint % 2**64, row[2]) for row in results
    ) == Counter(
        (doc_id, reference_fingerprint(text), expected_groups.get(doc_id, doc_id))
        for doc_id, text in rows
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [*make_edge_case_rows(), (None, "ONE"), (-5, "two\twords")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [-5, 0, 3, 4, 5, 6, 7, None]
    )
    assert_columns_pass_through(deduplicated_df, docs)


def test_empty_input_yields_no_groups(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).count() == 0
