"""Test that passage search optimizations skip work without losing matches. All data is synthetic."""

from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcarbon.llm import chaining, extension, passages, screening, seeding
from gridcarbon.llm.extension import Rule
from gridcarbon.llm.pooling import KeyGroups

MATCH_RULE = Rule.of(50, 0.8)


def generate_word_hashes(*shape):
    return np.random.default_rng(0).integers(1, 1 << 32, shape, np.uint32)


def clusters(texts_by_seed, batch_rows=97):
    """Build Arrow batches of seed occurrences at word 10, each both a query and a candidate source."""
    rows = [
        {
            "seed": seed,
            "part": 0,
            "doc_id": doc_id,
            "start": 0,
            "words": words.tobytes(),
            "places": seeding.PLACE.pack(10, 0, len(words), True, False),
            "is_open": True,
            "is_holder": True,
        }
        for seed, texts in enumerate(texts_by_seed)
        for doc_id, words in enumerate(texts)
    ]
    return pa.Table.from_pylist(rows).to_batches(batch_rows)


def find_passages(batches):
    return list(
        extension.extend_seeds(
            passages._build_extension_tasks(batches, MATCH_RULE), MATCH_RULE
        )
    )


def test_candidates_with_short_overlap_skip_per_row_processing(monkeypatch):
    monkeypatch.setattr(
        passages, "Holders", lambda *_: pytest.fail("handled one by one")
    )
    texts = generate_word_hashes(5, 200, 130)
    texts[:, :, 10:35] = texts[:, :1, 10:35]
    assert find_passages(clusters(texts)) == []


def test_alignments_are_batched_across_seeds(monkeypatch):
    calls, original_extend = [], extension._extend
    monkeypatch.setattr(
        extension, "_extend", lambda *args: calls.append(1) or original_extend(*args)
    )
    texts = generate_word_hashes(40, 2, 130)
    for end, (source, copy) in enumerate(texts, 60):
        copy[10:end] = source[10:end]
    expected = [[1, 0, 10, end, 10, end, 1.0, 10, 10] for end in range(60, 100)]
    assert find_passages(clusters(texts)) == expected
    assert len(calls) == 1


@pytest.mark.parametrize("n_words, n_different", [(60, 8), (300, 60)])
def test_screening_keeps_all_pairs_meeting_overlap_thresholds(n_words, n_different):
    rng = np.random.default_rng(1)
    vocabulary = generate_word_hashes(n_different)
    texts_by_seed = [rng.choice(vocabulary, (n, n_words)) for n in (1, 2, 150, 9, 65)]
    screened = pa.Table.from_batches(
        screening.screen_candidates(clusters(texts_by_seed), MATCH_RULE)
    ).to_pylist()
    query_keys = {(row["seed"], row["doc_id"]) for row in screened if row["is_open"]}
    source_keys = {(row["seed"], row["doc_id"]) for row in screened if row["is_holder"]}
    expected_pairs = []
    for seed, texts in enumerate(texts_by_seed):
        word_counts = [Counter(text) for text in texts.tolist()]
        bigram_counts = [Counter(pairwise(text)) for text in texts.tolist()]
        expected_pairs += [
            ((seed, i), (seed, j))
            for i, j in combinations(range(len(texts)), 2)
            if (bigram_counts[i] & bigram_counts[j]).total() >= MATCH_RULE.min_pairs
            and (word_counts[i] & word_counts[j]).total() >= MATCH_RULE.min_equal
        ]
    assert expected_pairs and len(query_keys) < sum(
        len(texts) - 1 for texts in texts_by_seed
    )
    assert all(
        earlier in source_keys and later in query_keys
        for earlier, later in expected_pairs
    )


@pytest.mark.parametrize("batch_rows", [1, 8, 1000])
def test_finds_passages_across_block_boundaries(monkeypatch, batch_rows):
    monkeypatch.setattr(screening, "_BLOCK_ROWS", 8)
    counts = [2, 7, 8, 9, 3, 16, 30, 2, 2, 11]
    texts_by_seed = [generate_word_hashes(count, 70) for count in counts]
    for texts in texts_by_seed:
        texts[-1, 10:60] = texts[0, 10:60]
    expected = [[count - 1, 0, 10, 60, 10, 60, 1.0, 10, 10] for count in counts]
    assert find_passages(clusters(texts_by_seed, batch_rows)) == expected


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(*[st.integers(0, 300)] * 2, st.sampled_from([5, 50])), min_size=1
    )
)
def test_longest_span_is_upper_bound_on_chain_length(seeds):
    spans = seeding._longest_spans(np.array(seeds * 2), np.array([0, len(seeds)]), 50)
    max_chain_length = max(
        chain[-1].x_end - chain[0].x for chain in chaining.build_chains(seeds, 50)
    )
    assert spans[0] == spans[1] >= max_chain_length


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(0, 9) | st.integers(0, 2**64 - 1), st.integers(0, 2))
    )
)
def test_distinct_64_bit_keys_get_separate_groups(items):
    keys, values = np.array(items, np.uint64).reshape(-1, 2).T
    groups = KeyGroups(keys)
    distinct_keys = sorted(set(keys.tolist()))
    assert groups.keys.tolist() == distinct_keys
    assert groups.spread(groups.keys).tolist() == keys.tolist()
    assert groups.varies(values).tolist() == [
        len({*values[keys == key]}) > 1 for key in distinct_keys
    ]


def test_distant_seeds_are_not_chained(monkeypatch):
    monkeypatch.setattr(seeding, "pair_chains", lambda *_: pytest.fail("chained"))
    source, copy = generate_word_hashes(2, 200)
    copy[:5], copy[-5:] = source[:5], source[-5:]
    words = [source.tobytes(), copy.tobytes()]
    texts = pa.table({"doc_id": [1, 2], "words": words, "shared": [b"\1" * 200] * 2})
    query = seeding.FirstOccurrenceChainsQuery(
        texts, MATCH_RULE, [seeding.SeedShape(5, 1)]
    )
    answers = query.answers(*query.facts())
    assert query.result(*map(query.seeds.spread, answers)) == []
