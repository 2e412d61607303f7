import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcarbon.llm import chaining, extension, passages, queries, seeding
from gridcarbon.llm.chaining import AlignedRun
from gridcarbon.llm.extension import Holders, SeedOccurrence, Rule
from gridcarbon.llm.passages import remove_passages, find_repeated_passages
from tests.llm.support import (
    assert_columns_pass_through,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of


def edit_distance(left, right):
    row = range(len(right) + 1)
    for x, left_word in enumerate(left, 1):
        prev_row, row = row, [x]
        for y, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[y] + (left_word != right_word),
                    prev_row[y + 1] + 1,
                    row[y] + 1,
                )
            )
    return row[-1]


def make_unique_words(n_words, prefix):
    return [f"{prefix}w{n}" for n in range(n_words)]


def make_padded_document(doc_id, words):
    """Return a (doc_id, text) row with `words` at position 30, padded with words unique to the document."""
    padding = make_unique_words(60, doc_id)
    return doc_id, " ".join([*padding[:30], *words, *padding[30:]])


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.builds(
            AlignedRun, st.integers(0, 150), st.integers(0, 150), st.integers(1, 12)
        )
    )
)
def test_chain_scores_match_quadratic_reference(anchors):
    anchors, best_scores = sorted(anchors), []
    for anchor in anchors:
        predecessor_scores = [
            score - chaining.GAP_COST * (anchor.x - prev.x_end + anchor.y - prev.y_end)
            for prev, score in zip(anchors, best_scores, strict=False)
            if prev.x_end <= anchor.x and prev.y_end <= anchor.y
        ]
        best_scores.append(anchor.length + max([0, *predecessor_scores]))
    assert [
        score for score, _ in chaining.compute_chain_scores(anchors)
    ] == pytest.approx(best_scores)


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_gap_alignment_minimizes_edit_distance(query_gap, source_gap):
    query = np.array([8, *query_gap, 9])
    source = np.array([8, *source_gap, 9])
    runs = chaining.align(
        query,
        source,
        [AlignedRun(0, 0, 1), AlignedRun(len(query_gap) + 1, len(source_gap) + 1, 1)],
    )
    gaps = [
        (next_run.x - run.x_end, next_run.y - run.y_end)
        for run, next_run in pairwise(runs)
    ]
    assert all(
        (query[run.x : run.x_end] == source[run.y : run.y_end]).all() for run in runs
    )
    assert min(map(min, gaps)) >= 0
    assert sum(map(max, gaps)) == edit_distance(query_gap, source_gap)


def test_finds_exact_passage_adjacent_to_long_gap():
    runs = [AlignedRun(0, 0, 20), AlignedRun(60, 60, 55), AlignedRun(155, 155, 45)]
    assert list(chaining.find_similar_segments(runs, 50, 0.8)) == [
        (runs[1], runs[1], 1.0)
    ]


def test_reports_exact_bounds_of_injected_passages(spark):
    exact, short, original = (make_unique_words(n, f"p{n}") for n in (50, 49, 200))
    first = make_unique_words(60, "first")
    second = make_unique_words(70, "second")
    edited = [
        *original[:40],
        "new",
        "new",
        *original[40:90],
        *original[93:150],
        "other",
        *original[151:],
    ]
    garbled = [word if n % 3 else "garbled" for n, word in enumerate(original)]
    texts = [
        exact,
        [word.upper() for word in exact],
        short,
        short,
        original,
        edited,
        garbled,
    ]
    texts += [first + second, second + first, make_unique_words(80, "own") * 2]
    passages_df = find_repeated_passages(
        documents(spark, [make_padded_document(*row) for row in enumerate(texts)])
    )
    assert rows_of(passages_df) == Counter(
        [
            (1, 0, 30, 80, 30, 80, 1.0),
            (5, 4, 30, 229, 30, 230, 196 / 202),
            (8, 7, 30, 100, 90, 160, 1.0),
            (8, 7, 100, 160, 30, 90, 1.0),
        ]
    )


def test_finds_passage_when_all_short_seeds_occur_earlier(spark):
    passage = make_unique_words(65, "p")
    fragments = [passage[start : start + 24] for start in range(0, 50, 6)]
    rows = [
        make_padded_document(*row) for row in enumerate([*fragments, passage, passage])
    ]
    assert rows_of(find_repeated_passages(documents(spark, rows))) == {
        (10, 9, 30, 95, 30, 95, 1.0): 1
    }


def test_finds_shortest_passages_when_all_short_seeds_occur_earlier(spark):
    rows, expected = [], Counter()
    for length in range(50, 65):
        passage = make_unique_words(length, f"p{length}")
        fragments = [passage[start : start + 24] for start in range(0, 50, 6)]
        rows += [
            make_padded_document(*row)
            for row in enumerate([*fragments, passage, passage], len(rows))
        ]
        expected[
            len(rows) - 1, len(rows) - 2, 30, 30 + length, 30, 30 + length, 1.0
        ] = 1
    assert rows_of(find_repeated_passages(documents(spark, rows))) == expected


def test_finds_exact_duplicates_when_long_fragments_occur_earlier(spark):
    rows, expected = [], Counter()
    for length in range(50, 65):
        passage = make_unique_words(length, f"p{length}")
        fragments = [passage[start : start + 49] for start in range(length - 48)]
        rows += [make_padded_document(*row) for row in enumerate(fragments, len(rows))]
        first_id = len(rows)
        rows += [(first_id + offset, " ".join(passage)) for offset in range(3)]
        expected.update(
            (first_id + offset, first_id, 0, length, 0, length, 1.0)
            for offset in (1, 2)
        )
    assert rows_of(find_repeated_passages(documents(spark, rows))) == expected


def test_finds_passages_with_evenly_spaced_substitutions(spark):
    rows, expected = [], Counter()
    for step, length in [(5, 54), (6, 55), (7, 55), (5, 604)] * 5:
        passage = make_unique_words(length, f"p{len(rows)}")
        edited = [word if n % step else "other" for n, word in enumerate(passage, 1)]
        rows += [
            make_padded_document(*row)
            for row in enumerate([passage, edited], len(rows))
        ]
        bounds = 30, 30 + length, 30, 30 + length
        expected[
            len(rows) - 1, len(rows) - 2, *bounds, (length - length // step) / length
        ] = 1
    assert rows_of(find_repeated_passages(documents(spark, rows))) == expected


def test_finds_passage_with_tightly_clustered_seeds(spark):
    passage = make_unique_words(50, "p")
    at_threshold = [
        word if n < 10 or n % 4 != 2 else "other" for n, word in enumerate(passage)
    ]
    below_threshold = [
        word if n < 6 or n % 4 != 2 else "another" for n, word in enumerate(passage)
    ]
    rows = [
        make_padded_document(*row)
        for row in enumerate([passage, at_threshold, below_threshold])
    ]
    assert rows_of(find_repeated_passages(documents(spark, rows))) == {
        (1, 0, 30, 80, 30, 80, 0.8): 1
    }


@pytest.mark.parametrize("task_holders", [3, 10_000])
def test_matches_edited_passage_to_later_seed_occurrence(
    spark, monkeypatch, task_holders
):
    monkeypatch.setattr(passages, "_TASK_HOLDERS", task_holders)
    passage = make_unique_words(60, "p")
    edited = [word if n % 8 else "other" for n, word in enumerate(passage, 1)]
    fragments = [passage[start : start + 20] for start in range(0, 41, 2)]
    rows = [
        make_padded_document(*row) for row in enumerate([*fragments, passage, edited])
    ]
    passages_df = find_repeated_passages(documents(spark, rows))
    assert rows_of(passages_df) == {(22, 21, 30, 90, 30, 90, 53 / 60): 1}


def test_passage_does_not_extend_across_mismatches_to_spurious_match():
    source = np.arange(1, 71, dtype="<u4")
    query = source.copy()
    query[60:69] += 100
    candidates = Holders(Rule.of(50, 0.8))
    candidates.add(SeedOccurrence(1, 0, source.tobytes()))
    matches = candidates.passages(SeedOccurrence(2, 0, query.tobytes()), follows=False)
    assert list(matches) == [[2, 1, 0, 60, 0, 60, 1.0, 0, 0]]


def test_finds_periodic_text_when_shorter_run_occurs_earlier(spark):
    rows = [
        make_padded_document(n, ["la", "di"] * repeats)
        for n, repeats in enumerate([20, 25, 25])
    ]
    assert rows_of(find_repeated_passages(documents(spark, rows))) == {
        (2, 1, 30, 80, 30, 80, 1.0): 1
    }


def test_copies_of_frequent_passage_link_only_to_first_occurrence(
    spark, nothing_is_small
):
    rng = random.Random(0)
    passage = make_unique_words(150, "p")
    noisy_copies = [
        [word if rng.random() > 0.05 else f"x{n}" for word in passage]
        for n in range(300)
    ]
    docs = documents(
        spark,
        [make_padded_document(*row) for row in enumerate([passage, *noisy_copies])],
    )
    matches = rows_of(find_repeated_passages(docs.repartition(7)))
    assert {row[:2] for row in matches} == {(n, 0) for n in range(1, 301)}
    assert rows_of(find_repeated_passages(docs.coalesce(1))) == matches


def test_candidates_with_short_overlap_skip_word_level_comparison(monkeypatch):
    monkeypatch.setattr(
        Holders, "_most_surplus", lambda *_: pytest.fail("compared word by word")
    )
    texts = np.random.default_rng(0).integers(1, 1 << 32, (200, 130), np.uint32)
    texts[:, 60:73] = texts[0, 60:73]
    candidates = Holders(Rule.of(50, 0.8))
    for doc_id, words in enumerate(texts):
        seed = SeedOccurrence(doc_id, 60, words.tobytes())
        assert not list(candidates.passages(seed, follows=False))
        candidates.add(seed)


def test_extends_only_seeds_that_can_start_a_passage(spark, monkeypatch):
    recorded_seeds = set()
    original_extended = passages._extended

    def record_seeds(seeds, *args):
        recorded_seeds.update(rows_of(seeds, "doc_id", "x"))
        return original_extended(seeds, *args)

    monkeypatch.setattr(passages, "_extended", record_seeds)
    phrase = make_unique_words(9, "phrase")
    line = make_unique_words(20, "line")
    rows = [
        make_padded_document(*row) for row in enumerate([phrase, phrase, line, line])
    ]
    assert find_repeated_passages(documents(spark, rows)).count() == 0
    assert recorded_seeds == {(2, 30), (3, 30)}


def test_multi_pass_search_finds_all_passages(spark, monkeypatch):
    monkeypatch.setattr(passages, "_PASS_BYTES_PER_BLOCK", 2000)
    rows, expected = [], Counter()
    for first_id in range(0, 12, 2):
        passage = make_unique_words(54, f"p{first_id}")
        edited = [word if n % 5 else "other" for n, word in enumerate(passage, 1)]
        rows += [
            make_padded_document(*row) for row in enumerate([passage, edited], first_id)
        ]
        expected[first_id + 1, first_id, 30, 84, 30, 84, 44 / 54] = 1
    assert rows_of(find_repeated_passages(documents(spark, rows))) == expected


@pytest.mark.parametrize("period", [1, 20, 30, 70, 400])
def test_merging_adjacent_anchors_preserves_chains(period):
    seeds = [[x, x % period, 50] for x in range(400)]
    merged = seeding._merge_adjacent_anchors(np.array(seeds)).tolist()
    assert list(chaining.build_chains(merged, 50)) == list(
        chaining.build_chains(seeds, 50)
    )


def test_finds_passage_with_minimum_shared_ngrams(spark):
    source = make_unique_words(40, "p")
    fragments = [
        source[start:end] for start, end in pairwise([0, 3, 6, *range(9, 38, 4), 40])
    ]
    with_insertions = " added ".join(map(" ".join, fragments))
    passages_df = find_repeated_passages(
        documents(spark, [(-1, " ".join(source)), (0, with_insertions)])
    )
    assert rows_of(passages_df) == {(0, -1, 0, 50, 0, 40, 0.8): 1}


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 3), max_size=125), st.integers(0, 1000))
def test_lcs_bound_never_underestimates_alignment_score(words, seed):
    rule = Rule.of(50, 0.8)
    query = np.array(words, np.uint32)
    sources = np.random.default_rng(seed).integers(1, 4, (3, rule.reach), np.uint32)
    scores = extension._extend(query, sources, rule).scores
    (bound,) = extension._lcs_upper_bound(query, sources, rule)
    is_aligned = scores > extension._NEVER // 2
    assert (bound >= scores // extension._score_scale(rule))[is_aligned].all()


def test_sample_passages_cover_all_repeated_50_grams(spark, medium_data, sample_sql):
    texts = sample_sql("SELECT doc_id, text FROM documents ORDER BY 1")
    words_by_doc = {doc_id: text.encode().lower().split() for doc_id, text in texts}
    covered = defaultdict(set)
    for row in queries.repeated_passages(spark, medium_data).collect():
        covered[row.doc_id].update(range(row.start, row.end))
        passage = words_by_doc[row.doc_id][row.start : row.end]
        source = words_by_doc[row.source_doc_id][row.source_start : row.source_end]
        assert len(passage) >= 50 and row.similarity >= 0.8
        assert (Counter(passage) & Counter(source)).total() >= 0.8 * max(
            len(passage), len(source)
        )
    first_doc_by_ngram = {}
    for doc_id, words in words_by_doc.items():
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                < doc_id
            ):
                assert covered[doc_id].issuperset(range(start, start + 50))
    assert covered


def test_remove_passages_preserves_first_occurrences_and_edge_case_rows(spark):
    shared_text = generate_text(80, "shared")
    long_text = generate_text(60_000, "long")
    unchanged = [
        *make_edge_case_rows(),
        (10, shared_text),
        (None, shared_text),
        (11, "ha " * 5000),
    ]
    copies = [
        *[(12, f"é\t {shared_text}\n😀")] * 2,
        (13, f"{long_text} end"),
        (14, "so " + "ha " * 5000),
    ]
    docs = with_conflicting_columns(documents(spark, unchanged + copies))
    passages_df = find_repeated_passages(docs)
    assert passages_df.filter("doc_id = 14").count() <= 5000 / 50
    deduplicated_df = remove_passages(docs, passages_df)
    expected = [*unchanged, *[(12, "é\t 😀")] * 2, (13, "end"), (14, "so ")]
    assert rows_of(deduplicated_df, "doc_id", "text") == Counter(expected)
    assert_columns_pass_through(deduplicated_df, docs)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_yields_no_passages(spark, rows):
    assert find_repeated_passages(documents(spark, rows)).count() == 0
