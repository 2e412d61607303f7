import random
import re
from collections import Counter

import pytest

from gridcarbon.llm import positional_index, queries
from gridcarbon.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    build_temp_index,
)
from gridcarbon.llm.positional_index import PositionalIndex
from tests.llm.support import (
    assert_columns_pass_through,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import rows_of


def terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def occurrences(words, phrase, slop):
    for start, word in enumerate(words):
        window = enumerate(words[start : start + len(phrase) + slop], start + 1)
        ends = [
            next((end for end, token in window if token == term), None)
            for term in phrase
        ]
        if phrase and word == phrase[0] and ends[-1]:
            yield start, ends[-1]


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 2000), (2, 1 << 20)])
def test_index_search_matches_full_scan(
    spark, tmp_path, monkeypatch, slop, block_bytes
):
    monkeypatch.setattr(positional_index, "PHRASE_BLOCK_BYTES", block_bytes)
    rng = random.Random(slop)
    texts = [rng.choices("aaabbcde", k=rng.randrange(40)) for _ in range(80)]
    phrases = [rng.choices("aabbcdez", k=rng.randrange(6)) for _ in range(70)]
    index = PositionalIndex(spark, str(tmp_path / "index"))
    index.build(documents(spark, enumerate(map(" ".join, texts))), segment_bytes=400)

    phrases_df = table(spark, "phrase_id long, terms array<string>", enumerate(phrases))
    assert rows_of(
        index.search(phrases_df, slop), "doc_id", "phrase_id", "start", "end"
    ) == Counter(
        (doc_id, phrase_id, *span)
        for doc_id, words in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for span in occurrences(words, phrase, slop)
    )


def test_sample_contamination_matches_reference_sql(spark, medium_data, sample_sql):
    expected = sample_sql(queries.BENCHMARK_CONTAMINATION_SQL)
    assert any(row[-1] for row in expected)
    assert rows_of(queries.benchmark_contamination(spark, medium_data)) == Counter(
        expected
    )


def test_contamination_thresholds_and_edge_cases(spark, nothing_is_small):
    item = generate_text(20, "item").split()
    overlap_12 = " ".join(item[3:15])
    overlap_13 = ", ".join(item[3:16]).upper()
    boundary_cases = {
        (20, f"{overlap_12} x"): (0, (), False),
        (21, f"{overlap_13}{' x' * 247}"): (13, (9, 10), True),
        (22, f"{overlap_13}{' x' * 248}"): (13, (9, 10), False),
        (23, f"{' '.join(item)} x {overlap_13} two words"): (35, (7, 9, 10), True),
        (24, " ".join(item[:7])): (0, (), False),
        (25, " ".join(item[7:19])): (0, (), False),
    }
    expected = {
        (3, "one"): (1, (), True),
        (4, "Two Words"): (2, (7,), True),
        **boundary_cases,
    }
    items = [(9, " ".join(item))] * 2 + [
        (10, " ".join(item)),
        (7, "two-WORDS"),
        (None, "One"),
    ]
    items += [(1, None), (2, "?!")]
    rows = [*make_edge_case_rows(), *boundary_cases]
    index = build_temp_index(
        with_conflicting_columns(documents(spark, rows)).coalesce(1)
    )
    report = measure_contamination(
        index, with_conflicting_columns(benchmark(spark, items))
    ).collect()
    assert Counter(
        (*row[:3], tuple(row.item_ids), row[4]) for row in report
    ) == Counter(
        (row[0], len(terms(row[1])), *expected.get(row, (0, (), False))) for row in rows
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    clean_df = drop_contaminated(
        docs, benchmark(spark, [(1, "two words"), (2, generate_text(30, "no id"))])
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [0, 1, 2, 3, 3, 5, 6, 7]
    assert_columns_pass_through(clean_df, docs)


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a"), (2, None)], [])]
)
def test_empty_corpus_or_benchmark_has_no_hits(spark, docs, items):
    report = measure_contamination(
        build_temp_index(documents(spark, docs)), benchmark(spark, items)
    )
    assert [row.n_hit for row in report.collect()] == [0] * len(docs)
