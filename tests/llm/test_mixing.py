import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcarbon.llm import mixing, queries
from gridcarbon.llm.knapsack import allocate_budget
from tests.llm.support import (
    assert_columns_pass_through,
    documents,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from tests.support import rows_of


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((3, 1, 2))))
    targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weights[source] / sum(weights.values())
            for source in weights
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def sum_by_source(rows, value_fn):
    sums = defaultdict(int)
    for row in rows:
        sums[row.source] += value_fn(row)
    return sums


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 4), max_size=4),
    st.integers(0, 400),
)
def test_small_budget_allocation_is_optimal(counts_by_length, budget):
    lengths, counts = np.array(sorted(counts_by_length.items()), int).reshape(-1, 2).T
    allocation = allocate_budget(lengths, counts, budget, np.random.default_rng(0))
    candidates = product(*(range(count + 1) for count in counts))
    assert all(0 <= allocation) and all(allocation <= counts)
    assert abs(allocation @ lengths - budget) == min(
        abs(lengths @ candidate - budget) for candidate in candidates
    )


def test_large_budget_allocation_is_exact_and_unbiased_by_length():
    lengths = np.arange(1, 20_001)
    counts = 10**9 // lengths**2 + 1
    budget = int(lengths @ counts) * 3 // 10
    allocation = allocate_budget(lengths, counts, budget, np.random.default_rng(0))
    assert allocation @ lengths == budget
    for bucket in np.split(np.arange(20_000), 10):
        assert allocation[bucket].sum() / counts[bucket].sum() == pytest.approx(
            0.3, abs=0.01
        )


def test_sample_mix_minimizes_deviation_from_targets(spark, medium_data, sample_sql):
    rows = queries.source_mix(spark, medium_data).collect()
    texts = sample_sql("SELECT doc_id, text FROM documents")
    assert {row[:2] for row in rows} == {
        (doc_id, len(text.encode().split())) for doc_id, text in texts
    }
    sizes = sum_by_source(rows, lambda row: row.size)
    sampled_sizes = sum_by_source(rows, lambda row: row.taken)
    targets = reference_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
    reachable = dict.fromkeys(sizes, 1)
    for row in rows * 2:
        reachable[row.source] |= reachable[row.source] << row.size
    for source, target in targets.items():
        deviation = abs(sampled_sizes[source] - round(target))
        closer_totals = range(round(target) - deviation + 1, round(target) + deviation)
        assert not any(reachable[source] >> total & 1 for total in closer_totals)


def test_tie_breaking_depends_only_on_seed(spark):
    rng = random.Random(0)
    rows = [(n, "same five words in all", "hot") for n in range(3000)]
    sources = ["", "Z", "a", "é", "\uffff", "😀", None]
    rows += [(n, "w " * rng.randint(1, 30), sources[n % 7]) for n in range(3000, 6500)]
    docs = documents(spark, rows)
    weights = mixing.round_robin_weights(docs, (3, 1, 2))
    plan = mixing.plan_mix(docs, weights, 1.5).collect()
    targets = reference_targets(sum_by_source(plan, lambda row: row.size))
    sampled_sizes = sum_by_source(plan, lambda row: row.size * row.copies)
    assert all(
        abs(sampled_sizes[source] - target) <= 2.5 for source, target in targets.items()
    )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    reversed_docs = documents(other_session, rows[::-1])
    rerun_plan = mixing.plan_mix(
        reversed_docs, mixing.round_robin_weights(reversed_docs, (3, 1, 2)), 1.5
    )
    assert rows_of(rerun_plan) == Counter(plan)
    assert rows_of(mixing.plan_mix(docs, weights, 1.5, seed=1)) != Counter(plan)


def test_small_source_is_upsampled_unevenly_to_reach_target(spark):
    docs = documents(
        spark, [(1, "w " * 300), (2, "w " * 100), (3, "w " * 200, "unweighted")]
    )
    weights = table(
        spark, "source string, weight double", [("s", 1.0), ("absent", 5.0)]
    )
    plan = mixing.plan_mix(docs, weights).select("doc_id", "target", "copies")
    assert rows_of(plan) == Counter([(1, 600, 2), (2, 600, 0), (3, 0, 0)])


def test_mix_matches_planned_copies_for_edge_case_rows(spark):
    rows = [
        (*row, source)
        for row, source in zip(make_edge_case_rows(), cycle(["a", None, "b"]))
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (9, None, "wordless")]))
    weights = mixing.round_robin_weights(docs, (3, 1, 2))
    plan = mixing.plan_mix(docs, weights, 1.5).collect()
    mixed_df = mixing.mix(docs, weights, 1.5)
    assert len(plan) == len(rows) + 1
    assert not any(row.copies for row in plan if not row.size)
    planned_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
    assert_columns_pass_through(mixed_df, docs)


def test_empty_input_yields_empty_plan(spark):
    docs = documents(spark, [])
    assert mixing.plan_mix(docs, mixing.round_robin_weights(docs, [1])).count() == 0
