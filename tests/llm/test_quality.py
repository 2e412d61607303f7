import random
import re
from collections import Counter

from gridcarbon.llm import quality, queries
from tests.llm.support import (
    assert_columns_pass_through,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, get_physical_plan, rows_of

SIGNAL_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_signals(text):
    tokenize = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = tokenize(text)
    lines = [line for line in text.split("\n") if tokenize(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "a\n", "é$ ", "\n", " \r"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 70))) for n in range(100, 400)
    ] + make_edge_case_rows()
    report = quality.quality_report(with_conflicting_columns(documents(spark, rows)))
    expected = Counter(
        (doc_id, *reference_signals(text or "")) for doc_id, text in rows
    )
    assert rows_of(report, "doc_id", *SIGNAL_COLUMNS) == expected


def test_each_rule_rejects_only_its_target_defect(spark):
    words = generate_text(120, "clean").split()
    lines = [" ".join(words[start : start + 12]) for start in range(0, 120, 12)]
    invalid_by_rule = {
        "too_short": " ".join(words[:9]),
        "repetitive": " ".join(words[:44] + words[:5]),
        "odd_word_length": " ".join(word * 4 for word in words[:40]),
        "many_symbols": "# ".join(words),
        "few_stop_words": " ".join(f"q{word}" for word in words),
        "few_letters": " ".join(f"{word} {n} {n}.5" for n, word in enumerate(words)),
        "shouting": " ".join(words).upper(),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "duplicate_lines": "\nmore\nmore\n".join(lines),
        "bullet_list": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "... \n".join(lines),
    }
    valid_texts = [
        "\n".join(lines),
        " ".join(words[:10]),
        " ".join(words[:45] + words[:5]),
    ]
    report = quality.quality_report(
        documents(spark, enumerate([*invalid_by_rule.values(), *valid_texts]))
    )
    failed = collect_as_dict(report, "doc_id", "failed_rules")
    assert list(invalid_by_rule) == [rule.name for rule in quality.RULES]
    assert [failed[n] for n in sorted(failed)] == [
        [name] for name in invalid_by_rule
    ] + [[]] * len(valid_texts)


def test_sample_results_match_reference_sql_and_labels(spark, medium_data, sample_sql):
    results = queries.quality_verdicts(spark, medium_data).collect()
    assert Counter(row[:7] for row in results) == Counter(
        sample_sql(queries.QUALITY_SIGNALS_SQL)
    )
    assert not any(row.kept and row.base_failed for row in results)
    labels = dict(sample_sql("SELECT doc_id, quality FROM labels"))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in results if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_drop_low_quality_filters_rows_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    filtered_df = quality.drop_low_quality(docs)
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter([4, 7, None])
    assert_columns_pass_through(filtered_df, docs)
    assert quality.drop_low_quality(docs.limit(0)).count() == 0
    assert quality.drop_low_quality(docs, rules=[]).count() == len(
        make_edge_case_rows()
    )


def test_physical_plan_has_no_udf_or_shuffle_and_tokenizes_once(spark, small_data):
    plan = get_physical_plan(queries.quality_verdicts(spark, small_data))
    assert not re.search("Python|Arrow|Exchange|Generate", plan)
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1
