"""Heuristic text quality rules, compiled from thresholds into one projection without UDFs."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from gridcarbon.llm.texts import WHITESPACE_CHARS, WORD_PATTERN, text_or_empty

REPEAT_NGRAM_SIZE = 5
# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at are this from have not or
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par sur pas au avec
    de la que el en y los se del las un por con no una su para es al lo
    """.split())


@dataclass(frozen=True)
class Rule:
    """A threshold rule that fails if signal `count`, divided by `per` if set, is out of bounds.

    The rule is skipped if the text has fewer than `min_words` words or the denominator is zero.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    min_words: int = 0

    def fails(self, signals: Column) -> Column:
        value = signals[self.count]
        if self.per:
            value = try_divide(value, signals[self.per])
        out_of_bounds = (value < lit(self.low)) | (value > lit(self.high))
        return coalesce(
            out_of_bounds & (signals["n_words"] >= self.min_words), lit(False)
        )


BASE_RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repetitive", "n_repeat_words", per="n_words", high=0.2),
)
RULES = (
    *BASE_RULES,
    Rule("odd_word_length", "word_chars", per="n_words", low=2.5, high=12),
    Rule("many_symbols", "n_symbols", per="n_words", high=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", low=0.02, min_words=50),
    Rule("few_letters", "n_letterless_words", per="n_words", high=0.5),
    Rule("shouting", "n_capital_words", per="n_words", high=0.6),
    Rule("stuttering", "n_echo_words", per="n_words", high=0.4),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", high=0.5),
    Rule("bullet_list", "n_bullet_lines", per="n_lines", high=0.9, min_words=50),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", high=0.3, min_words=50),
)


def assess_quality(
    text: Column,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct of quality signals, `failed_rules` and `kept`. `text` must not be null."""

    def apply_rules(signals: Column) -> Column:
        rule_names = (when(rule.fails(signals), rule.name) for rule in rules)
        failed_rules = array_compact(array(*rule_names).cast("array<string>"))
        return signals.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
        "lines"
    )
    signals = _let(
        struct(words, lines),
        lambda parsed: _compute_signals(
            text, parsed["words"], parsed["lines"], stop_words
        ),
    )
    return _let(signals, apply_rules)


def quality_report(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's `doc_id` with the fields from `assess_quality`.

    Rows are evaluated independently, so null ids and duplicate rows need no special handling. Null
    text is treated as empty: its signals are zero and it fails `too_short`. There is no maximum
    text length.
    """
    assessed = docs.select(
        "doc_id", assess_quality(text_or_empty(), rules, stop_words).alias("quality")
    )
    return assessed.select("doc_id", "quality.*")


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows of `docs` that pass every rule, evaluated as in `quality_report`."""
    return docs.filter(assess_quality(text_or_empty(), rules, stop_words)["kept"])


def _compute_signals(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    normalized_words = split(lower(text), r"\P{L}+")
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_stop_words": size(
            F.filter(normalized_words, lambda word: word.isin(sorted(stop_words)))
        ),
        "n_letterless_words": count_matches(
            rf"(?<![^{WHITESPACE_CHARS}])[^{WHITESPACE_CHARS}\p{{L}}]++(?![^{WHITESPACE_CHARS}])"
        ),
        "n_capital_words": count_matches(r"\p{Lu}(?<!\p{L}.)\p{Lu}++(?!\p{L})"),
        "n_echo_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_repeat_words": _let(_word_ngrams(words), _count_repeated_ngram_words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-•‣▪]\s"),
        "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _word_ngrams(words: Column) -> Column:
    def build_ngram(word: Column, i: Column) -> Column:
        return concat_ws(
            " ", word, *(get(words, i + n) for n in range(1, REPEAT_NGRAM_SIZE))
        )

    n_ngrams = greatest(size(words) - REPEAT_NGRAM_SIZE + 1, lit(0))
    return transform(F.slice(words, 1, n_ngrams), build_ngram)


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicate n-grams adjacent. Each duplicate contributes only the words before the
    next one starts, so overlaps are not double-counted.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_ngrams, i - 1)
            next_entry = get(sorted_ngrams, i + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(REPEAT_NGRAM_SIZE))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    indexed_ngrams = transform(
        windows, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
    )
    count = _let(
        _let(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
    )
    return when(size(array_distinct(windows)) == size(windows), 0).otherwise(count)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, like a let binding.

    The optimizer may inline a named column into the lambdas that reference it, recomputing it for
    every element. Lambda arguments are never inlined.
    """
    return transform(array(value), lambda bound: body(bound))[0]
