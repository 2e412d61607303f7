"""Detect benchmark contamination in a training corpus using phrase search on a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
)

from gridcarbon.llm.positional_index import PositionalIndex, tokenize_terms
from gridcarbon.llm.texts import text_or_empty
from gridcarbon.operators.joins import prepare_lookup, join_lookup
from gridcarbon.scratch import materialize, create_scratch_folder

_ROW_KEY = ["segment", "slot"]


def build_temp_index(docs: DataFrame) -> PositionalIndex:
    """Build a temporary positional index of `docs` that lasts until the application ends."""
    spark = docs.sparkSession
    index = PositionalIndex(
        spark, (create_scratch_folder(spark, "index") / "postings").uri
    )
    index.build(docs)
    return index


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = 13,
    percent_hit: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure the n-gram overlap of each indexed row with a `benchmark` of (item_id, text).

    Each item is split into n-grams of `window_words` words; a shorter item forms a single n-gram.
    A word counts as a hit if it lies inside any n-gram match, and a match may contain up to `slop`
    extra words. Returns (doc_id, n_words, n_hit, item_ids, contaminated), where a row is
    contaminated if it has at least one hit and at least `percent_hit` percent of its words are hits.

    Null and empty texts have no words, in both the corpus and the benchmark. Each indexed row is
    reported separately, even if its id is null or duplicated. `item_ids` is deduplicated and omits
    nulls, although items with a null id still produce hits. An empty benchmark produces no hits.
    """
    ngrams = _benchmark_ngrams(benchmark, window_words)
    phrases = ngrams.select("terms").distinct()
    phrases = materialize(
        phrases.withColumn("phrase_id", monotonically_increasing_id())
    )
    matches = materialize(index.search(phrases, slop))

    phrase_items = (
        ngrams.join(phrases, "terms").select("phrase_id", "item_id").distinct()
    )
    item_matches = join_lookup(
        matches.select(*_ROW_KEY, "phrase_id").distinct(), phrase_items, ["phrase_id"]
    )
    row_items = item_matches.groupBy(*_ROW_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    row_hits = _count_covered_words(matches).join(row_items, _ROW_KEY)

    n_hit = coalesce("n_hit", lit(0))
    return (index.documents().join(row_hits, _ROW_KEY, "left")).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= percent_hit * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of `docs` flagged by `measure_contamination`, which receives `options`.

    Rows with the same `doc_id`, including null, are all dropped if any of them is contaminated.
    """
    report = measure_contamination(build_temp_index(docs), benchmark, **options)
    flagged_ids = prepare_lookup(
        report.filter("contaminated").select("doc_id").distinct()
    )
    return docs.join(
        flagged_ids, docs["doc_id"].eqNullSafe(flagged_ids["doc_id"]), "left_anti"
    )


def _benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", tokenize_terms(text_or_empty()).alias("words"))
    last_start = greatest(size("words") - window_words + 1, lit(1))
    exploded = items.withColumn("start", explode(sequence(lit(1), last_start)))
    return exploded.select(
        "item_id", F.slice("words", col("start"), window_words).alias("terms")
    )


def _count_covered_words(matches: DataFrame) -> DataFrame:
    """Count the words covered by each row's matches, counting overlaps only once."""
    row_window = Window.partitionBy(*_ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        row_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    match_counts = matches.select(*_ROW_KEY, new_words.alias("new_words"))
    return match_counts.groupBy(*_ROW_KEY).agg(F.sum("new_words").alias("n_hit"))
