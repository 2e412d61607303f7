"""Mix sources to target weights by sampling whole documents to fill each source's word budget.

Each source is repeated in full as many times as fits its target. For the remainder, documents are
counted by length, a knapsack solver sets the sample count per length, and a seeded hash selects the
documents. A solver task sees only a source's distinct lengths, fewer than sqrt(2 * its word count).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from gridcarbon.llm.knapsack import allocate_budget
from gridcarbon.llm.texts import WORD_PATTERN, text_or_empty
from gridcarbon.operators.numbering import with_row_index
from gridcarbon.scratch import materialize
from gridcarbon.shipping import ship_package

# Allow uneven repetition when even repetition misses a source's target by more than this fraction.
_TOLERANCE = 0.01
_LENGTH_KEY = ["source_key", "size"]
_SLICE_KEY = [*_LENGTH_KEY, "slice"]


def round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `cycle` round-robin in code point order, nulls last."""
    sources = with_row_index(docs.select("source").distinct(), asc_nulls_last("source"))
    cycle_index = (col("position") % len(cycle)).cast("int")
    return sources.select(
        "source", get(lit(list(map(float, cycle))), cycle_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row's copy count as (doc_id, source, size, source_size, target, copies).

    `size` is the word count. `budget` times the total word count is split among the sources by
    `weights`, which has columns (source, weight). Each target is capped at `max_copies` times the
    source's size, and the excess is redistributed to the other sources. A source's documents are
    repeated evenly, unless there are too few to meet its target that way. The plan is deterministic
    for the same rows and seed, regardless of partitioning.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null
    and empty texts have size zero and are never sampled. Every row is counted separately, including
    duplicates and rows with a null id.
    """
    sized_docs = materialize(docs.select("doc_id", "source", *_sampling_columns(seed)))
    plan = _assign_copies(sized_docs, weights, budget, max_copies, seed)
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of `docs` by its `plan_mix` copy count. Copies keep their `doc_id`."""
    sized_docs = docs.select(struct("*").alias("document"), *_sampling_columns(seed))
    plan = _assign_copies(sized_docs, weights, budget, max_copies, seed)
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return plan.select("document", repeats).select("document.*")


def _source_key() -> Column:
    """Build a non-null join key so that equi-joins keep the null source."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("source_key")


def _sampling_columns(seed: int) -> list[Column]:
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    sample_hash = xxhash64(lit(seed), "doc_id", "text")
    return [
        _source_key(),
        coalesce(word_count, lit(0)).alias("size"),
        sample_hash.alias("draw"),
    ]


def _assign_copies(
    sized_docs: DataFrame, weights: DataFrame, budget: float, max_copies: int, seed: int
) -> DataFrame:
    """Add `copies` by ranking documents by hash per source and length and sampling the first ones.

    To avoid skew, ranking runs within hash-range buckets that outnumber the shuffle partitions.
    """
    n_partitions = int(sized_docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_docs = sized_docs.withColumn(
        "slice", shiftright("draw", 63 - n_partitions.bit_length())
    )
    bucket_counts = materialize(
        bucketed_docs.groupBy(*_SLICE_KEY).agg(count("*").alias("in_slice"))
    )
    length_counts = bucket_counts.groupBy(*_LENGTH_KEY).agg(
        F.sum("in_slice").alias("available")
    )
    targets = _compute_source_targets(length_counts, weights, budget, max_copies)
    quotas = _add_sample_counts(
        length_counts.join(targets, "source_key"), max_copies, seed
    )

    running_count = F.sum("in_slice").over(
        Window.partitionBy(*_LENGTH_KEY).orderBy("slice")
    )
    bucket_offsets = bucket_counts.withColumn(
        "before", running_count - col("in_slice")
    ).join(quotas, _LENGTH_KEY)
    rank = col("before") + row_number().over(
        Window.partitionBy(*_SLICE_KEY).orderBy("draw")
    )
    extra_copy = (rank <= col("picks") % col("available")).cast("long")
    copies = expr("picks DIV available") + extra_copy
    return bucketed_docs.join(materialize(bucket_offsets), _SLICE_KEY).withColumn(
        "copies", copies
    )


def _compute_source_targets(
    length_counts: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute targets by water-filling: raise words per unit weight until no new source is capped."""
    source_size = F.sum(col("size") * col("available")).alias("source_size")
    source_weights = weights.filter("weight > 0").groupBy(_source_key())
    source_weights = source_weights.agg(F.max("weight").cast("double").alias("weight"))
    sources = (
        length_counts.groupBy("source_key")
        .agg(source_size)
        .join(source_weights, "source_key", "left")
    )
    sources = materialize(sources.fillna(0.0, "weight"))
    max_words = max_copies * col("source_size")

    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * col("weight") > max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_words_per_weight = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            target = least(words_per_weight * col("weight"), max_words.cast("double"))
            return sources.select("source_key", "source_size", target.alias("target"))
        words_per_weight = next_words_per_weight


def _add_sample_counts(
    length_counts: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    """Add `picks`, the number of documents to sample per source and length, including repeats."""

    def allocate_source(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        rng = np.random.default_rng(
            xxh64_intdigest(f"{seed}{group['source_key'][0]}".encode())
        )
        sizes = group["size"].to_numpy()
        counts = group["available"].to_numpy()
        target = round(group["target"][0].as_py())
        return group.append_column(
            "picks", [_choose_sample_counts(sizes, counts, target, max_copies, rng)]
        )

    ship_package(length_counts.sparkSession)
    schema = length_counts.withColumn("picks", lit(None).cast("long")).schema
    return length_counts.groupBy("source_key").applyInArrow(allocate_source, schema)


def _choose_sample_counts(
    sizes: np.ndarray,
    counts: np.ndarray,
    target: int,
    max_copies: int,
    rng: np.random.Generator,
) -> np.ndarray:
    full_passes, remainder = divmod(target, max(int(sizes @ counts), 1))
    even_counts = full_passes * counts * (sizes > 0) + allocate_budget(
        sizes, counts, remainder, rng
    )
    if abs(even_counts @ sizes - target) <= _TOLERANCE * target:
        return even_counts
    uneven_counts = allocate_budget(sizes, max_copies * counts, target, rng)
    return min(
        even_counts,
        uneven_counts,
        key=lambda sample_counts: abs(sample_counts @ sizes - target),
    )
