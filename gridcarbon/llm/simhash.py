"""Near-duplicate detection with SimHash, using Golay-code blocking keys to find candidate pairs.

Each fingerprint is split into three segments. If two fingerprints differ in at most two bits, one
segment is identical and the next is within two bits, so they share a key made of one exact segment
and a fuzzy hash of the next. Fingerprints that share a key are then compared by Hamming distance.
Exact duplicates have the same fingerprint and are compared only once.
"""

from collections.abc import Iterator
from itertools import batched, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    lit,
    shiftleft,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from gridcarbon.llm import golay
from gridcarbon.llm.texts import (
    Batches,
    select_id_and_text,
    map_batches,
    map_texts,
    text_or_empty,
)
from gridcarbon.operators.components import find_connected_components
from gridcarbon.operators.joins import prepare_lookup, join_lookup
from gridcarbon.scratch import materialize

HASH_SEED = 42
# Buckets with more fingerprints than this are linked without pairwise comparison.
BUCKET_LIMIT = 16
# The (bit offset, width) of each segment.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))
_SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Return a text's signed 64-bit SimHash: the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words hashes to zero.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, n, None) for n in range(width)), strict=False)
    )
    bit_counts = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), _SHINGLES_AT_ONCE
    ):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(words) - width + 1).view("<i8")[0])


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each input row.

    Fingerprints are linked if they differ in at most `max_distance` bits, and `component_id` is the
    minimum `doc_id` in the connected component. Null and empty texts have fingerprint zero and are
    linked like any other. Duplicate rows are all returned. Rows with a null `doc_id` are linked
    too; `component_id` is null if every id in the component is null.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select(
        "row.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row of `docs` per `find_near_duplicates` component, with the minimum `doc_id`."""
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = grouped.groupBy(
        "row", (col("row") == col("first")).alias("stays")
    ).count()
    duplicate_keys = prepare_lookup(
        key_counts.filter("NOT stays OR count > 1").drop("count")
    )
    keyed_docs = docs.select(struct("*").alias("document"), _row_key(text_or_empty()))
    unique_docs = keyed_docs.join(duplicate_keys, "row", "left_anti")
    deduplicated = keyed_docs.join(
        duplicate_keys.filter("stays"), "row", "left_semi"
    ).dropDuplicates(["row"])
    return unique_docs.unionByName(deduplicated).select("document.*")


def find_close_pairs(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return verified (fingerprint, other) edges connecting each group of distinct fingerprints.

    Every pair within `max_distance` bits is linked, directly or through a third fingerprint.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("Three segments find distances of at most 2 bits")
    keys = materialize(
        map_batches(fingerprints, _fuzzy_keys, "key long, fingerprint long")
    )
    bucket_sizes = keys.groupBy("key").count().filter("count > 1")
    collisions = materialize(join_lookup(keys, bucket_sizes, ["key"]))
    small_buckets = collisions.filter(col("count") <= BUCKET_LIMIT).drop("count")
    skewed = (
        collisions.filter(col("count") > BUCKET_LIMIT).select("fingerprint").distinct()
    )

    pairs = small_buckets.join(
        small_buckets.withColumnRenamed("fingerprint", "other"), "key"
    )
    pairs = pairs.filter("fingerprint > other").drop("key")
    candidates = pairs.unionByName(_link_via_midpoints(skewed))
    return candidates.filter(
        _hamming_distance("fingerprint", "other").between(1, max_distance)
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (`row`), its `fingerprint` and its group's minimum key (`first`)."""
    texts = select_id_and_text(docs).select(_row_key(col("text")), "text")
    hashed = map_texts(
        texts, lambda text: [fingerprint(text, shingle_words)], "fingerprint long"
    )
    hashed = materialize(hashed)
    aggregates = F.min("row").alias("row"), count("*").alias("copies")
    distinct = materialize(hashed.groupBy("fingerprint").agg(*aggregates))
    roots = find_connected_components(
        find_close_pairs(distinct.select("fingerprint"), max_distance)
    )
    components = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )

    # Most rows have no duplicates, so leave them out of the lookup table.
    duplicates = distinct.join(components, "fingerprint", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.withColumn("root", coalesce("root", "fingerprint"))
    )
    min_keys = duplicates.groupBy("root").agg(F.min("row").alias("first"))
    groups = join_lookup(duplicates, min_keys, ["root"]).select("fingerprint", "first")
    assigned = join_lookup(hashed, groups, ["fingerprint"], "left")
    return assigned.withColumn("first", coalesce("first", "row"))


def _row_key(text: Column) -> Column:
    """Build a key that identifies and orders rows, even when ids are null or duplicated."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    fields = [
        doc_id.isNull().alias("unnamed"),
        doc_id,
        xxhash64(text).alias("text_hash"),
    ]
    return struct(*fields).alias("row")


def _fuzzy_keys(batches: Batches) -> Iterator[list]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        segments = [
            fingerprints >> offset & ((1 << width) - 1) for offset, width in _SEGMENTS
        ]
        for i, (_, width) in enumerate(_SEGMENTS):
            row_indices, codeword_indices = golay.nearby_codeword_indices(
                segments[i], width
            )
            exact_prefix = i << golay.WORD_BITS | segments[i - 1][row_indices]
            yield [
                exact_prefix << golay.MESSAGE_BITS | codeword_indices,
                fingerprints[row_indices],
            ]


def _link_via_midpoints(fingerprints: DataFrame) -> DataFrame:
    """Link fingerprints from skewed keys exactly, using 65 rows each in groups of at most 65.

    Fingerprints within one bit of the same midpoint are within two bits of each other, so it is
    enough to link each to one representative: the midpoint itself if present, else the minimum.
    """
    flip_masks = array(
        lit(0), *(shiftleft(lit(1).cast("long"), bit) for bit in range(64))
    )
    exploded = fingerprints.select("fingerprint", explode(flip_masks).alias("flip"))
    midpoint_window = Window.partitionBy(col("fingerprint").bitwiseXOR(col("flip")))
    midpoint = F.min(when(col("flip") == 0, col("fingerprint"))).over(midpoint_window)
    representative = coalesce(midpoint, F.min("fingerprint").over(midpoint_window))
    return exploded.select("fingerprint", representative.alias("other"))


def _hamming_distance(left_col: str, right_col: str) -> Column:
    return bit_count(col(left_col).bitwiseXOR(col(right_col)))
