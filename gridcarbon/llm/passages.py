"""Find and remove exact and near-duplicate passages across documents.

1. Seeds are short word n-grams selected by hash, so identical passages select the same seeds.
2. Each seed is joined to its first occurrence in the corpus. A passage in n documents therefore
   produces n - 1 document pairs instead of all pairs.
3. The seeds of each pair are chained where their positions increase in both documents.
4. Chains are aligned word by word to find each passage's exact boundaries and similarity.
5. These steps cover most duplicate text cheaply. Each short n-gram that remains uncovered is then
   compared with all earlier documents containing it, at a cost that grows with the number of pairs.

All steps consider only the short n-grams flagged up front as occurring in multiple documents.
Words are split on ASCII whitespace, lowercased (A to Z only) and compared by 32-bit hash.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    udf,
    xxhash64,
)
from xxhash import xxh32_intdigest

from gridcarbon.llm import arrays, chaining, extension, screening, seeding
from gridcarbon.llm.chaining import AlignedRun
from gridcarbon.llm.extension import (
    HASH_BYTES,
    OccurrenceCluster,
    Holders,
    Rule,
    ExtensionTask,
    shared_bigrams_upper_bound,
)
from gridcarbon.llm.pooling import (
    estimate_block_count,
    estimate_task_count,
    run_block_queries,
)
from gridcarbon.llm.seeding import PAIR_AND_BOUNDS, SeedShape
from gridcarbon.llm.texts import (
    BLOCK_BYTES,
    WORD_PATTERN,
    Batches,
    select_id_and_text,
    map_batches,
)
from gridcarbon.operators.joins import prepare_lookup, salted_join
from gridcarbon.scratch import materialize, short_lived_shuffles
from gridcarbon.shipping import ship_package

# A seed found in more documents than this is salted across several tasks and extended in each.
_TASK_HOLDERS = 10_000
_PASS_BYTES_PER_BLOCK = BLOCK_BYTES
_OUTPUT_ROWS = 10_000
# NUL counts as a word character, so it is mapped to a byte that never occurs in UTF-8.
_WORD_BYTES = np.array(
    [
        0 if bytes([byte]).isspace() else byte or 0xFF
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    min_similarity: float = 0.8,
    seed_shapes: Sequence[SeedShape] | None = None,
) -> DataFrame:
    """Find passages of at least `min_words` words that also occur in a document with a lower id.

    Returns (doc_id, source_doc_id, start, end, source_start, source_end, similarity), with word
    offsets and exclusive ends. Similarity is matching words / (matching words + edits). Every row
    is verified by alignment. A document's passages may overlap, but none is contained in another.

    Exact duplicates are always covered in full, regardless of the rest of the corpus. Any other
    passage that meets the thresholds overlaps an output row, but its ends may be missed if a row
    already covers its shared n-grams. A shorter match is never padded to `min_words` with edits
    that add no matching word. `seed_shapes` configures the seeds used for chaining, which removes
    most of the work from the exhaustive search.

    Null and empty texts, null ids and repeats within one document produce no passages. Rows with
    the same id are not compared with each other, and identical results are deduplicated.
    """
    rule = Rule.of(min_words, min_similarity)
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    seed_shapes = seed_shapes or _default_seed_shapes(min_words)
    n_blocks = estimate_block_count(texts)
    with short_lived_shuffles(docs.sparkSession):
        flagged_docs = materialize(
            run_block_queries(
                _hash_documents(texts), n_blocks, seeding.SharedNgramsQuery, rule
            ),
            compact=True,
        )
        words = flagged_docs.drop("shared")
        chains = run_block_queries(
            flagged_docs,
            n_blocks,
            seeding.FirstOccurrenceChainsQuery,
            rule,
            seed_shapes,
        )
        chained_passages = materialize(
            _drop_contained_passages(_align_chains(chains, words, rule, min_similarity))
        )
        docs_and_spans = flagged_docs.unionByName(
            chained_passages["doc_id", "start", "end"], allowMissingColumns=True
        )
        uncovered_seeds = materialize(
            run_block_queries(
                docs_and_spans, n_blocks, seeding.UncoveredSeedsQuery, rule
            ),
            compact=True,
        )
        extended_passages = _extended(
            uncovered_seeds.select("doc_id", "words", inline("clusters")),
            rule,
            n_blocks,
        )
        # Seed extension has a limited range, so also chain these seeds to recover longer passages.
        anchors = extended_passages.withColumn("length", lit(rule.seed_words))
        rechained_passages = _align_chains(
            _chain_anchors(anchors, min_words), words, rule, min_similarity
        )
    return _drop_contained_passages(
        chained_passages.unionByName(extended_passages.drop("x", "y")).unionByName(
            rechained_passages
        )
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages from `find_repeated_passages`, keeping only each first occurrence.

    No rows are dropped. Texts without a repeated passage, including nulls, are left unchanged.
    """
    spans = sort_array(collect_set(array("start", "end"))).alias("spans")
    nested_docs = docs.select("doc_id", struct("*").alias("document"))
    docs_with_spans = nested_docs.join(
        passages.groupBy("doc_id").agg(spans), "doc_id", "left"
    )
    ship_package(docs.sparkSession)
    deduplicated_text = udf(_remove_word_spans, "string", useArrow=True)(
        "document.text", "spans"
    )
    return docs_with_spans.select(
        inline(array(col("document").withField("text", deduplicated_text)))
    )


def _default_seed_shapes(min_words: int) -> list[SeedShape]:
    shapes_by_length = {5: 8, min_words: 1}
    return [SeedShape(*shape) for shape in sorted(shapes_by_length.items())]


def _hash_documents(texts: DataFrame) -> DataFrame:
    """Return (doc_id, words) with each text's packed word hashes, dropping texts with no words."""

    def hash_batches(batches: Batches) -> Iterator[list]:
        for block in arrays.rebatch_by_text_size(batches, BLOCK_BYTES):
            hashes, text_offsets = _hash_words(block["text"])
            yield [
                block["doc_id"],
                arrays.binary_array(hashes, HASH_BYTES * text_offsets),
            ]

    return map_batches(texts, hash_batches, "doc_id long, words binary").filter(
        "length(words) > 0"
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts and each text's offset into them."""
    words, text_offsets = arrays.split_words(*arrays.flatten_texts(texts), _WORD_BYTES)
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh32_intdigest, distinct_words), "<u4", len(distinct_words)
    )
    return hashes[words.indices.to_numpy()], text_offsets


def _chain_anchors(anchors: DataFrame, min_words: int) -> DataFrame:
    """Build candidate chains from the anchors of each document pair."""
    seeds = flatten(collect_list(array(*AlignedRun._fields)))
    pairs = anchors.groupBy("doc_id", "source_doc_id").agg(seeds.alias("seeds"))

    def chain_pair(pair: pa.StructScalar) -> Iterator[list]:
        doc_ids = pair["doc_id"].as_py(), pair["source_doc_id"].as_py()
        seeds = pair["seeds"].values.to_numpy().reshape(-1, 3)
        return seeding.pair_chains(doc_ids, seeds, min_words)

    def chain_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            chains = [
                chain for pair in batch.to_struct_array() for chain in chain_pair(pair)
            ]
            yield list(zip(*chains, strict=True))

    return map_batches(pairs, chain_batches, seeding.FirstOccurrenceChainsQuery.FIELDS)


def _align_chains(
    chains: DataFrame, words: DataFrame, rule: Rule, min_similarity: float
) -> DataFrame:
    """Align each chain word by word and return the matching passages."""

    def align_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            rows = (row.as_py() for row in batch.to_struct_array())
            passages = [
                passage
                for row in rows
                for passage in _extract_passages(row, rule, min_similarity)
            ]
            yield list(zip(*passages, strict=True))

    schema = f"{PAIR_AND_BOUNDS}, similarity double"
    return map_batches(
        _join_word_hashes(materialize(chains), words), align_batches, schema
    )


def _filter_words_by_doc_ids(words: DataFrame, doc_ids: DataFrame) -> DataFrame:
    return words.join(prepare_lookup(doc_ids.distinct()), "doc_id", "left_semi")


def _slice_word_hashes(start: str, end: str) -> Column:
    n_bytes = HASH_BYTES * (col(end) - col(start))
    return substring(
        "words", (HASH_BYTES * col(start) + 1).cast("int"), n_bytes.cast("int")
    )


def _join_word_hashes(chains: DataFrame, words: DataFrame) -> DataFrame:
    """Add the word hashes around each chain, as `ours` (document) and `theirs` (source)."""
    doc_ids = chains.select(explode(array("doc_id", "source_doc_id")).alias("doc_id"))
    words = _filter_words_by_doc_ids(words, doc_ids).hint("merge")
    with_source = salted_join(
        chains, words.toDF("source_doc_id", "words"), ["source_doc_id"]
    )
    with_source = with_source.withColumn(
        "theirs", _slice_word_hashes("source_start", "source_end")
    ).drop("words")
    return (
        with_source.join(words, "doc_id")
        .withColumn("ours", _slice_word_hashes("start", "end"))
        .drop("words")
    )


def _extract_passages(row: dict, rule: Rule, min_similarity: float) -> Iterator[list]:
    doc_hashes = np.frombuffer(row["ours"], "<u4")
    source_hashes = np.frombuffer(row["theirs"], "<u4")
    n_seed_words = sum(length for *_, length in row["chain"])
    if (
        n_seed_words < rule.min_words
        and shared_bigrams_upper_bound(doc_hashes, source_hashes) < rule.min_pairs
    ):
        return
    runs = chaining.align(
        doc_hashes, source_hashes, [AlignedRun(*anchor) for anchor in row["chain"]]
    )
    doc_offset = row["start"]
    source_offset = row["source_start"]
    for first, last, similarity in chaining.find_similar_segments(
        runs, rule.min_words, min_similarity
    ):
        bounds = [
            doc_offset + first.x,
            doc_offset + last.x_end,
            source_offset + first.y,
            source_offset + last.y_end,
        ]
        yield [row["doc_id"], row["source_doc_id"], *bounds, similarity]


def _extended(clusters: DataFrame, rule: Rule, n_blocks: int) -> DataFrame:
    """Extend each uncovered seed into passages, returned with the seed's positions `x` and `y`.

    The seeds' context words are shuffled in passes, each at most roughly the size of the corpus.
    """

    def extend_batches(batches: Batches) -> Iterator[list]:
        for passages in batched(
            extension.extend_seeds(_build_extension_tasks(batches, rule), rule),
            _OUTPUT_ROWS,
        ):
            yield list(zip(*passages, strict=True))

    salted = clusters.withColumn("ways", F.ceil(col("n_holders") / _TASK_HOLDERS))
    n_words = (
        salted.selectExpr("sum((end - start) * if(is_open, ways, 1))").first()[0] or 1
    )
    n_passes = ceil(HASH_BYTES * n_words / (n_blocks * _PASS_BYTES_PER_BLOCK))
    salted = salted.withColumn("words", _slice_word_hashes("start", "end"))
    salted = salted.withColumn("part", explode(sequence(lit(0), col("ways") - 1)))
    # Candidate sources with identical words get the same salt, where only the first is kept.
    salted = salted.withColumn(
        "is_holder", col("part") == pmod(xxhash64("words"), "ways")
    )
    salted = salted.filter("is_open OR is_holder")
    # Seeds from one line share `last_open`. Co-locating them lets their repeated words compress.
    partition_key = xxhash64("last_open", "part")
    schema = f"{PAIR_AND_BOUNDS}, similarity double, x int, y int"

    def run_pass(pass_index: int) -> DataFrame:
        pass_df = salted.filter(pmod(partition_key, lit(n_passes)) == pass_index)
        pass_df = pass_df.repartition(
            estimate_task_count(salted, n_blocks), partition_key
        )
        pass_df = pass_df.sortWithinPartitions("seed", "part", "doc_id", "x")
        pass_df = pass_df.select(
            "seed", "part", *OccurrenceCluster._fields, "is_open", "is_holder"
        )
        return materialize(map_batches(pass_df, extend_batches, schema))

    return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def _build_extension_tasks(clusters: Batches, rule: Rule) -> Iterator[ExtensionTask]:
    """Yield tasks pairing each uncovered seed in the sorted clusters with earlier candidates."""
    current_key = candidates = None
    for batch in screening.screen_candidates(clusters, rule):
        columns = (
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        )
        for (
            seed,
            salt,
            *cluster_fields,
            packed_positions,
            is_uncovered,
            is_candidate,
        ) in zip(*columns, strict=True):
            if current_key != (seed, salt):
                current_key = (seed, salt)
                candidates = Holders(rule)
            cluster = OccurrenceCluster(
                *cluster_fields, list(seeding.PLACE.iter_unpack(packed_positions))
            )
            if is_uncovered:
                yield from candidates.trials(cluster)
            if is_candidate:
                candidates.add_cluster(cluster)


def _drop_contained_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in a longer one. For identical spans, keep the earliest source."""
    sort_keys = [
        "start",
        desc("end"),
        "source_doc_id",
        "source_start",
        "source_end",
        "similarity",
    ]
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy(sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_covered = coalesce(col("end") <= F.max("end").over(preceding_rows), lit(False))
    return (
        passages.withColumn("is_covered", is_covered)
        .filter("NOT is_covered")
        .drop("is_covered")
    )


def _remove_word_spans(
    text: str | None, spans: Sequence[Sequence[int]] | None
) -> str | None:
    """Remove the sorted word spans from `text`, along with each span's trailing whitespace."""
    if text is None or spans is None:
        return text
    word_starts = [
        *(match.start() for match in re.finditer(WORD_PATTERN, text)),
        len(text),
    ]
    pieces, cursor = [], 0
    for span in spans:
        start, end = (
            word_starts[min(word_index, len(word_starts) - 1)] for word_index in span
        )
        pieces.append(text[cursor:start])
        cursor = max(cursor, end)
    return "".join([*pieces, text[cursor:]])
