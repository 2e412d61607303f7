"""A positional inverted index over a corpus, with phrase and proximity search.

The corpus is split on document boundaries into segments of a few megabytes, and each index row
holds the posting list of one term in one segment. Building the index therefore needs no shuffle,
and the segment size bounds every posting list, even for frequent terms. Each segment has one extra
row, with a null term, that lists its documents. Terms are runs of digits, letters and non-ASCII
characters, with A-Z lowercased.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    translate,
    xxhash64,
)

from gridcarbon.llm import arrays
from gridcarbon.llm.texts import Batches, arrow_schema, select_id_and_text, map_batches
from gridcarbon.operators.joins import prepare_lookup
from gridcarbon.scratch import materialize
from gridcarbon.shipping import ship_package

SEGMENT_BYTES = 8 << 20
# Phrases are searched in blocks of about this size, with one pass over the index per block.
PHRASE_BLOCK_BYTES = 16 << 20
_TERM_OVERHEAD_BYTES = 16
_CANDIDATES_AT_ONCE = 1 << 20

_TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TERM_BYTES = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalnum() else 0
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)
_ROW = """segment long, term string, n_positions int, gaps binary,
    documents array<struct<doc_id: long, n_words: long>>"""
_MATCH = "segment long, slot int, doc_id long, phrase_id long, start long, end long"


def tokenize_terms(text: Column) -> Column:
    """Split text into terms using the same tokenization as the index."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_TERM), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """An index stored at `path`. (segment, slot) identifies each input row, even if ids repeat."""

    spark: SparkSession
    path: str

    def build(self, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> None:
        """Write an index of `docs` to `path`, which must not exist. Null text has no terms."""

        def build_postings(batches: Batches) -> Iterator[list]:
            blocks = arrays.rebatch_by_text_size(batches, segment_bytes)
            for segment_id, block in enumerate(
                blocks, TaskContext.get().partitionId() << 32
            ):
                yield from _build_segment_rows(segment_id, block)

        postings = map_batches(select_id_and_text(docs), build_postings, _ROW)
        options = {
            "parquet.block.size": 32 << 20,
            "parquet.enable.dictionary#term": False,
        }
        postings.write.options(**options).parquet(self.path)

    def documents(self) -> DataFrame:
        """Return every indexed row as (segment, slot, doc_id, n_words)."""
        exploded = self._rows().select(
            "segment", posexplode("documents").alias("slot", "document")
        )
        return exploded.select("segment", "slot", "document.*")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of `phrases`, given as rows of (phrase_id, terms).

        The terms must appear in order within one document, with at most `slop` intervening words
        in total. Returns (segment, slot, doc_id, phrase_id, start, end) with the shortest match
        for each start position. Positions are word offsets and `end` is exclusive. Empty phrases
        never match.
        """
        phrases = phrases.filter(size("terms") > 0)
        phrases = materialize(phrases.select(col("phrase_id").cast("long"), "terms"))
        n_bytes = octet_length(array_join("terms", "")) + _TERM_OVERHEAD_BYTES * size(
            "terms"
        )
        n_blocks = math.ceil(
            (phrases.agg(F.sum(n_bytes)).first()[0] or 1) / PHRASE_BLOCK_BYTES
        )
        block_id = pmod(xxhash64("phrase_id", "terms"), lit(n_blocks))
        matches = (
            self._search_block(phrases.filter(block_id == n), slop)
            for n in range(n_blocks)
        )
        return reduce(DataFrame.union, matches)

    def _search_block(self, phrases: DataFrame, slop: int) -> DataFrame:
        """Route each phrase to segments containing its rarest term and intersect postings there."""
        phrase_terms = phrases.select(
            "phrase_id", explode(array_distinct("terms")).alias("term")
        )
        postings = self._rows().join(
            prepare_lookup(phrase_terms.select("term").distinct()), "term", "left_semi"
        )
        frequencies = postings.groupBy("term").agg(
            F.sum("n_positions").alias("frequency")
        )
        sort_key = struct(coalesce("frequency", lit(0)), "term")
        terms_with_freq = phrase_terms.join(prepare_lookup(frequencies), "term", "left")
        rarest_terms = terms_with_freq.groupBy("phrase_id").agg(
            min_by("term", sort_key).alias("term")
        )
        probes = self._rows().join(
            prepare_lookup(phrases.join(rarest_terms, "phrase_id")), "term"
        )
        schema = arrow_schema(_MATCH)

        def search_segment(rows: pa.Table, queries: pa.Table) -> pa.Table:
            matches = _Segment(rows).search(queries, slop) if len(queries) else []
            return pa.Table.from_batches(
                [pa.record_batch(x, schema=schema) for x in matches], schema
            )

        doc_lists = (
            self._rows().filter("documents IS NOT NULL").select("segment", "documents")
        )
        index_rows = postings.drop("documents").unionByName(
            doc_lists, allowMissingColumns=True
        )
        segment_queries = probes.select("segment", "phrase_id", "terms").groupBy(
            "segment"
        )
        ship_package(self.spark)
        return (
            index_rows.groupBy("segment")
            .cogroup(segment_queries)
            .applyInArrow(search_segment, _MATCH)
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_ROW).parquet(self.path)


def _build_segment_rows(segment_id: int, block: pa.RecordBatch) -> Iterator[list]:
    """Yield a segment's document list, then its terms with their delta-encoded positions."""
    words, doc_offsets = arrays.split_words(
        *arrays.flatten_texts(block["text"]), _TERM_BYTES
    )
    documents = list(
        zip(block["doc_id"].to_pylist(), np.diff(doc_offsets).tolist(), strict=True)
    )
    yield [[segment_id], [None], [None], [None], [documents]]

    term_ids = words.indices.to_numpy()
    counts = np.bincount(term_ids)
    offsets = arrays.lengths_to_offsets(counts)
    positions = np.sort(
        term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
    ).astype("<u4")
    gaps = np.diff(positions, prepend=positions[:1])
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    postings = arrays.binary_array(gaps, 4 * offsets)
    yield [
        np.full(len(counts), segment_id),
        words.dictionary,
        counts,
        postings,
        pa.nulls(len(counts)),
    ]


class _Segment:
    """A subset of one segment's posting lists, as a single sorted array of (term id, position)."""

    def __init__(self, rows: pa.Table):
        postings = rows.filter(pc.is_valid(rows["term"]))
        documents = pc.list_flatten(rows["documents"]).combine_chunks()
        self.number = rows["segment"][0].as_py()
        self.doc_ids = documents.field("doc_id")
        self.first_words = arrays.lengths_to_offsets(
            documents.field("n_words").to_numpy()
        )
        self.terms = postings["term"].combine_chunks()
        # Terms missing from the segment map to a sentinel term with an empty posting list.
        self.counts = np.append(postings["n_positions"].to_numpy(), 0)
        self.offsets = arrays.lengths_to_offsets(self.counts)
        prefix_sums = arrays.lengths_to_offsets(
            arrays.flatten_texts(postings["gaps"].combine_chunks())[0].view("<u4")
        )
        self.positions = prefix_sums[1:] - np.repeat(
            prefix_sums[self.offsets[:-1]], self.counts
        )
        keys = (
            np.repeat(np.arange(len(self.counts)) << 32, self.counts) | self.positions
        )
        self.keys = np.append(keys, np.iinfo(np.int64).max)

    def search(self, phrases: pa.Table, slop: int) -> Iterator[list]:
        lengths = pc.list_value_length(phrases["terms"]).to_numpy()
        term_ids = pc.index_in(pc.list_flatten(phrases["terms"]), self.terms)
        term_ids = term_ids.fill_null(len(self.terms)).to_numpy().astype(np.int64)
        for phrase_idx, start in self._intersect(term_ids, lengths, slop):
            end = self._shortest_ends(term_ids, lengths, phrase_idx, start)
            slot = np.searchsorted(self.first_words[:-1], start, "right") - 1
            is_match = (end <= start + lengths[phrase_idx] + slop) & (
                end <= self.first_words[slot + 1]
            )
            phrase_idx = phrase_idx[is_match]
            start = start[is_match]
            end = end[is_match]
            slot = slot[is_match]
            phrase_ids = phrases["phrase_id"].take(phrase_idx).combine_chunks()
            doc_columns = [
                np.full(len(slot), self.number),
                slot,
                self.doc_ids.take(slot),
            ]
            yield [
                *doc_columns,
                phrase_ids,
                start - self.first_words[slot],
                end - self.first_words[slot],
            ]

    def _intersect(
        self, term_ids: np.ndarray, lengths: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (phrase index, start) candidates by intersecting offset-aligned posting lists."""
        phrase_offsets = arrays.lengths_to_offsets(lengths)[:-1]
        term_to_phrase = np.repeat(np.arange(len(lengths)), lengths)
        rarest_first = np.lexsort((self.counts[term_ids], term_to_phrase))
        term_ids = term_ids[rarest_first]
        shifts = rarest_first - phrase_offsets[term_to_phrase]
        counts = self.counts[term_ids[phrase_offsets]]
        for chunk in arrays.slices_by_weight(counts * (slop + 1), _CANDIDATES_AT_ONCE):
            phrase_idx = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
            posting_idx = arrays.concat_ranges(
                self.offsets[term_ids[phrase_offsets[chunk]]], counts[chunk]
            )
            starts = (self.positions[posting_idx] - shifts[phrase_offsets[phrase_idx]])[
                :, None
            ] - range(slop + 1)
            candidates = np.unique((phrase_idx[:, None] << 32 | starts)[starts >= 0])
            phrase_idx, start = np.divmod(candidates, 1 << 32)
            for rank in range(1, lengths[chunk].max()):
                term_idx = phrase_offsets[phrase_idx] + np.minimum(
                    rank, lengths[phrase_idx] - 1
                )
                expected = start + shifts[term_idx]
                within_slop = (
                    self._next_positions(term_ids[term_idx], expected)
                    <= expected + slop
                )
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]
            yield phrase_idx, start

    def _shortest_ends(
        self,
        term_ids: np.ndarray,
        lengths: np.ndarray,
        phrase_idx: np.ndarray,
        start: np.ndarray,
    ) -> np.ndarray:
        """Return the end of each shortest match from `start`, or one past the segment if none."""
        phrase_offsets = arrays.lengths_to_offsets(lengths)[phrase_idx]
        lengths = lengths[phrase_idx]
        segment_end = self.first_words[-1]
        last_pos = np.where(
            self._next_positions(term_ids[phrase_offsets], start) == start,
            start,
            segment_end,
        )
        for shift in range(1, lengths.max(initial=0)):
            active = np.flatnonzero(lengths > shift)
            next_pos = self._next_positions(
                term_ids[phrase_offsets[active] + shift], last_pos[active] + 1
            )
            last_pos[active] = np.minimum(next_pos, segment_end)
        return last_pos + 1

    def _next_positions(self, term_ids: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `least`, or a value >= 2**32 if none."""
        return self.keys[np.searchsorted(self.keys, term_ids << 32 | least)] - (
            term_ids << 32
        )
