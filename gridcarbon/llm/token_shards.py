"""Store token ids in `doc_id` order, as shards that are each compressed to a Re-Pair grammar.

A store is a directory with two Parquet tables, so it works on any file system that Spark supports.

- `shards` has one row per few megabytes of text: the document ids and lengths, the grammar rules
  (`left`, `right`), each rule's expanded length (`lengths`) and the compressed `sequence`.
  These four are 32-bit little-endian integer arrays stored as byte planes (all first bytes, then
  all second bytes, and so on), which lets Parquet compress away the unused bits.
- `parts` has one row per partition that wrote shards, with the global offset of its first token.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from gridcarbon.llm.arrays import binary_array, lengths_to_offsets, rebatch_by_text_size
from gridcarbon.llm.encoding import broadcast_tokenizer, encoder_for
from gridcarbon.llm.grammar import Grammar, compress
from gridcarbon.llm.texts import BLOCK_BYTES, Batches, select_id_and_text, map_batches
from gridcarbon.operators.joins import broadcast_if_small

_GRAMMAR_ARRAYS = ("left", "right", "lengths", "sequence")
_SHARD_SCHEMA = """part int, offset long, n_ids long, least_doc_id long, greatest_doc_id long,
    doc_ids array<long>, doc_lengths array<long>,
    n_terminals int, left binary, right binary, lengths binary, sequence binary"""
# Each row can be megabytes in size, so the writer must check its buffer size after every row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class TokenStore:
    """A directory of token shards. Token ids are returned as packed little-endian uint32 bytes."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_bytes: int = BLOCK_BYTES,
    ) -> None:
        """Tokenize each text in full, append `end_id`, and write the store, which must not exist.

        A null or empty text is encoded as `end_id` alone. Rows are not deduplicated: those with the
        same `doc_id` are stored together in a deterministic order, and null ids sort last. A shard
        closes after `shard_bytes` of text but never splits a document. Empty input gives no shards.
        """
        tokenizer = broadcast_tokenizer(self.spark, tokenizer_path)

        def to_shards(batches: Batches) -> Iterator[list]:
            offset = 0
            for batch in rebatch_by_text_size(batches, shard_bytes):
                token_ids, starts = encoder_for(tokenizer.value).encode(batch["text"])
                grammar = compress(np.insert(token_ids, starts[1:], end_id))
                yield [
                    [value]
                    for value in _build_shard_row(
                        batch, offset, np.diff(starts) + 1, grammar
                    )
                ]
                offset += len(grammar)

        sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
        texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
        ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        partitioned = ordered.select(
            spark_partition_id().alias("part"), "doc_id", "text"
        )
        writer = map_batches(partitioned, to_shards, _SHARD_SCHEMA).write.options(
            **_WRITE_OPTIONS
        )
        writer.parquet(f"{self.path}/shards")

        part_sizes = self._shards().groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
        part_start = F.sum("n_ids").over(Window.orderBy("part")) - col("n_ids")
        part_sizes.select("part", part_start.alias("part_start")).write.parquet(
            f"{self.path}/parts"
        )

    def read(self, doc_ids: range | None = None) -> DataFrame:
        """Read documents as (doc_id, start, n_tokens, ids), optionally filtered to `doc_ids`.

        `start` is the offset of the document's first token in the whole store.
        """
        shards = self._placed_shards()
        if doc_ids is not None:
            low, high = sorted((doc_ids.start, doc_ids.stop))
            shards = shards.filter(
                f"greatest_doc_id >= {low} AND least_doc_id <= {high}"
            )

        def to_documents(batches: Batches) -> Iterator[list]:
            for shard, grammar in _read_grammars(batches):
                shard_doc_ids = shard["doc_ids"].values
                lengths = shard["doc_lengths"].values.to_numpy()
                indices = _find_doc_slots(shard_doc_ids, doc_ids)
                if len(indices):
                    offsets = lengths_to_offsets(lengths)
                    span = offsets[indices[0] : indices[-1] + 2]
                    token_ids = grammar.expand(span[0], span[-1]).astype("<u4")
                    packed = binary_array(token_ids, 4 * (span - span[0])).take(
                        indices - indices[0]
                    )
                    starts = shard["start"].as_py() + offsets[indices]
                    yield [
                        shard_doc_ids.take(indices),
                        starts,
                        lengths[indices],
                        packed,
                    ]

        fields = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(shards, to_documents, fields)

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read the token ids at offsets [`start`, `stop`), as one (start, ids) row per shard."""

        def to_slices(batches: Batches) -> Iterator[list]:
            for shard, grammar in _read_grammars(batches):
                shard_start = shard["start"].as_py()
                token_ids = grammar.expand(
                    max(start - shard_start, 0), stop - shard_start
                )
                yield [[max(start, shard_start)], [token_ids.astype("<u4").tobytes()]]

        overlaps = (col("start") < stop) & (col("start") + col("n_ids") > start)
        shards = self._placed_shards().filter(overlaps)
        return map_batches(shards, to_slices, "start long, ids binary")

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _placed_shards(self) -> DataFrame:
        parts = self.spark.read.schema("part int, part_start long").parquet(
            f"{self.path}/parts"
        )
        joined = self._shards().join(broadcast_if_small(parts), "part")
        return joined.withColumn("start", col("part_start") + col("offset"))


def _build_shard_row(
    batch: pa.RecordBatch, offset: int, lengths: np.ndarray, grammar: Grammar
) -> list:
    doc_ids = batch["doc_id"].to_pylist()
    non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None] or [None]
    arrays = [_to_byte_planes(getattr(grammar, name)) for name in _GRAMMAR_ARRAYS]
    location = [batch["part"][0].as_py(), offset, len(grammar)]
    return [
        *location,
        non_null_ids[0],
        non_null_ids[-1],
        doc_ids,
        lengths,
        grammar.n_terminals,
        *arrays,
    ]


def _read_grammars(batches: Batches) -> Iterator[tuple[pa.StructScalar, Grammar]]:
    for batch in batches:
        for shard in batch.to_struct_array():
            arrays = (
                _from_byte_planes(shard[name].as_py()) for name in _GRAMMAR_ARRAYS
            )
            yield shard, Grammar(shard["n_terminals"].as_py(), *arrays)


def _find_doc_slots(shard_doc_ids: pa.Array, doc_ids: range | None) -> np.ndarray:
    if doc_ids is None:
        return np.arange(len(shard_doc_ids))
    return np.flatnonzero(
        [
            doc_id is not None and doc_id in doc_ids
            for doc_id in shard_doc_ids.to_pylist()
        ]
    )


def _to_byte_planes(values: np.ndarray) -> bytes:
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.flatten().view("<i4")
