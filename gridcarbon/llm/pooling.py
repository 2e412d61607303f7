"""Aggregate the seeds of a corpus by hash, without creating one Spark row per word.

Documents are grouped into blocks. Each block emits partial aggregates ("facts") once per distinct
seed. Spark shuffles them by hash range to compute global results ("answers"), then cogroups those
with the originating blocks. Each shuffled row packs all the data for one (block, range) pair.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from gridcarbon.llm import arrays
from gridcarbon.llm.texts import BLOCK_BYTES, arrow_schema
from gridcarbon.shipping import ship_package

_BLOCKS_PER_TASK = 4


class KeyGroups:
    """Sort-based grouping by unsigned key. `keys` holds the distinct keys in ascending order."""

    def __init__(self, keys: np.ndarray):
        self._order, self._sorted = _sorted(keys)
        self._is_bound = np.ones(len(keys) + 1, bool)
        self._is_bound[1:-1] = self._sorted[1:] != self._sorted[:-1]
        boundaries = np.flatnonzero(self._is_bound)
        self._starts = boundaries[:-1]
        self.counts = np.diff(boundaries)

    @cached_property
    def keys(self) -> np.ndarray:
        return self._sorted[self._starts]

    def varies(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the groups that have more than one distinct value."""
        non_first = np.flatnonzero(~self._is_bound)
        changes = non_first[
            values[self._order[non_first]] != values[self._order[non_first - 1]]
        ]
        varies = np.zeros(len(self._starts), bool)
        varies[self._starts.searchsorted(changes) - 1] = True
        return varies

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-item values into one value per group."""
        return ufunc.reduceat(values[self._order], self._starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Broadcast per-group values back to the items, in their original order."""
        result = np.empty(len(self._order), values.dtype)
        result[self._order] = np.repeat(values, self.counts)
        return result


class BlockQuery(ABC):
    """A corpus-wide aggregation over one block's `seeds`. Facts and answers are numeric columns."""

    FACTS: Sequence[str]
    ANSWERS: Sequence[str]
    FIELDS: str
    seeds: KeyGroups

    @abstractmethod
    def facts(self) -> list[np.ndarray]:
        """Return this block's partial aggregates for each distinct seed."""

    @staticmethod
    @abstractmethod
    def answers(*facts: np.ndarray) -> list[np.ndarray]:
        """Return one answer per fact, given the facts from all blocks for one hash range."""

    @abstractmethod
    def result(self, *answers: np.ndarray) -> list:
        """Build the output columns in `FIELDS` from the answers for each seed occurrence."""


def estimate_block_count(df: DataFrame) -> int:
    """Estimate the number of blocks needed to keep blocks small and all tasks busy."""
    total_bytes = df.select(F.sum(octet_length("text"))).first()[0] or 0
    return max(ceil(total_bytes / BLOCK_BYTES), _min_tasks(df))


def estimate_task_count(df: DataFrame, n_blocks: int) -> int:
    return max(n_blocks // _BLOCKS_PER_TASK, _min_tasks(df))


def run_block_queries(
    df: DataFrame, n_blocks: int, query_cls: type[BlockQuery], *query_args
) -> DataFrame:
    """Run `query_cls(block, *query_args)` per block. Rows with the same `doc_id` share a block."""
    facts_ddl = _fields(query_cls.FACTS)
    answers_ddl = _fields(query_cls.ANSWERS)
    facts_schema, answers_schema, result_schema = map(
        arrow_schema, (facts_ddl, answers_ddl, query_cls.FIELDS)
    )

    def compute_facts(block: pa.Table) -> pa.Table:
        query = query_cls(block, *query_args)
        counts = np.bincount(((query.seeds.keys >> 32) * n_blocks >> 32).view(np.int64))
        ranges = np.flatnonzero(counts)
        key_columns = [pa.repeat(block["block"][0], len(ranges)), ranges]
        planes = _pack_byte_planes(
            query.facts(), query_cls.FACTS, arrays.lengths_to_offsets(counts[ranges])
        )
        return pa.table([*key_columns, *planes], schema=facts_schema)

    def compute_answers(facts: pa.Table) -> pa.Table:
        _, offsets = arrays.flatten_texts(facts["byte0"].combine_chunks())
        planes = _pack_byte_planes(
            query_cls.answers(*_unpack_byte_planes(facts, query_cls.FACTS)),
            query_cls.ANSWERS,
            offsets,
        )
        return pa.table(
            [facts["block"], facts["range"], *planes], schema=answers_schema
        )

    def build_result(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(answers):
            return result_schema.empty_table()
        query = query_cls(block, *query_args)
        seed_answers = _unpack_byte_planes(answers.sort_by("range"), query_cls.ANSWERS)
        columns = query.result(*map(query.seeds.spread, seed_answers))
        return (
            pa.table(columns, schema=result_schema)
            if columns
            else result_schema.empty_table()
        )

    ship_package(df.sparkSession)
    n_tasks = estimate_task_count(df, n_blocks)
    blocks = df.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks)))
    blocks = blocks.repartition(n_tasks, "block").groupBy("block")
    facts_df = blocks.applyInArrow(compute_facts, facts_ddl).repartition(
        n_tasks, "range"
    )
    answers_df = (
        facts_df.groupBy("range")
        .applyInArrow(compute_answers, answers_ddl)
        .repartition(n_tasks, "block")
    )
    return blocks.cogroup(answers_df.groupBy("block")).applyInArrow(
        build_result, query_cls.FIELDS
    )


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and the sorted keys.

    Sorting the keys' high bits with the index packed into the low bits is faster than `argsort`.
    A stable `argsort` fixes up any keys left out of order by the truncation.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = np.left_shift(keys, 64 - 8 * keys.itemsize, dtype=np.uint64)
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    keys = keys[order]
    if (keys[1:] < keys[:-1]).any():
        fixup_order = np.argsort(keys, kind="stable")
        return order[fixup_order], keys[fixup_order]
    return order, keys


def _min_tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _fields(dtypes: Sequence[str]) -> str:
    n_bytes = sum(np.dtype(dtype).itemsize for dtype in dtypes)
    return ", ".join(
        ["block long, range long", *(f"byte{n} binary" for n in range(n_bytes))]
    )


def _pack_byte_planes(
    columns: list, dtypes: Sequence[str], offsets: np.ndarray
) -> Iterator[pa.Array]:
    """Yield one binary column per byte position, so that low-entropy bytes compress well."""
    for column, dtype in zip(columns, dtypes, strict=True):
        values = np.ascontiguousarray(column, dtype)
        for plane in values.view(np.uint8).reshape(-1, values.itemsize).T:
            yield arrays.binary_array(plane.copy(), offsets)


def _unpack_byte_planes(table: pa.Table, dtypes: Sequence[str]) -> Iterator[np.ndarray]:
    columns = table.drop_columns(["block", "range"]).columns
    planes = (arrays.flatten_texts(column.combine_chunks())[0] for column in columns)
    for dtype in map(np.dtype, dtypes):
        yield np.stack([next(planes) for _ in range(dtype.itemsize)], axis=1).view(
            dtype
        ).ravel()
