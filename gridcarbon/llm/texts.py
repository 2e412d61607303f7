"""Shared helpers for text operators: word patterns and Python UDFs over bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridcarbon.llm.arrays import rebatch_by_text_size
from gridcarbon.shipping import ship_package

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
BLOCK_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col_name), lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_or_empty())


def arrow_schema(fields: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(fields))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], fields: str
) -> DataFrame:
    """Apply `func` to each partition. It must yield each output batch as a list of columns."""
    schema = arrow_schema(fields)

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            if columns:
                yield pa.record_batch(list(columns), schema=schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(map_partition, fields)


def map_texts(df: DataFrame, func: Callable[[str], Sequence], fields: str) -> DataFrame:
    """Replace the `text` column, which must not contain nulls, with the `fields` from `func`."""
    result_schema = arrow_schema(fields)

    def map_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, BLOCK_BYTES):
            results = zip(*map(func, batch["text"].to_pylist()), strict=True)
            batch = batch.drop_columns("text")
            for field, values in zip(result_schema, results, strict=True):
                batch = batch.append_column(field, pa.array(values, field.type))
            yield batch

    ship_package(df.sparkSession)
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(fields)])
    return df.mapInArrow(map_partition, schema)
