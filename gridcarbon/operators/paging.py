"""Reassembly of paginated downloads.

A fetch starts at offset 0 and advances by each page's length until it reaches a partial page. Pages
outside that offset sequence are ignored, and a missing or invalid page within it aborts the fetch.
All functions expect pages parsed by `parse_envelopes`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from gridcarbon.sources.envelopes import classify_page_error

COMPLETE = "complete"

_OFFSETS_PER_BLOCK = 1_000_000
_INITIAL_STATE_SQL = """
    named_struct(
        'next_offset', 0L,
        'record_count', 0L,
        'outcome', string(NULL),
        'legs', CAST(array() AS array<struct<
            first_offset: long, last_offset: long, step: long, held: int, records_before: long>>)
    )
"""


def resolve_fetches(pages: DataFrame) -> DataFrame:
    """Return one row per fetch with its `outcome`, `record_count` and offset ranges read (`legs`).

    The outcome is 'complete', 'missing_page', 'bad_length', 'http_error' or 'broken'. Runs of
    similar pages are collapsed first, so a fetch of any length is resolved in a few steps.
    """
    fetches = (
        _group_page_runs(pages)
        .groupBy("fetch_id")
        .agg(collect_list("stretch").alias("all"))
    )
    final_state = aggregate(
        sort_array("all"), expr(_INITIAL_STATE_SQL), _advance_fetch_state
    )
    return fetches.select("fetch_id", final_state.alias("path")).select(
        "fetch_id",
        coalesce("path.outcome", lit("missing_page")).alias("outcome"),
        "path.record_count",
        "path.legs",
    )


def select_fetched_pages(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the pages in each complete fetch's offset sequence, with a `records_before` count."""
    offset_ranges = fetches.filter(col("outcome") == COMPLETE).select(
        "fetch_id", inline("legs")
    )
    offsets = posexplode(sequence("first_offset", "last_offset", "step"))
    expected_pages = offset_ranges.select(
        "*", offsets.alias("page_no", "page_offset")
    ).select(
        "fetch_id",
        col("page_offset").cast("int"),
        expr("records_before + bigint(page_no) * held AS records_before"),
    )
    return pages.join(expected_pages, ["fetch_id", "page_offset"])


def page_records(fetched_pages: DataFrame) -> DataFrame:
    """Explode `select_fetched_pages` output into records, numbered in order from 1 per fetch."""
    exploded = fetched_pages.select(
        "*", posexplode("records").alias("position", "record")
    )
    record_no = col("records_before") + col("position") + 1
    return exploded.select(
        "fetch_id", record_no.alias("record_no"), "record.*", "page_id", "fetched_at"
    )


def _group_page_runs(pages: DataFrame) -> DataFrame:
    """Group consecutive pages with the same length, record count and outcome into runs."""
    step, offset = col("step"), col("offset")
    outcome = coalesce(
        when(col("page_length") < 1, "bad_length"),
        classify_page_error(),
        when(array_size("records") < col("page_length"), COMPLETE),
    )
    page_metadata = pages.filter(col("page_offset") >= 0).select(
        "fetch_id",
        col("page_offset").cast("long").alias("offset"),
        greatest("page_length", lit(1)).cast("long").alias("step"),
        coalesce(array_size("records"), lit(0)).alias("held"),
        outcome.alias("outcome"),
    )
    group_keys = ["fetch_id", "step", "held", "outcome", offset % step]
    group_keys.append(floor(offset / _OFFSETS_PER_BLOCK))
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(offset))
    bounds = F.max(offset).alias("last_offset"), F.min(offset).alias("first_offset")
    return (
        page_metadata.withColumn("origin", offset - row_number * step)
        .groupBy(*group_keys, "origin")
        .agg(struct(*bounds, "step", "held", "outcome").alias("stretch"))
    )


def _advance_fetch_state(path: Column, stretch: Column) -> Column:
    """Advance the fetch state `path` through the page run `stretch` if it contains the next offset."""
    start = path["next_offset"]
    last = stretch["last_offset"]
    step = stretch["step"]
    contains_next_offset = (
        path["outcome"].isNull()
        & start.between(stretch["first_offset"], last)
        & ((last - start) % step == 0)
    )
    end = when(stretch["outcome"].isNull(), last).otherwise(start)
    page_count = call_function("div", end - start, step) + 1
    offset_range = struct(
        start.alias("first_offset"),
        end.alias("last_offset"),
        step.alias("step"),
        stretch["held"].alias("held"),
        path["record_count"].alias("records_before"),
    )
    next_state = struct(
        (end + step).alias("next_offset"),
        (path["record_count"] + page_count * stretch["held"]).alias("record_count"),
        stretch["outcome"].alias("outcome"),
        concat(path["legs"], array(offset_range)).alias("legs"),
    )
    return when(contains_next_offset, next_state).otherwise(path)
