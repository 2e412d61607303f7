"""Monitoring of the raw source feed, before it is stored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from gridcarbon.functions.measures import approx_quantiles
from gridcarbon.schemas import KEY_COLUMNS
from gridcarbon.sources.envelopes import classify_page_error

# With 2^14 entries the sketch is exact up to 16,384 readings, and accurate to 0.8% beyond that.
_SKETCH_LG_K = 14


def paging_audit(parsed_pages: DataFrame) -> DataFrame:
    """Classify each fetch as 'complete', 'failed', 'repeats' (duplicate records) or 'mismatch'.

    Offset pagination can skip or duplicate records at page boundaries, so the received record
    count is compared with the total declared by the source.
    """
    is_valid_page = classify_page_error().isNull()
    exploded = parsed_pages.select(
        "fetch_id",
        is_valid_page.alias("is_good"),
        when(is_valid_page, col("declared_total")).alias("declared_total"),
        posexplode_outer(when(is_valid_page, col("records"))).alias(
            "position", "record"
        ),
    )
    is_page_start = coalesce("position", lit(0)) == 0
    key_counts = exploded.groupBy(
        "fetch_id", *(f"record.{name}" for name in KEY_COLUMNS)
    ).agg(
        count_if(is_page_start).alias("pages"),
        count_if(~col("is_good")).alias("bad_pages"),
        count("position").alias("records"),
        F.max("declared_total").alias("declared_total"),
    )
    fetch_counts = key_counts.groupBy("fetch_id").agg(
        *(F.sum(name).alias(name) for name in ("pages", "bad_pages", "records")),
        count_if(col("records") > 0).alias("distinct_keys"),
        F.max("declared_total").alias("declared_total"),
    )
    verdict = (
        when(col("bad_pages") > 0, "failed")
        .when(col("records") > col("distinct_keys"), "repeats")
        .when(col("records") == col("declared_total"), "complete")
        .otherwise("mismatch")
    )
    return fetch_counts.withColumn("verdict", verdict)


def summarize_value_distribution(
    records: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Return the exact min and max and the approximate quantiles of each operator's values."""
    value = col("value").cast("double")
    return records.groupBy("respondent").agg(
        count("*").alias("records"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *approx_quantiles(value, {"p01": 0.01, "p50": 0.5, "p99": 0.99}, rank_error),
    )


def distinct_readings(feed: DataFrame) -> DataFrame:
    """Estimate the distinct readings per operator, plus a total row with a null `respondent`.

    A theta sketch depends only on the set of keys, so row order and duplicates do not affect it.
    Operators never share a reading, so their estimates can be summed.
    """
    sketch = theta_sketch_agg(xxhash64(*KEY_COLUMNS), _SKETCH_LG_K)
    operator_counts = (
        feed.dropna(subset=KEY_COLUMNS)
        .groupBy("respondent")
        .agg(
            count("*").alias("records"),
            theta_sketch_estimate(sketch).alias("distinct_readings"),
        )
    )
    totals = (
        coalesce(F.sum(name), lit(0)) for name in ("records", "distinct_readings")
    )
    return operator_counts.union(operator_counts.agg(lit(None), *totals))
