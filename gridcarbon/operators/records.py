"""Validate raw string records and parse the valid ones into typed readings."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    octet_length,
    struct,
    when,
)

from gridcarbon.functions.parsing import is_number, parse_decimal, parse_hour
from gridcarbon.schemas import FIELDS, MEGAWATTS
from gridcarbon.tasks import spread

# Maximum length, in characters, of each string column in the readings table.
MAX_LENGTHS = {
    "respondent": 50,
    "respondent_name": 255,
    "fueltype": 10,
    "type_name": 255,
    "value_units": 50,
}


def parse_records(records: DataFrame) -> DataFrame:
    """Parse `period` and `value`, using null on failure, and add an `is_valid` flag."""
    parsed = struct(parse_hour("period"), parse_decimal("value", MEGAWATTS))
    # Catalyst inlines a projected expression into every filter that references it. Generator
    # output is not inlined, so each record is parsed only once.
    typed = (
        records.select("*", inline(array(parsed)).alias("typed_period", "typed_value"))
        .withColumns({"period": col("typed_period"), "value": col("typed_value")})
        .drop("typed_period", "typed_value")
    )
    conditions = [col(name).isNotNull() for name in FIELDS]
    conditions += [~_is_too_long(name) for name in MAX_LENGTHS]
    return typed.withColumn("is_valid", reduce(and_, conditions))


def valid_records(records: DataFrame) -> DataFrame:
    """Return the parsed records that pass validation. Extra columns are preserved."""
    return parse_records(records).filter("is_valid").drop("is_valid")


def deduplicate_valid_records(feed: DataFrame) -> DataFrame:
    """Return the `valid_records` of a feed with duplicate deliveries removed."""
    return spread(valid_records(feed), "record_id").distinct()


def invalid_records(records: DataFrame) -> DataFrame:
    """Return the raw records that fail validation, with their errors in `problems`."""
    return records.filter(is_invalid()).withColumn("problems", problems())


def find_violations(feed: DataFrame) -> DataFrame:
    """Return one row per feed record and invalid field, with the reason and the raw value."""
    violations = invalid_records(feed).select(
        "record_id", "pulled_at", inline("problems")
    )
    return violations.select(
        "record_id", "column_name", "pulled_at", "reason", "received"
    ).distinct()


def is_invalid() -> Column:
    """Return a condition that is true if any field of a raw record fails validation."""
    return coalesce(*map(_rejection_reason, FIELDS)).isNotNull()


def problems() -> Column:
    """Return a raw record's validation errors as an array of (column_name, reason, received)."""
    field_checks = [
        struct(
            lit(name).alias("column_name"),
            _rejection_reason(name).alias("reason"),
            col(name).alias("received"),
        )
        for name in FIELDS
    ]
    return F.filter(array(*field_checks), lambda check: check["reason"].isNotNull())


def _rejection_reason(name: str) -> Column:
    reason = when(col(name).isNull(), "missing")
    if name == "period":
        return reason.when(parse_hour(name).isNull(), "bad_period")
    if name == "value":
        parse_error = when(is_number(name), "out_of_range").otherwise("bad_number")
        return reason.when(parse_decimal(name, MEGAWATTS).isNull(), parse_error)
    return reason.when(_is_too_long(name), "too_long")


def _is_too_long(name: str) -> Column:
    # Counting characters scans the string, so check byte length first to short-circuit most rows.
    return (octet_length(name) > MAX_LENGTHS[name]) & (length(name) > MAX_LENGTHS[name])
