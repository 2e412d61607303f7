"""Enrichment of readings with emission factors.

Factors are matched on the exact fuel name. The usual factor tables are labelled grams per kWh but
hold values in kilograms; nothing here rescales them, so results are in the same unit as the factors.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays

from gridcarbon.functions.measures import KWH_PER_MWH, co2_grams
from gridcarbon.operators.joins import broadcast_if_small
from gridcarbon.schemas import FACTOR_COLUMN, FACTOR_TYPE

FALLBACK_FUEL = "Other"
MAX_INLINE_FACTORS = 64

_READING_COLUMNS = (
    "energy_data_id",
    "period_utc",
    "period_hour",
    "respondent",
    "respondent_name",
    "fuel_type",
    "fuel_type_name",
    "generation_mw",
    "generation_units",
    "loaded_at",
)
_log = logging.getLogger(__name__)


def has_fallback(factors: DataFrame) -> bool:
    """Return whether `factors` contains the fallback fuel, logging an error if it does not."""
    if factors.filter(col("fuel_type_name") == FALLBACK_FUEL).isEmpty():
        _log.error(
            "The factors lack the fallback fuel '%s'; no mart is updated", FALLBACK_FUEL
        )
        return False
    return True


def lookup_factors(df: DataFrame, factors: DataFrame) -> DataFrame:
    """Add `own_factor` for each row's `fuel_type_name`, and the table-wide `fallback_factor`.

    Either is null if it is missing from `factors`. A small table without duplicate names is inlined
    as a map literal, which avoids a join. Any other table is joined, so a duplicate name duplicates
    the matching rows, which the uniqueness checks then detect.
    """
    fuel_factors = factors.select(
        "fuel_type_name", col(FACTOR_COLUMN).cast(FACTOR_TYPE).alias("own_factor")
    )
    first_rows = fuel_factors.filter(col("fuel_type_name").isNotNull()).take(
        MAX_INLINE_FACTORS + 1
    )
    lookup = dict(first_rows)
    if 0 < len(lookup) == len(first_rows) <= MAX_INLINE_FACTORS:
        factor_map = map_from_arrays(lit(list(lookup)), lit(list(lookup.values())))
        enriched = df.withColumn(
            "own_factor", factor_map[col("fuel_type_name")].cast(FACTOR_TYPE)
        )
        fallback = lit(lookup.get(FALLBACK_FUEL))
    else:
        enriched = df.join(broadcast_if_small(fuel_factors), "fuel_type_name", "left")
        fallback_rows = fuel_factors.filter(col("fuel_type_name") == FALLBACK_FUEL)
        fallback = fallback_rows.agg(F.max("own_factor")).scalar()
    return enriched.withColumn("fallback_factor", fallback.cast(FACTOR_TYPE))


def with_factor(df: DataFrame, factors: DataFrame) -> DataFrame:
    """Add the factor for each row's `fuel_type_name`, and flag rows imputed with the fallback.

    Returns no rows if `factors` lacks the fallback fuel, so that totals are never partial.
    """
    enriched = lookup_factors(df, factors).filter(col("fallback_factor").isNotNull())
    return enriched.select(
        *df.columns,
        coalesce("own_factor", "fallback_factor").alias(FACTOR_COLUMN),
        col("own_factor").isNull().alias("is_emissions_factor_imputed"),
    )


def with_emissions(staged: DataFrame, factors: DataFrame) -> DataFrame:
    """Add the emission factor (see `with_factor`) and `co2_grams` to each staged reading."""
    enriched = with_factor(staged.select(*_READING_COLUMNS), factors)
    return enriched.withColumn("co2_grams", co2_grams("generation_mw", FACTOR_COLUMN))


def build_emissions_view_sql(staged_query: str, factors_table: str) -> str:
    """Build catalog view SQL equivalent to `with_emissions`, for factors that passed their checks."""
    fallback_sql = f"SELECT max({FACTOR_COLUMN}) FROM {factors_table} WHERE fuel_type_name = '{FALLBACK_FUEL}'"
    return f"""
        SELECT *, generation_mw * {KWH_PER_MWH} * {FACTOR_COLUMN} AS co2_grams
        FROM (
            SELECT {", ".join(_READING_COLUMNS)},
                   ifnull(listed.{FACTOR_COLUMN}, ({fallback_sql})) AS {FACTOR_COLUMN},
                   isnull(listed.{FACTOR_COLUMN}) AS is_emissions_factor_imputed
            FROM ({staged_query}) LEFT JOIN {factors_table} AS listed USING (fuel_type_name)
            WHERE ({fallback_sql}) IS NOT NULL
        )
    """
