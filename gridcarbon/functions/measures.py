"""Emissions arithmetic.

Amounts are multiplied and summed as decimals, so totals do not depend on how the rows are
partitioned and a total of zero is exactly zero. Only the final ratios are doubles.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx, try_divide, when

from gridcarbon.functions.columns import ColumnOrName, as_column
from gridcarbon.schemas import INTENSITY_COLUMN

KWH_PER_MWH = 1000
COMPARISON_DECIMALS = 9
TOTAL_COLUMNS = ("total_co2_grams", "total_generation_mw")


def co2_grams(generation_mw: ColumnOrName, factor: ColumnOrName) -> Column:
    """Compute the CO2 emitted in one hour at `generation_mw`, given an emission factor per kWh."""
    # Factors have a scale of 6, so the per-MWh value needs a scale of 3 and this cast is lossless.
    factor_per_mwh = (as_column(factor) * KWH_PER_MWH).cast("decimal(10,3)")
    return as_column(generation_mw) * factor_per_mwh


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null when `denominator` is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def intensity(co2: ColumnOrName, generation_mw: ColumnOrName) -> Column:
    """Compute CO2 per kWh, returning null when generation is zero."""
    return safe_divide(co2, as_column(generation_mw) * KWH_PER_MWH)


def totals_and_intensity(
    co2: ColumnOrName = "co2_grams", generation_mw: ColumnOrName = "generation_mw"
) -> list[Column]:
    """Return aggregates for total CO2, total generation and their ratio (not a mean of ratios)."""
    total_co2 = F.sum(co2)
    total_generation = F.sum(generation_mw)
    return [
        total_co2.alias("total_co2_grams"),
        total_generation.alias("total_generation_mw"),
        intensity(total_co2, total_generation).alias(INTENSITY_COLUMN),
    ]


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round off floating-point error so that equivalent ratios compare equal."""
    return F.round(value, COMPARISON_DECIMALS)


def approx_quantiles(
    value: ColumnOrName, probabilities: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Return aggregates for the named quantiles, sharing one mergeable sketch of bounded size."""
    quantiles = percentile_approx(
        value, list(probabilities.values()), int(1 / rank_error)
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def clip(value: Column, limit: Column) -> Column:
    """Clamp `value` to the range [-limit, limit], preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
