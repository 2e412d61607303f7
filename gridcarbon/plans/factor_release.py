"""Release a new version of the emission factors to a warehouse with published marts."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, count_if, lit

from gridcarbon.operators.emissions import FALLBACK_FUEL, lookup_factors
from gridcarbon.plans.build import build_models
from gridcarbon.plans.warehouse import Warehouse
from gridcarbon.schemas import FACTOR_COLUMN
from gridcarbon.scratch import materialize
from gridcarbon.session import run_concurrently
from gridcarbon.sources.factors import validate_factor_files

_log = logging.getLogger(__name__)


class FactorRelease(NamedTuple):
    """Release outcome: 'released', with changed factor and reading counts, or 'refused'."""

    status: str
    changed_factors: int = 0
    changed_readings: int = 0
    reasons: tuple[str, ...] = ()


def release_factor_file(warehouse: Warehouse, path: str) -> FactorRelease:
    """Run `release_factors` on the CSV file at `path`."""
    raw_text = warehouse.spark.read.text(path, wholetext=True)
    factor_file = raw_text.select(
        lit(path).alias("file_name"), col("value").alias("csv_text")
    )
    return release_factors(warehouse, factor_file)


def release_factors(warehouse: Warehouse, factor_file: DataFrame) -> FactorRelease:
    """Apply the factors in a single (file_name, csv_text) row, all or nothing.

    A valid file replaces all factors and triggers a full rebuild of every model for the currently
    configured respondents. An invalid file is rejected, with the `reasons`.
    """
    current_config = warehouse.marts.recipe()
    if current_config is None:
        raise ValueError(f"No marts have been built in {warehouse.folder.uri}")
    validated_lines = materialize(validate_factor_files(factor_file))
    if reasons := _get_rejection_reasons(validated_lines):
        _log.warning("Refused the factors: %s", ", ".join(reasons))
        return FactorRelease("refused", reasons=reasons)

    factors = validated_lines.select(
        "fuel_type_name", col("factor").alias(FACTOR_COLUMN)
    )
    snapshot = warehouse.readings.snapshot()
    change_counts = run_concurrently(
        warehouse.spark,
        lambda: _count_changed_factors(current_config.factors, factors),
        lambda: _count_affected_readings(
            current_config.staged(snapshot.read()), current_config.factors, factors
        ),
    )
    report = build_models(
        warehouse, snapshot, factors, respondents=current_config.respondents
    )
    if not report.marts_published:
        return FactorRelease("refused", reasons=("failed_checks",))
    return FactorRelease("released", *change_counts)


def _get_rejection_reasons(validated_lines: DataFrame) -> tuple[str, ...]:
    is_fallback = col("fuel_type_name") == FALLBACK_FUEL
    summary = validated_lines.agg(
        count("*"), collect_set("problem"), count_if(is_fallback)
    )
    record_count, errors, fallback_count = summary.first()
    if not record_count:
        return ("no_records",)
    return (*sorted(errors), *([] if fallback_count else ["no_fallback"]))


def _count_changed_factors(old_factors: DataFrame, new_factors: DataFrame) -> int:
    joined = old_factors.withColumnRenamed(FACTOR_COLUMN, "old").join(
        new_factors, "fuel_type_name", "full_outer"
    )
    return joined.filter(~col("old").eqNullSafe(col(FACTOR_COLUMN))).count()


def _count_affected_readings(
    staged: DataFrame, old_factors: DataFrame, new_factors: DataFrame
) -> int:
    effective_factor = coalesce("own_factor", "fallback_factor")
    fuel_counts = lookup_factors(staged.groupBy("fuel_type_name").count(), old_factors)
    joined = lookup_factors(
        fuel_counts.select("fuel_type_name", "count", effective_factor.alias("old")),
        new_factors,
    )
    return (
        joined.filter(~col("old").eqNullSafe(effective_factor))
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )
