"""Data quality checks, including the twenty that validate the layers of a build."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from gridcarbon.schemas import FACTOR_COLUMN
from gridcarbon.scratch import materialize
from gridcarbon.tasks import bounded_tasks


@dataclass(frozen=True)
class Check:
    """A data quality rule for a relation. A failed 'error' check stops a build; 'warn' does not.

    With a SQL `condition`, every row for which it is false is a failure. Without one, the
    columns must be unique.
    """

    name: str
    columns: tuple[str, ...]
    severity: str = "error"
    condition: str | None = None


def not_null(*columns: str, severity: str = "error") -> list[Check]:
    """Build a not-null check for each column. Each null value counts as one failure."""
    return [
        Check("not_null", (column,), severity, f"{column} IS NOT NULL")
        for column in columns
    ]


def in_range(
    column: str, low: float, high: float, severity: str = "error"
) -> list[Check]:
    """Build a check that a column lies within inclusive bounds. Nulls pass."""
    return [
        Check("in_range", (column,), severity, f"{column} BETWEEN {low} AND {high}")
    ]


def unique(*columns: str, severity: str = "error") -> list[Check]:
    """Build a uniqueness check. Each duplicated value or combination counts as one failure."""
    return [
        Check(
            "unique" if len(columns) == 1 else "unique_combination", columns, severity
        )
    ]


ChecksByModel = Mapping[str, Sequence[Check]]

_STAGED_KEY = ("period_utc", "respondent", "fuel_type")

DECLARED_CHECKS: ChecksByModel = {
    "source": not_null("period", "respondent"),
    "factors": not_null("fuel_type_name", FACTOR_COLUMN) + unique("fuel_type_name"),
    "staged": (
        not_null("energy_data_id", *_STAGED_KEY, "generation_mw")
        + unique("energy_data_id")
        + unique(*_STAGED_KEY)
    ),
    "with_emissions": (
        not_null("energy_data_id", *_STAGED_KEY, "fuel_type_name", "co2_grams")
        + not_null(FACTOR_COLUMN, severity="warn")
        + unique("energy_data_id")
    ),
}
DAILY_MART_CHECKS: ChecksByModel = {
    "daily_intensity": not_null("day", "respondent") + unique("day", "respondent")
}


def run_checks(
    relations: Mapping[str, DataFrame], checks: ChecksByModel = DECLARED_CHECKS
) -> DataFrame:
    """Return one row per relation and check, with its failure count, status and `row_count`."""
    check_counts = chain(
        *(
            compute_check_counts(name, df, checks[name])
            for name, df in relations.items()
        )
    )
    return _with_status(
        reduce(DataFrame.unionByName, check_counts).drop("cell", "condition")
    )


def compute_check_counts(
    model: str, df: DataFrame, checks: Sequence[Check], group_expr: Column | None = None
) -> list[DataFrame]:
    """Compute each check's failure count and `row_count`, overall or per non-empty group.

    All conditions share one scan, and each uniqueness check shuffles only its own columns.
    `group_expr`, returned as `cell`, must be a function of the columns of every uniqueness check.
    """
    group_cols = [] if group_expr is None else [group_expr.alias("cell")]
    row_checks = [check for check in checks if check.condition]
    check_counts = (
        [_count_failing_rows(model, df, row_checks, group_cols)] if row_checks else []
    )
    uniqueness_checks = [check for check in checks if not check.condition]
    check_counts += [
        _count_duplicates(model, df, check, group_cols) for check in uniqueness_checks
    ]
    cell_col = "cell" if group_cols else lit(None).cast("string").alias("cell")
    return [
        counts.select(cell_col, inline("results"), "row_count")
        for counts in check_counts
    ]


def aggregate_check_results(
    check_counts: DataFrame, checks: ChecksByModel
) -> DataFrame:
    """Sum partial counts into the `run_checks` format. Checks without counts report zero rows."""
    defaults = [
        _build_result_struct(model, check, lit(0))
        for model, model_checks in checks.items()
        for check in model_checks
    ]
    declared = check_counts.sparkSession.range(0, 1, 1, 1).select(
        inline(array(*defaults))
    )
    combined = check_counts.unionByName(
        declared.withColumn("row_count", lit(0)), allowMissingColumns=True
    )
    totals = combined.groupBy(*declared.drop("failures").columns).agg(
        F.sum("failures").alias("failures"), F.sum("row_count").alias("row_count")
    )
    return _with_status(totals.drop("condition"))


def count_nulls(df: DataFrame) -> DataFrame:
    """Count the nulls in each column in a single scan."""
    counts = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("failures"),
        )
        for name in df.columns
    ]
    report = df.agg(array(*counts).alias("counts")).select(inline("counts"))
    return report.withColumn("passed", col("failures") == 0)


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of `column`, with total and distinct row counts."""
    row_counts = df.filter(col(column).isNotNull()).groupBy(*df.columns).count()
    value_counts = row_counts.groupBy(column).agg(
        F.sum("count").alias("occurrences"), count("*").alias("distinct_rows")
    )
    return value_counts.filter(col("occurrences") > 1)


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return duplicated keys with their row and distinct value counts. Null keys group together."""
    key_counts = df.groupBy(*key_cols).agg(
        count("*").alias("occurrences"),
        count_distinct(value_col).alias("distinct_values"),
    )
    with bounded_tasks(df):
        return materialize(key_counts.filter(col("occurrences") > 1))


def _with_status(results: DataFrame) -> DataFrame:
    status = (
        when(col("failures") == 0, "pass")
        .when(col("severity") == "error", "fail")
        .otherwise("warn")
    )
    return results.withColumn("status", status)


def _count_failing_rows(
    model: str, df: DataFrame, checks: Sequence[Check], group_cols: Sequence[Column]
) -> DataFrame:
    results = [
        _build_result_struct(model, check, count_if(~expr(check.condition)))
        for check in checks
    ]
    agg_exprs = array(*results).alias("results"), count("*").alias("row_count")
    return df.groupBy(*group_cols).agg(*agg_exprs)


def _count_duplicates(
    model: str, df: DataFrame, check: Check, group_cols: Sequence[Column]
) -> DataFrame:
    is_duplicate = col("count") > 1
    if check.name == "unique":
        is_duplicate &= col(check.columns[0]).isNotNull()
    key_counts = df.groupBy(*check.columns).count()
    return key_counts.groupBy(*group_cols).agg(
        array(_build_result_struct(model, check, count_if(is_duplicate))).alias(
            "results"
        ),
        coalesce(F.sum("count"), lit(0)).alias("row_count"),
    )


def _build_result_struct(model: str, check: Check, failures: Column) -> Column:
    return struct(
        lit(model).alias("model"),
        lit(check.name).alias("check_name"),
        lit(",".join(check.columns)).alias("column_name"),
        lit(check.severity).alias("severity"),
        lit(check.condition or "").alias("condition"),
        failures.alias("failures"),
    )
