"""The staging layer: stored readings with analyst-facing column names."""

from collections.abc import Collection

from pyspark.sql import DataFrame

# Maps source column names to staging names, in output column order.
STAGING_COLUMN_MAP = {
    "id": "energy_data_id",
    "period": "period_utc",
    "respondent": "respondent",
    "respondent_name": "respondent_name",
    "fueltype": "fuel_type",
    "type_name": "fuel_type_name",
    "value": "generation_mw",
    "value_units": "generation_units",
    "created_at": "loaded_at",
}
REQUIRED_COLUMNS = ("period", "respondent", "fueltype", "value")

_REQUIRED_NOT_NULL_SQL = " AND ".join(
    f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS
)
_SELECT_EXPRS = [
    *(
        f"{source_col} AS {staging_col}"
        for source_col, staging_col in STAGING_COLUMN_MAP.items()
    ),
    "hour(period) AS period_hour",
]


def stage(readings: DataFrame, respondents: Collection[str] | None = None) -> DataFrame:
    """Rename columns, add the UTC hour and drop readings with a null key or value.

    Values are not trimmed, case-normalized or converted. Duplicates, zeros and negatives are kept.
    If `respondents` is given, only rows that exactly match one of those codes are staged.
    """
    return readings.filter(_build_staging_filter(respondents)).selectExpr(
        *_SELECT_EXPRS
    )


def build_staging_view_sql(
    source_query: str, respondents: Collection[str] | None = None
) -> str:
    """Build the SQL for a catalog view that applies `stage` to `source_query`."""
    return f"SELECT {', '.join(_SELECT_EXPRS)} FROM ({source_query}) WHERE {_build_staging_filter(respondents)}"


def _build_staging_filter(respondents: Collection[str] | None) -> str:
    if respondents is None:
        return _REQUIRED_NOT_NULL_SQL
    codes = ", ".join(map(_to_sql_literal, sorted(set(respondents)))) or "NULL"
    return f"{_REQUIRED_NOT_NULL_SQL} AND respondent IN ({codes})"


def _to_sql_literal(text: str) -> str:
    return f"'{text}'" if text.isalnum() else f"string(X'{text.encode().hex()}')"
