"""Emission factor lookup tables: the built-in defaults and versions stored as CSV files."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, from_csv, posexplode, split, when

from gridcarbon.functions.parsing import parse_decimal
from gridcarbon.operators.emissions import FALLBACK_FUEL
from gridcarbon.schemas import EMISSION_FACTOR, FACTOR_TYPE
from gridcarbon.session import create_local_df

# Life-cycle emissions in kg CO2e per kWh, for the fuel names that EIA-930 reports.
LIFECYCLE_FACTORS = {
    "Battery storage": "0.0",
    "Coal": "0.92",
    "Natural Gas": "0.49",
    "Nuclear": "0.012",
    "Petroleum": "0.73",
    "Other": "0.15",
    "Pumped storage": "0.011",
    "Solar": "0.041",
    "Solar with integrated battery storage": "0.041",
    "Hydro": "0.011",
    "Wind": "0.011",
}

_CSV_ESCAPE_OPTIONS = {"escape": '"'}
# Fuel names are matched exactly, so preserve whitespace and distinguish empty strings from nulls.
_VERBATIM_CSV_OPTIONS = {
    **_CSV_ESCAPE_OPTIONS,
    "header": "true",
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def get_builtin_factors(spark: SparkSession) -> DataFrame:
    rows = [(name, Decimal(factor)) for name, factor in LIFECYCLE_FACTORS.items()]
    return create_local_df(spark, rows, EMISSION_FACTOR)


def read_factor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read emission factors from CSV with a header. Rows that violate the schema fail the read."""
    reader = spark.read.schema(EMISSION_FACTOR).options(**_VERBATIM_CSV_OPTIONS)
    return reader.csv(path, mode="FAILFAST", multiLine=True)


def write_factor_csv(factors_df: DataFrame, path: str) -> None:
    """Write emission factors to a new directory in the format that `read_factor_csv` expects."""
    factors_df.select(*EMISSION_FACTOR.names).write.options(
        **_VERBATIM_CSV_OPTIONS
    ).csv(path)


def read_factor_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files under `path` as (file_name, csv_text) rows for `validate_factor_files`."""
    files_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.csv")
    return files_df.select("_metadata.file_name", col("value").alias("csv_text"))


def validate_factor_files(files_df: DataFrame) -> DataFrame:
    """Parse each factor file into rows, and flag invalid rows and unusable files.

    An invalid row's `problem` is 'no_name', 'bad_factor' or 'repeated_name'. A file is usable if
    all of its rows are valid and it includes the fallback fuel.
    """
    non_empty_lines = F.filter(split("csv_text", r"\r?\n"), lambda line: line != "")
    lines_df = files_df.select(
        "file_name", posexplode(non_empty_lines).alias("row_no", "line")
    )
    fields = from_csv("line", "name string, factor string", _CSV_ESCAPE_OPTIONS)
    parsed_df = lines_df.filter(col("row_no") > 0).select(
        "file_name",
        "row_no",
        fields["name"].alias("fuel_type_name"),
        parse_decimal(fields["factor"], FACTOR_TYPE).alias("factor"),
    )

    fuel_name = col("fuel_type_name")
    file_window = Window.partitionBy("file_name")
    same_name_window = file_window.orderBy(fuel_name).rangeBetween(
        Window.currentRow, Window.currentRow
    )
    validation_error = (
        when(fuel_name.isNull(), "no_name")
        .when(col("factor").isNull(), "bad_factor")
        .when(count("*").over(same_name_window) > 1, "repeated_name")
    )
    all_rows_valid = count("problem").over(file_window) == 0
    has_fallback = bool_or(fuel_name.eqNullSafe(FALLBACK_FUEL)).over(file_window)
    return parsed_df.withColumn("problem", validation_error).withColumn(
        "file_usable", all_rows_valid & has_fallback
    )
