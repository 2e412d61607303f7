"""JSON envelopes as the API sends them: {"response": {"total": N, "data": [records]}}.

An envelope is readable if it is well-formed JSON whose response.data is an array of objects.
Fields are read as text, JSON numbers included; absent keys are null and others are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    lit,
    posexplode_outer,
    raise_error,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from gridcarbon.functions.columns import ColumnOrName, as_column
from gridcarbon.functions.parsing import parse_count, parse_whole_number
from gridcarbon.schemas import FIELDS, TEXT, build_schema
from gridcarbon.session import create_local_df
from gridcarbon.sources.folder import Folder

JSON_KEYS = tuple(name.replace("_", "-") for name in FIELDS)
RECORDS_TYPE = ArrayType(build_schema(**dict.fromkeys(FIELDS, TEXT)))
JSON_RECORDS_TYPE = ArrayType(build_schema(**dict.fromkeys(JSON_KEYS, TEXT)))
RESPONSE_SCHEMA = build_schema(total=TEXT, data=JSON_RECORDS_TYPE)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_END_MARKER = "end-of-envelope"
_NUMERIC_TOTAL_KEY = "total-as-number"
_MARKED_RESPONSE_SCHEMA = StructType(
    [*RESPONSE_SCHEMA, *build_schema(**{_NUMERIC_TOTAL_KEY: TEXT})]
)
_MARKED_BODY_SCHEMA = build_schema(
    values=ArrayType(
        build_schema(response=_MARKED_RESPONSE_SCHEMA, **{_END_MARKER: TEXT})
    ),
    malformed=TEXT,
)
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NUMBER_FIELD_PATTERN = (
    rf'("(?:{"|".join(JSON_KEYS)})"\s*+:\s*+)({_JSON_NUMBER_PATTERN})'
)
_TOTAL_FIELD_PATTERN = rf'"total"\s*+:\s*+({_JSON_NUMBER_PATTERN})'


def parse_envelopes(pages_df: DataFrame) -> DataFrame:
    """Parse `body` into `declared_total` and `records`, both null if the envelope is invalid.

    The total must be a JSON number with an integer value, or a string of digits.
    """
    # Spark's parser converts numbers to doubles, so quote them to preserve their exact digits.
    body = regexp_replace("body", _NUMBER_FIELD_PATTERN, '$1"$2"')
    # Reading as a string loses the original JSON type, so copy a numeric total to a second key.
    body = regexp_replace(body, _TOTAL_FIELD_PATTERN, f'$0,"{_NUMERIC_TOTAL_KEY}":"$1"')
    # The parser ignores trailing content after the first value. Append an end marker, which is
    # parsed in the expected position only if the body is exactly one JSON value.
    marked_body = concat(lit('{"values":['), body, lit(f',{{"{_END_MARKER}":""}}]}}'))
    parsed = explode(
        array(from_json(marked_body, _MARKED_BODY_SCHEMA, _STRICT_JSON_OPTIONS))
    ).alias("parsed")

    response = get("parsed.values", 0)["response"]
    total = coalesce(
        parse_whole_number(response[_NUMERIC_TOTAL_KEY]), parse_count(response["total"])
    )
    is_valid = (
        col("parsed.malformed").isNull()
        & (array_size("parsed.values") == 2)
        & get("parsed.values", 1)[_END_MARKER].isNotNull()
        & forall(response["data"], lambda record: record.isNotNull())
    )
    return pages_df.select("*", parsed).select(
        *pages_df.drop("body").columns,
        when(is_valid, total).alias("declared_total"),
        when(is_valid, response["data"].cast(RECORDS_TYPE)).alias("records"),
    )


def explode_envelope_records(
    pages_df: DataFrame, id_column: str, strict: bool = False
) -> DataFrame:
    """Explode each `body` into one row per record, numbered from 1 within its envelope.

    An invalid envelope yields a single row with `record_no` 0 and `is_broken` set. If `strict`,
    it fails the job instead, and the error includes its `id_column` value.
    """
    parsed_df = parse_envelopes(pages_df.select(id_column, "body"))
    records = col("records")
    if strict:
        error_message = concat(lit("Broken envelope: "), col(id_column).cast("string"))
        records = coalesce(records, raise_error(error_message))
    exploded_df = parsed_df.select(
        id_column,
        col("records").isNull().alias("is_broken"),
        posexplode_outer(records).alias("position", "record"),
    )
    return exploded_df.filter(col("is_broken") | col("position").isNotNull()).select(
        id_column,
        coalesce(col("position") + 1, lit(0)).alias("record_no"),
        "is_broken",
        "record.*",
    )


def read_envelope_files(
    spark: SparkSession, path: str, strict: bool = False
) -> DataFrame:
    """Apply `explode_envelope_records` to a directory with one envelope per file, indented or not."""
    files_df = spark.read.text(path, wholetext=True).select(
        "_metadata.file_path", "value"
    )
    # Spark skips zero-byte files, so add them back to be reported as invalid envelopes.
    empty_file_rows = [
        (file_path, "") for file_path in Folder(spark, path).empty_files("[^_.]*")
    ]
    pages_df = create_local_df(
        spark, empty_file_rows, build_schema(file_path=TEXT, body=TEXT)
    ).union(files_df)
    return explode_envelope_records(pages_df, "file_path", strict)


def build_response_struct(records: ColumnOrName) -> Column:
    """Build the `response` struct from an array of records, with the array size as `total`."""
    data = as_column(records).cast(JSON_RECORDS_TYPE)
    return struct(array_size(records).alias("total"), data.alias("data"))


def classify_page_error() -> Column:
    """Return a parsed page's error type, 'http_error' or 'broken', or null if it is valid."""
    is_http_ok = col("http_status").eqNullSafe(200)
    return when(~is_http_ok, "http_error").when(col("records").isNull(), "broken")
