"""Table schemas and shared column names. All timestamps are timezone-naive and in UTC."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
UTC_TIME = TimestampNTZType()
MEGAWATTS = DecimalType(15, 2)
TOTAL_MEGAWATTS = DecimalType(28, 2)
TOTAL_GRAMS = DecimalType(38, 5)
FACTOR_TYPE = DecimalType(10, 6)

FACTOR_COLUMN = "emissions_factor_gco2_per_kwh"
INTENSITY_COLUMN = "carbon_intensity_g_per_kwh"

# A reading has seven fields: three form the natural key; a later pull may update the other four.
FIELDS = (
    "period",
    "respondent",
    "respondent_name",
    "fueltype",
    "type_name",
    "value",
    "value_units",
)
KEY_COLUMNS = ("period", "respondent", "fueltype")
REVISABLE_COLUMNS = tuple(name for name in FIELDS if name not in KEY_COLUMNS)
SERIES_KEY = ("respondent", "fueltype")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


READING = build_schema(
    id=LONG,
    period=UTC_TIME,
    respondent=TEXT,
    respondent_name=TEXT,
    fueltype=TEXT,
    type_name=TEXT,
    value=MEGAWATTS,
    value_units=TEXT,
    created_at=UTC_TIME,
)

FEED_RECORD = build_schema(
    record_id=LONG, pulled_at=UTC_TIME, **dict.fromkeys(FIELDS, TEXT)
)

API_PAGE = build_schema(
    page_id=LONG,
    fetch_id=LONG,
    fetched_at=UTC_TIME,
    page_offset=INT,
    page_length=INT,
    http_status=INT,
    body=TEXT,
)

CHARGE_SESSION = build_schema(
    session_id=LONG,
    account_id=LONG,
    respondent=TEXT,
    plugged_at=UTC_TIME,
    unplugged_at=UTC_TIME,
    energy_kwh=DecimalType(9, 3),
    max_kw=DecimalType(5, 1),
)

EMISSION_FACTOR = build_schema(
    fuel_type_name=TEXT, emissions_factor_gco2_per_kwh=FACTOR_TYPE
)

FACTOR_UPDATE = build_schema(
    revision_id=LONG,
    fuel_type_name=TEXT,
    valid_from=UTC_TIME,
    emissions_factor_gco2_per_kwh=FACTOR_TYPE,
)

FACTOR_FILE = build_schema(file_name=TEXT, csv_text=TEXT)

HOURLY_INTENSITY = build_schema(
    period_utc=UTC_TIME,
    respondent=TEXT,
    respondent_name=TEXT,
    period_hour=INT,
    total_co2_grams=TOTAL_GRAMS,
    total_generation_mw=TOTAL_MEGAWATTS,
    carbon_intensity_g_per_kwh=DOUBLE,
)

DAILY_INTENSITY = build_schema(
    day=DATE,
    respondent=TEXT,
    hours=LONG,
    total_co2_grams=TOTAL_GRAMS,
    total_generation_mw=TOTAL_MEGAWATTS,
    carbon_intensity_g_per_kwh=DOUBLE,
)

FUEL_MIX = build_schema(
    period_utc=UTC_TIME,
    period_hour=INT,
    respondent=TEXT,
    respondent_name=TEXT,
    fuel_type=TEXT,
    fuel_type_name=TEXT,
    generation_mw=MEGAWATTS,
    co2_grams=TOTAL_GRAMS,
    total_generation_mw=TOTAL_MEGAWATTS,
    total_co2_grams=TOTAL_GRAMS,
    generation_share=DOUBLE,
    emissions_share=DOUBLE,
)
