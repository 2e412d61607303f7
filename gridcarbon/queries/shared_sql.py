"""Common table expressions (CTEs) and SQL fragments shared by several queries."""

FIELDS = "period, respondent, respondent_name, fueltype, type_name, value, value_units"
OUTPUT_FIELDS = FIELDS.replace("value,", "value::DOUBLE AS value,")
KEY = "period, respondent, fueltype"
HOUR_PATTERN = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])'"
NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

INTENSITY_EXPR = "sum(co2)::DOUBLE / nullif(1000 * sum(value), 0)::DOUBLE"
TOTALS_EXPRS = f"""
    sum(co2)::DOUBLE AS total_co2_grams, sum(value)::DOUBLE AS total_generation_mw,
    {INTENSITY_EXPR} AS carbon_intensity_g_per_kwh"""

IN_PULL_WINDOW = """
    period BETWEEN date_trunc('hour', pulled_at) - INTERVAL 60 DAY
               AND date_trunc('hour', pulled_at)"""


def rated(source_table: str = "generation_raw", cte_name: str = "rated") -> str:
    """Build a CTE that enriches readings with an emission `factor`, `imputed` flag and `co2`."""
    return f"""
    {cte_name} AS (
        SELECT *, listed IS NULL AS imputed, ifnull(listed, fallback) AS factor,
               value::DECIMAL(19, 2) * 1000 * factor AS co2
        FROM (
            SELECT r.*, f.emissions_factor_gco2_per_kwh AS listed,
                   (SELECT emissions_factor_gco2_per_kwh FROM emission_factors
                    WHERE fuel_type_name = 'Other') AS fallback
            FROM {source_table} r LEFT JOIN emission_factors f ON f.fuel_type_name = r.type_name)
        WHERE fallback IS NOT NULL)"""


def judged(source_table: str = "generation_feed") -> str:
    """Build the CTEs `judged` (raw records, parsed and validated) and `valid` (typed valid rows)."""
    return f"""
    judged AS (
        SELECT *,
               CASE WHEN regexp_full_match(period, {HOUR_PATTERN}) AND period >= '0001'
                    THEN try_strptime(period, '%Y-%m-%dT%H') END AS typed_period,
               CASE WHEN NOT regexp_full_match(value, {NUMBER_PATTERN}) THEN NULL
                    WHEN abs(try_cast(value AS DOUBLE)) < 0.001 THEN 0
                    ELSE try_cast(trim(value) AS DECIMAL(15, 2)) END AS typed_value,
               ifnull(typed_period IS NOT NULL AND abs(typed_value) < 10000000000000
                      AND length(fueltype) <= 10
                      AND length(respondent) <= 50 AND length(value_units) <= 50
                      AND length(respondent_name) <= 255 AND length(type_name) <= 255,
                      false) AS is_valid
        FROM {source_table}),
    valid AS (
        SELECT * REPLACE (typed_period AS period, typed_value AS value)
        FROM judged WHERE is_valid)"""


def merged(source_table: str) -> str:
    """Build the CTEs `latest` (latest record per key) and `merged` (the table after the upsert)."""
    return f"""
    latest AS (
        SELECT * FROM {source_table}
        QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY pulled_at DESC, record_id DESC) = 1),
    merged AS (
        SELECT {FIELDS}, pulled_at AS last_pulled_at FROM latest
        UNION ALL
        SELECT {FIELDS}, NULL FROM generation_raw ANTI JOIN latest USING ({KEY}))"""


def build_hourly_mart_sql(emissions_cte: str = "rated") -> str:
    return f"""
    SELECT period AS period_utc, respondent, respondent_name,
           hour(period)::INTEGER AS period_hour, {TOTALS_EXPRS}
    FROM {emissions_cte} GROUP BY period, respondent, respondent_name"""


def build_daily_mart_sql(emissions_cte: str = "rated") -> str:
    return f"""
    SELECT period::DATE AS day, respondent, count(DISTINCT period) AS hours, {TOTALS_EXPRS}
    FROM {emissions_cte} GROUP BY ALL"""


def build_loaded_pulls_cte(source_table: str = "generation_feed") -> str:
    """Build the CTEs `loaded` (in-window records of fully valid pulls) and `merged` (the upsert)."""
    return f"""{judged(source_table)},
    loaded AS (
        SELECT * FROM valid
        WHERE {IN_PULL_WINDOW} AND pulled_at NOT IN (SELECT pulled_at FROM judged WHERE NOT is_valid)),
    {merged("loaded")}"""


LOADED_PULLS_CTE = build_loaded_pulls_cte()

HOURS_CTE = f"""{rated()},
    hours AS (
        SELECT respondent, period, sum(value) AS generation, {INTENSITY_EXPR} AS intensity
        FROM rated GROUP BY ALL HAVING sum(value) > 0)"""

STAGED_EXPORT_CTE = """
    staged AS (
        SELECT * FROM generation_export
        WHERE COLUMNS(['period', 'respondent', 'fueltype', 'value']) IS NOT NULL)"""

PAGES_CTE = """
    documents_of_pages AS (
        SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM api_pages),
    parsed_pages AS (
        SELECT * EXCLUDE (body), json_extract(doc, '$.response.data[*]') AS elements,
               ifnull(json_type(doc, '$.response.data') = 'ARRAY'
                      AND len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements),
                      false) AS is_readable,
               is_readable AND ifnull(http_status, 0) = 200 AS is_good
        FROM documents_of_pages),
    page_records AS (
        SELECT page_id, fetch_id, fetched_at, page_offset, is_good, place,
               e ->> 'period' AS period, e ->> 'respondent' AS respondent,
               e ->> 'respondent-name' AS respondent_name, e ->> 'fueltype' AS fueltype,
               e ->> 'type-name' AS type_name, e ->> 'value' AS value,
               e ->> 'value-units' AS value_units
        FROM (SELECT page_id, fetch_id, fetched_at, page_offset, is_good,
                     unnest(elements) AS e, generate_subscripts(elements, 1) AS place
              FROM parsed_pages WHERE is_readable))"""

FETCHED_RECORDS_CTE = f"""{PAGES_CTE},
    usable AS (
        SELECT fetch_id, page_id, page_offset::BIGINT AS page_offset, page_length,
               len(elements) < page_length AS is_last
        FROM parsed_pages WHERE is_good AND page_length >= 1),
    walked AS (
        SELECT * FROM usable WHERE page_offset = 0
        UNION ALL
        SELECT u.* FROM walked w JOIN usable u USING (fetch_id)
        WHERE NOT w.is_last AND u.page_offset = w.page_offset + w.page_length),
    fetched AS (
        SELECT * FROM page_records
        WHERE page_id IN (SELECT page_id FROM walked)
          AND fetch_id IN (SELECT fetch_id FROM walked WHERE is_last))"""
