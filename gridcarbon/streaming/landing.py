"""Parse a stream of API pages into typed records, quarantining invalid pages and records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    posexplode_outer,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from gridcarbon.functions.parsing import parse_decimal, parse_hour
from gridcarbon.operators.records import is_invalid, problems
from gridcarbon.schemas import API_PAGE, FIELDS, MEGAWATTS
from gridcarbon.session import create_local_df
from gridcarbon.sources.envelopes import classify_page_error, parse_envelopes
from gridcarbon.sources.folder import Folder
from gridcarbon.streaming.runner import saving_progress

LANDED = "landed"


@dataclass(frozen=True)
class PageLanding:
    """Ingests each API page independently of the other pages in its fetch.

    The landing table and the quarantine are partitions of a single file sink, so each page is
    parsed once and all of its output rows are committed atomically, exactly once.
    """

    folder: Folder

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        writer = saving_progress(_route_pages(stream), self.folder).partitionBy(
            "destination"
        )
        return [writer.format("parquet").option("path", (self.folder / "rows").uri)]

    def landed(self) -> DataFrame:
        """Return the valid, typed records."""
        landed_df = self._rows().filter("destination = 'landing'")
        return landed_df.select("page_id", "fetched_at", "record_no", *FIELDS)

    def quarantine(self) -> DataFrame:
        """Return invalid pages and records with their `reason`, `received` text and any `problems`."""
        reason = when(col("outcome") == LANDED, "invalid_record").otherwise(
            col("outcome")
        )
        quarantined_df = self._rows().filter("destination = 'quarantine'")
        return quarantined_df.select(
            "page_id", "record_no", reason.alias("reason"), "received", "problems"
        )

    def outcomes(self) -> DataFrame:
        """Return each page's outcome ('landed', 'http_error' or 'broken') and record counts."""
        is_valid = col("destination") == "landing"
        by_page = self._rows().groupBy("page_id", "outcome")
        return by_page.agg(
            count_if(is_valid).alias("valid_records"),
            count_if(~is_valid & col("record_no").isNotNull()).alias("invalid_records"),
        )

    def _rows(self) -> DataFrame:
        spark = self.folder.spark
        empty_df = _route_pages(create_local_df(spark, [], API_PAGE))
        if not self.folder.names("rows"):
            return empty_df
        return spark.read.schema(empty_df.schema).parquet((self.folder / "rows").uri)


def _route_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into records and assign each a `destination`. A page with none yields one row."""
    parsed_df = parse_envelopes(pages.withColumn("page_text", col("body")))
    is_valid_page = classify_page_error().isNull()
    exploded_df = parsed_df.select(
        "page_id",
        "fetched_at",
        coalesce(classify_page_error(), lit(LANDED)).alias("outcome"),
        when(~is_valid_page, col("page_text")).alias("bad_page_text"),
        posexplode_outer(when(is_valid_page, col("records"))).alias(
            "position", "record"
        ),
    ).select("*", "record.*")

    destination = (
        when(col("outcome") != LANDED, "quarantine")
        .when(col("record").isNull(), "empty_pages")
        .when(is_invalid(), "quarantine")
        .otherwise("landing")
    )
    is_invalid_record = (col("destination") == "quarantine") & col("record").isNotNull()
    raw_text = when(is_invalid_record, to_json("record")).otherwise(
        col("bad_page_text")
    )
    routed_df = exploded_df.withColumn("destination", destination).withColumns(
        {
            "record_no": col("position") + 1,
            "received": raw_text,
            "problems": when(is_invalid_record, problems()),
            "period": parse_hour("period"),
            "value": parse_decimal("value", MEGAWATTS),
        }
    )
    return routed_df.drop("position", "record", "bad_page_text")
