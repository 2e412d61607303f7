"""Model build configuration, and lineage tracking to detect stale partitions."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, xxhash64

from gridcarbon.operators.emissions import FALLBACK_FUEL, with_emissions
from gridcarbon.operators.staging import stage
from gridcarbon.schemas import FACTOR_COLUMN, FACTOR_TYPE
from gridcarbon.sources.catalog import Source
from gridcarbon.sources.dated_table import Snapshot


@dataclass(frozen=True)
class BuildConfig:
    """The emission factors and respondents for a build. `respondents=None` selects all."""

    factors: DataFrame
    respondents: Collection[str] | None = None

    def staged(self, readings: DataFrame) -> DataFrame:
        return stage(readings, self.respondents)

    def emissions(self, readings: DataFrame) -> DataFrame:
        return with_emissions(self.staged(readings), self.factors)

    @property
    def has_fallback(self) -> bool:
        return self._facts.fallbacks > 0

    @property
    def rates_each_reading_once(self) -> bool:
        return self.has_fallback and not self._facts.repeats

    @property
    def signature(self) -> dict[str, Any]:
        """A fingerprint that is equal for configs that produce the same results."""
        respondents = (
            None if self.respondents is None else sorted(set(self.respondents))
        )
        return {"factors": self._facts.digest, "respondents": respondents}

    @cached_property
    def _facts(self) -> Row:
        fuel_name = col("fuel_type_name")
        row_hash = xxhash64(fuel_name, col(FACTOR_COLUMN).cast(FACTOR_TYPE)).cast(
            "decimal(20,0)"
        )
        return self.factors.agg(
            F.sum(row_hash).cast("string").alias("digest"),
            count_if(fuel_name == FALLBACK_FUEL).alias("fallbacks"),
            (count(fuel_name) - count_distinct(fuel_name)).alias("repeats"),
        ).first()


def build_lineage(source: Source, signature: Any) -> dict[str, Any]:
    """Build the lineage metadata to save with a result derived from all of `source`.

    `signature` is any JSON value that identifies how the result was computed.
    """
    return {
        "method": signature,
        "editions": source.editions if isinstance(source, Snapshot) else None,
    }


def find_stale_partitions(
    source: Source, signature: Any, lineage: Mapping | None
) -> set[str] | None:
    """Return the partitions changed since `lineage` was recorded, or None if all may be stale."""
    is_comparable = (
        lineage and lineage["method"] == signature and lineage["editions"] is not None
    )
    if is_comparable and isinstance(source, Snapshot):
        return source.cells_changed_from(lineage["editions"])
    return None


def read_partitions(source: Source, partitions: Collection[str] | None) -> DataFrame:
    return source.read() if partitions is None else source.read(partitions)
