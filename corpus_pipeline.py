"""Training corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns, whatever their names. All stages return
an empty DataFrame for empty input, and there is no limit on text length.
"""

from pyspark.sql import DataFrame, SparkSession

from gridcarbon.llm import decontamination, mixing, quality, simhash
from gridcarbon.llm.queries import (
    MIX_SETTINGS,
    SOURCE_WEIGHTS,
    read_table,
    store_and_digest,
)
from gridcarbon.scratch import materialize

# Config key for a new token store directory. If unset, the store lasts until the application ends.
TOKEN_STORE_SETTING = "spark.gridcarbon.tokenStore"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all null and empty texts.

    Rows are evaluated independently, so duplicates and nulls in other columns have no effect.
    """
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest `doc_id` (nulls last) in each near-duplicate cluster.

    Exact duplicates belong to the same cluster. All null and empty texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Null and empty texts are kept. Rows with the same `doc_id`, including null, are kept or
    dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that the sources reach their target weights.

    Null is treated as a separate source, duplicate rows are counted individually, and texts
    with no words are dropped.
    """
    return mixing.mix(
        docs, mixing.round_robin_weights(docs, SOURCE_WEIGHTS), **MIX_SETTINGS
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store, then read back and return each row's position, length and checksum.

    Duplicate rows are written once per occurrence. A null or empty text is encoded as just the
    end-of-text token.
    """
    return store_and_digest(docs, spark.conf.get(TOKEN_STORE_SETTING, None))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
