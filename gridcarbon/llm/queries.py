"""Queries that run the operators with production settings, given a session and a data directory.

The directory contains `documents.parquet`, `pages.parquet`, `benchmark.parquet` and
`conversations.parquet`. Each query reads its entire table and reports long outputs as digests.
Where a query can be expressed in DuckDB, reference SQL follows it for the tests to compare against.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    asc_nulls_last,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from gridcarbon.llm import (
    chat,
    decontamination,
    mixing,
    passages,
    pii,
    quality,
    simhash,
)
from gridcarbon.llm.encoding import resolve_tokenizer_path
from gridcarbon.llm.html_extraction import extract_main_text
from gridcarbon.llm.texts import Batches, map_batches
from gridcarbon.llm.token_counts import count_tokens
from gridcarbon.llm.token_shards import TokenStore
from gridcarbon.scratch import materialize, create_scratch_folder

BPE_FILE = "byte_bpe_50k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = {"budget": 1.5, "max_copies": 2, "seed": 42}
_CONVERSATION_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string,
    loss_chars long, loss_sha256 string, formatted_chars long"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing navigation, ads, comments and markup."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark: words hit and items matched."""
    index = decontamination.build_temp_index(read_table(spark, data_dir, "documents"))
    report = decontamination.measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE side = 'item' AND len(words) > 0
), runs AS (
    SELECT side, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[n:n + width - 1], ' ')
                FOR n IN range(1, len(words) - width + 2)]) AS run
    FROM texts JOIN widths ON side = 'document' OR width = least(len(words), 13)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM runs d JOIN runs i ON d.run = i.run AND d.side = 'document' AND i.side = 'item'
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE side = 'document') LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate component."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_store_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids and return a digest of each stored document."""
    return store_and_digest(read_table(spark, data_dir, "documents"))


def store_and_digest(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write a token store (to scratch space by default) and read back per-document checksums."""
    spark = docs.sparkSession
    store = TokenStore(spark, path or create_scratch_folder(spark, "tokens").uri)
    store.write(docs, resolve_tokenizer_path(BPE_FILE), EOS_TOKEN_ID)
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the four base kinds."""
    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def format_and_digest(turns: DataFrame) -> DataFrame:
    """Format and materialize conversations, then digest the text their ids and masks decode to.

    Single-row conversations are hashed without a shuffle. Multi-row conversations must be hashed
    in row order, but are streamed one row at a time.
    """
    tokenizer_path = resolve_tokenizer_path(BPE_FILE)
    formatted_df = materialize(chat.format_conversations(turns, tokenizer_path))
    single_row_df, multi_row_df = (
        _decode_transcripts(df, tokenizer_path)
        for df in chat.split_single_and_multi_row(formatted_df)
    )
    digests = single_row_df.select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    sort_keys = map(asc_nulls_last, chat.ROW_KEY_COLUMNS)
    sorted_df = multi_row_df.repartition("conv_id").sortWithinPartitions(*sort_keys)
    return digests.union(
        map_batches(sorted_df, _conversation_digests, _CONVERSATION_DIGEST_SCHEMA)
    )


def _decode_transcripts(formatted_df: DataFrame, tokenizer_path: str) -> DataFrame:
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    return chat.decode_conversations(formatted_df, tokenizer_path).select(
        *chat.ROW_KEY_COLUMNS,
        size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        "loss_text",
        length("formatted").cast("long").alias("formatted_chars"),
    )


def _conversation_digests(batches: Batches) -> Iterator[list]:
    def compute_digest(conv_id: int | None, conv_rows: Iterator[dict]) -> tuple:
        transcript_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for row in conv_rows:
            transcript_hash.update(row["transcript"].encode())
            loss_hash.update(row["loss_text"].encode())
            n_turns += row["n_turns"]
            loss_chars += len(row["loss_text"])
            formatted_chars += row["formatted_chars"]
        return (
            conv_id,
            n_turns,
            transcript_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    digests = (
        compute_digest(*group)
        for group in groupby(rows, key=lambda row: row["conv_id"])
    )
    for chunk in batched(digests, 4096):
        yield list(zip(*chunk, strict=True))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_PIECE_FILE),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50+ words that are at least 80% similar to one in an earlier document."""
    return passages.find_repeated_passages(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals, `kept` flag and failed rules."""
    base_rules = lit([rule.name for rule in quality.BASE_RULES])
    return quality.quality_report(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


QUALITY_SIGNALS_SQL = r"""
WITH cut AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10))
         IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest([words[n:n + 4] FOR n IN range(1, len(words) - 3)]) AS run
    FROM cut
), repeated AS (
    SELECT doc_id, start FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(5) steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM cut LEFT JOIN covered USING (doc_id)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5x the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.round_robin_weights(docs, SOURCE_WEIGHTS), **MIX_SETTINGS
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )
