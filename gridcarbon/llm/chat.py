"""Tokenize conversations into input ids and a loss mask, encoding each segment separately.

A turn is `<turn>role<text>content</turn>`. Role and content are escaped and encoded independently,
and the three markers use reserved ids outside the vocabulary. As a result, no token spans a segment
boundary, and content cannot inject a marker into either the ids or the decoded text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    octet_length,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    zip_with,
)

from gridcarbon.llm.arrays import lengths_to_offsets, slices_by_weight
from gridcarbon.llm.encoding import BpeEncoder, broadcast_tokenizer, encoder_for
from gridcarbon.llm.texts import BLOCK_BYTES, Batches, map_batches, text_or_empty
from gridcarbon.operators.joins import prepare_lookup

# Longer conversations are split across rows, so that none has to fit in a single task.
TURNS_PER_ROW = 1024
ROW_KEY_COLUMNS = ("conv_id", "first_turn", "piece")
_ROW_KEY_SCHEMA = "conv_id long, first_turn long, piece long"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers, additional control strings to escape, and the roles included in the loss.

    With `learn_to_stop`, the loss mask also covers the end-of-turn marker for those roles.
    """

    markers: tuple[str, str, str] = ("<turn>", "<text>", "</turn>")
    other_controls: tuple[str, ...] = ("<|endoftext|>",)
    learnt_roles: tuple[str, ...] = ("assistant",)
    learn_to_stop: bool = False

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self._controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )

    def escape(self, text: Column) -> Column:
        """Double each backslash, and insert one after the first character of each control string."""
        to_escape = ("\\", *self._controls)
        first_chars = "".join(rf"\x{{{ord(control[0]):x}}}" for control in to_escape)
        lookarounds = (
            rf"(?<=\x{{{ord(control[0]):x}}})(?=\Q{control[1:]}\E)"
            for control in to_escape
        )
        return regexp_replace(
            text, f"[{first_chars}](?:{'|'.join(lookarounds)})", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.markers + self.other_controls


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame, tokenizer_path: str, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Tokenize (conv_id, turn, role, text) into (conv_id, first_turn, piece, input_ids, loss_mask).

    A conversation produces one row, unless its turn numbers cross a multiple of `TURNS_PER_ROW` or
    are null, or it has more than `TURNS_PER_ROW` turns. Sorting by `ROW_KEY_COLUMNS`, nulls last,
    then restores the order of its rows. Text is never truncated. Turns are ordered by number (nulls
    last), then by role and text, and duplicates are kept. A null role or text is treated as empty,
    and all rows with a null `conv_id` form one conversation.
    """
    tokenizer_broadcast = broadcast_tokenizer(turns.sparkSession, tokenizer_path)
    segments = transform("turns", lambda turn: array(turn["role"], turn["text"]))
    is_target = transform(
        "turns", lambda turn: turn["role"].isin(*template.learnt_roles)
    )
    segments_df = _collect_turns(turns).select(
        *ROW_KEY_COLUMNS,
        "n_bytes",
        transform(flatten(segments), lambda text: template.escape(text)).alias(
            "segments"
        ),
        is_target.alias("is_learnt"),
    )

    def encode_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for row_slice in slices_by_weight(batch["n_bytes"].to_numpy(), BLOCK_BYTES):
                encoded = _build_ids_and_masks(
                    encoder_for(tokenizer_broadcast.value), batch[row_slice], template
                )
                yield [*batch[row_slice].select(ROW_KEY_COLUMNS).columns, *encoded]

    output_schema = f"{_ROW_KEY_SCHEMA}, input_ids array<int>, loss_mask array<boolean>"
    return map_batches(segments_df, encode_batches, output_schema)


def decode_conversations(
    formatted_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Decode each formatted row using only its input ids and loss mask.

    Returns the row key, the unescaped `turns` (role and text), the unescaped `loss_text` selected
    by the mask, and the full `formatted` text, including markers and escapes.
    """
    tokenizer_broadcast = broadcast_tokenizer(formatted_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            encoder = encoder_for(tokenizer_broadcast.value)
            decoded = [
                _decode_row(
                    encoder, ids.values.to_numpy(), np.asarray(mask.values), template
                )
                for ids, mask in zip(
                    batch["input_ids"], batch["loss_mask"], strict=True
                )
            ]
            yield [*batch.select(ROW_KEY_COLUMNS).columns, *zip(*decoded, strict=True)]

    def build_turn(role: Column, text: Column) -> Column:
        role = template.unescape(role)
        text = template.unescape(text)
        return struct(role.alias("role"), text.alias("text"))

    decoded_schema = (
        "roles array<string>, texts array<string>, loss_text string, formatted string"
    )
    return map_batches(
        formatted_df, decode_batches, f"{_ROW_KEY_SCHEMA}, {decoded_schema}"
    ).select(
        *ROW_KEY_COLUMNS,
        zip_with("roles", "texts", build_turn).alias("turns"),
        template.unescape(col("loss_text")).alias("loss_text"),
        "formatted",
    )


def split_single_and_multi_row(formatted_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split saved rows into single-row conversations (the common case) and multi-row ones."""
    row_counts_df = formatted_df.groupBy(col("conv_id").alias("continued_id")).count()
    multi_row_ids_df = prepare_lookup(row_counts_df.filter("count > 1").drop("count"))
    join_condition = formatted_df["conv_id"].eqNullSafe(
        multi_row_ids_df["continued_id"]
    )
    single_row_df = formatted_df.join(multi_row_ids_df, join_condition, "left_anti")
    return single_row_df, formatted_df.join(
        multi_row_ids_df, join_condition, "left_semi"
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect each conversation's turns into sorted arrays of at most `TURNS_PER_ROW`."""
    normalized_df = turns.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        text_or_empty("role").alias("role"),
        text_or_empty(),
    ).withColumn("block", expr(f"turn DIV {TURNS_PER_ROW}"))
    sort_cols = ["turn", "role", "text"]
    row_index = (
        row_number().over(Window.partitionBy("conv_id", "block").orderBy(*sort_cols))
        - 1
    )
    chunked_df = normalized_df.withColumn("piece", floor(row_index / TURNS_PER_ROW))
    return chunked_df.groupBy("conv_id", "block", "piece").agg(
        F.min("turn").alias("first_turn"),
        F.sum(octet_length("role") + octet_length("text")).alias("n_bytes"),
        sort_array(collect_list(struct(*sort_cols))).alias("turns"),
    )


def _build_ids_and_masks(
    encoder: BpeEncoder, batch: pa.RecordBatch, template: ChatTemplate
) -> list[pa.Array]:
    """Build each row's input ids and loss mask, using prefix sums of segment lengths as offsets."""
    segment_ids, segment_offsets = encoder.encode(batch["segments"].flatten())
    role_lengths, text_lengths = np.diff(segment_offsets).reshape(-1, 2).T
    turn_offsets = lengths_to_offsets(
        role_lengths + text_lengths + len(template.markers)
    )
    start_positions = turn_offsets[:-1]
    end_positions = turn_offsets[1:] - 1
    separator_positions = start_positions + 1 + role_lengths

    ids = np.full(turn_offsets[-1], -1, np.int32)
    for marker_index, positions in enumerate(
        (start_positions, separator_positions, end_positions)
    ):
        ids[positions] = encoder.n_ids + marker_index
    ids[ids < 0] = segment_ids

    is_target = np.asarray(batch["is_learnt"].flatten())
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[separator_positions[is_target] + 1] += 1
    mask_deltas[end_positions[is_target] + template.learn_to_stop] -= 1
    mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0

    row_offsets = turn_offsets[
        lengths_to_offsets(pc.list_value_length(batch["is_learnt"]).to_numpy())
    ]
    return [pa.ListArray.from_arrays(row_offsets, values) for values in (ids, mask)]


def _decode_row(
    encoder: BpeEncoder, ids: np.ndarray, mask: np.ndarray, template: ChatTemplate
) -> tuple:
    def decode_ids(token_ids: np.ndarray) -> str:
        return encoder.tokenizer.decode(token_ids.tolist(), skip_special_tokens=False)

    is_marker = ids >= encoder.n_ids
    bounds = [*np.flatnonzero(is_marker), len(ids)]
    segments = [
        (ids[start] - encoder.n_ids, decode_ids(ids[start + 1 : end]))
        for start, end in pairwise(bounds)
    ]
    return (
        [text for marker, text in segments if marker == 0],
        [text for marker, text in segments if marker == 1],
        decode_ids(ids[mask & ~is_marker]),
        "".join(template.markers[marker] + text for marker, text in segments),
    )
