"""Encode batches of texts with a byte-level BPE tokenizer from the `tokenizers` library.

Most words in a corpus are repeats, so texts are split into fragments at pre-tokenizer boundaries
and only fragments missing from the worker's cache are passed to the library. The token ids are
identical to those from encoding each text whole, without adding special tokens.
"""

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gridcarbon.llm.arrays import (
    binary_array,
    flatten_texts,
    lengths_to_offsets,
    release_arrow_memory,
)

MAX_VOCABULARY_BYTES = 64 << 20
_REMEMBERED_FRAGMENTS = 600_000
_REMEMBERED_BYTES = 48 << 20
_FRAGMENTS_PER_CALL = 64


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_vocabulary_file(path: str) -> bytes:
    """Read a vocabulary file, raising ValueError if it is too large to broadcast."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return Path(path).read_bytes()


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate and broadcast a tokenizer definition, so executors need no copy of the file."""
    definition = read_vocabulary_file(path).decode()
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(config.get(step) for step in ("normalizer", "truncation", "padding"))
        or not all(map(_is_single_fragment, config.get("added_tokens", [])))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(definition)


class BpeEncoder:
    """A byte-level BPE tokenizer with a bounded LFU cache of encoded fragments."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.n_ids, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._fragments = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Nulls are treated as empty texts."""
        data, text_offsets = flatten_texts(texts)
        is_boundary = _safe_split_points(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self._look_up(binary_array(data, boundaries))
        release_arrow_memory()
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _look_up(self, fragments: pa.Array) -> pa.LargeListArray:
        self._forget_rare_fragments()
        dict_encoded = fragments.dictionary_encode()
        unique_fragments = dict_encoded.dictionary
        indices = dict_encoded.indices.to_numpy()
        # Probe the batch with the cached fragments, so the hash table is only as large as the batch.
        positions = (
            pc.index_in(self._fragments, unique_fragments).fill_null(-1).to_numpy()
        )
        slots = np.full(len(unique_fragments), -1, np.int32)
        slots[positions[positions >= 0]] = np.flatnonzero(positions >= 0)

        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._fragments) + np.arange(len(misses))
        self._remember(unique_fragments.take(misses))
        self._uses[slots] += np.bincount(indices)
        return self._ids.take(slots[indices])

    def _remember(self, fragments: pa.Array) -> None:
        self._fragments, self._ids, self._uses = (
            pa.concat_arrays([self._fragments, fragments]),
            pa.concat_arrays([self._ids, self._encode_each(fragments)]),
            np.pad(self._uses, (0, len(fragments))),
        )

    def _encode_each(self, fragments: pa.Array) -> pa.LargeListArray:
        """Encode fragments in concatenated chunks, then split the ids per fragment by byte offset."""
        data, offsets = flatten_texts(fragments)
        is_chunk_start = ~_safe_split_points(data)[offsets]
        is_chunk_start[::_FRAGMENTS_PER_CALL] = True
        chunks = (
            binary_array(data, offsets[is_chunk_start])
            .cast(pa.large_string())
            .to_pylist()
        )
        encode = self.tokenizer.encode_batch_fast
        encoded = (encode([text], add_special_tokens=False)[0].ids for text in chunks)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(id_offsets, ids)

    def _forget_rare_fragments(self) -> None:
        while (
            len(self._uses) > _REMEMBERED_FRAGMENTS
            or self._held_bytes() > _REMEMBERED_BYTES
        ):
            top_slots = np.argsort(-self._uses, kind="stable")[
                : len(self._uses) * 2 // 3
            ]
            self._fragments, self._ids = pc.take(self._fragments, top_slots), pc.take(
                self._ids, top_slots
            )
            self._uses = self._uses[top_slots]

    def _held_bytes(self) -> int:
        return self._fragments.nbytes + self._ids.nbytes


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> BpeEncoder:
    """Return this worker's cached encoder, which is reused across tasks."""
    return BpeEncoder(definition)


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where splitting does not change the tokenization.

    A split is safe where a space or newline follows non-whitespace, and where a comma or period
    follows a lowercase letter. Offsets after multi-byte characters from the ranges that contain
    other Unicode spaces are excluded.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_non_space = prev_bytes > 0x20
    is_non_space[1:] &= data[:-2] != 0xC2
    is_non_space[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_lowercase = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    is_boundary[1:-1] |= is_lowercase & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    return is_boundary


def _is_single_fragment(token: dict) -> bool:
    if (
        not token["content"].isascii()
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
    ):
        return False
    return not _safe_split_points(
        np.frombuffer(token["content"].encode(), np.uint8)
    ).any()
