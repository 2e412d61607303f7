"""Handling many texts at once inside a task, as flat NumPy arrays with offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a row counts for besides its text, so that blocks of empty texts are bounded too.
_ROW_OVERHEAD_BYTES = 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some adjoining stretches starts, and then where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all the stretches, one stretch after the other."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(len(indices))
    return indices


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs that weigh at most `limit`. A heavier item is a run of its own."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows, in order, into blocks that end with the `text` that reaches `block_bytes`."""
    held, room = [], block_bytes
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        while (count := int(np.searchsorted(ends, room)) + 1) <= len(batch):
            yield pa.concat_batches([*held, batch[:count]])
            held, room = [], block_bytes
            batch = batch[count:]
            ends = ends[count:] - ends[count - 1]
        if len(batch):
            held.append(pa.concat_batches([batch]))
            room -= ends[-1]
    if held:
        yield pa.concat_batches(held)


def release_arrow_memory() -> None:
    """Arrow keeps the memory of its hash tables for itself, while NumPy is about to need it."""
    pa.default_memory_pool().release_unused()


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offsets of the texts in them. Null is empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of `data` between byte offsets, without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(
    data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of texts given as flat bytes, and the offsets of the texts in that list of words.

    `word_bytes` maps each byte to the byte that stands for it in a word, or to zero if it parts
    words.
    """
    data = word_bytes[data]
    inside = data != 0
    opens = np.ones(len(data) + 1, bool)
    opens[1:] = ~inside
    opens[offsets] = True
    is_first = opens[:-1] & inside
    letters = data[inside]
    word_offsets = np.append(np.flatnonzero(is_first[inside]), len(letters))
    words = binary_array(letters, word_offsets).dictionary_encode()
    release_arrow_memory()
    return words, np.searchsorted(np.flatnonzero(is_first), offsets)
