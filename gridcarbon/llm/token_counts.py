"""Count the WordPiece tokens in a text without materializing them.

Greedy longest-match tokenization runs in linear time on a vocabulary trie with failure links
(Song et al., "Fast WordPiece Tokenization", 2021). Following a link emits the pieces matched so
far. Only the count is needed here, so each link stores just the number of pieces.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Callable, Iterable
from functools import cached_property, lru_cache

import sentencepiece
from pyspark.sql import DataFrame

from gridcarbon.llm.encoding import read_vocabulary_file
from gridcarbon.llm.texts import map_texts, text_or_empty

CONTINUATION_PREFIX = "##"
_WORD_START_MARKER = "▁"
# A word is a run of letters and digits, or any other single non-whitespace character.
_WORD_PATTERN = re.compile(r"[^\W_]+|\S")
_CHUNK_CACHE_SIZE = 1 << 17
_MAX_CACHED_CHUNK_CHARS = 64
_START, _INSIDE, _NOWHERE = 0, 1, -1


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Return (doc_id, n_words, n_tokens, n_unknown) per row, using the `load_pieces` vocabulary.

    A word that greedy matching cannot fully tokenize counts as one unknown token. There is no
    maximum word length, and matching is case-sensitive. Rows are processed independently, so null
    ids and duplicate rows need no special handling. Null and empty texts have zero counts.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        WordPieceCounter(load_pieces(vocabulary_path))
    )
    fields = "n_words long, n_tokens long, n_unknown long"
    texts = docs.select("doc_id", text_or_empty())
    return map_texts(texts, lambda text: counter.value.count_text(text), fields)


def load_pieces(path: str) -> list[str]:
    """Load a vocabulary of word pieces, with continuation pieces prefixed by `##`.

    Accepts a SentencePiece `.model`, a WordPiece `.json`, or a text file with one piece per line.
    """
    content = read_vocabulary_file(path)
    if path.endswith(".model"):
        return _parse_sentencepiece_model(content)
    if path.endswith(".json"):
        model = json.loads(content)["model"]
        if model.get("continuing_subword_prefix") != CONTINUATION_PREFIX:
            raise ValueError(f"{path} is not a WordPiece tokenizer")
        return list(model["vocab"])
    return content.decode().split()


class WordPieceCounter:
    """Token counter backed by a trie with separate roots for initial and continuation pieces."""

    def __init__(self, pieces: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_states = set(map(self._insert, pieces))
        self.fallbacks = [_NOWHERE] * len(self.edges)
        self.popped = [0] * len(self.edges)
        queue = deque([_START, _INSIDE])
        while queue:
            parent = queue.popleft()
            for char, state in self.edges[parent].items():
                link = (
                    (_INSIDE, 1)
                    if state in terminal_states
                    else self._inherited_link(parent, char)
                )
                self.fallbacks[state], self.popped[state] = link
                queue.append(state)

    def count_word(self, word: str) -> int | None:
        """Return the number of pieces in a non-empty word, or None if it is out of vocabulary."""
        edges = self.edges
        failure_links = self.fallbacks
        pop_counts = self.popped
        state, count = _START, 0
        for char in word:
            while char not in edges[state]:
                state, count = failure_links[state], count + pop_counts[state]
                if state == _NOWHERE:
                    return None
            state = edges[state][char]
        while state not in (_INSIDE, _NOWHERE):
            state, count = failure_links[state], count + pop_counts[state]
        return count if state == _INSIDE else None

    def count_text(self, text: str) -> tuple[int, int, int]:
        """Return the word, token and unknown-word counts of a text."""
        chunks = text.split()
        is_cacheable = max(map(len, chunks), default=0) <= _MAX_CACHED_CHUNK_CHARS
        counts = map(
            self._count_remembered if is_cacheable else self._count_chunk, chunks
        )
        return tuple(map(sum, zip((0, 0, 0), *counts, strict=True)))

    @cached_property
    def _count_remembered(self) -> Callable[[str], tuple[int, int, int]]:
        return lru_cache(_CHUNK_CACHE_SIZE)(self._count_chunk)

    def _count_chunk(self, chunk: str) -> tuple[int, int, int]:
        counts = list(map(self.count_word, _WORD_PATTERN.findall(chunk)))
        n_unknown = counts.count(None)
        return len(counts), sum(filter(None, counts)) + n_unknown, n_unknown

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        state = _INSIDE if is_continuation else _START
        for char in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            state = self.edges[state].setdefault(char, len(self.edges))
            if state == len(self.edges):
                self.edges.append({})
        return state

    def _inherited_link(self, parent: int, char: str) -> tuple[int, int]:
        """Follow the parent's failure links, summing their piece counts, until `char` matches."""
        state = self.fallbacks[parent]
        count = self.popped[parent]
        while state != _NOWHERE and char not in self.edges[state]:
            state, count = self.fallbacks[state], count + self.popped[state]
        return (_NOWHERE, 0) if state == _NOWHERE else (self.edges[state][char], count)


def _parse_sentencepiece_model(content: bytes) -> list[str]:
    """Convert a serialized SentencePiece model to a WordPiece vocabulary.

    Single characters may also start a word, as SentencePiece allows them after a standalone
    word-start marker.
    """
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        stripped = piece.removeprefix(_WORD_START_MARKER)
        is_special = (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
        if is_special or not stripped or _WORD_START_MARKER in stripped:
            continue
        if piece == stripped:
            pieces.add(CONTINUATION_PREFIX + stripped)
        if (piece != stripped or len(stripped) == 1) and not stripped.startswith(
            CONTINUATION_PREFIX
        ):
            pieces.add(stripped)
    return sorted(pieces)
