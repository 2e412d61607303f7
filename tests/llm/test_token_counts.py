import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from gridcarbon.llm import queries
from gridcarbon.llm.encoding import resolve_tokenizer_path
from gridcarbon.llm.token_counts import WordPieceCounter, count_tokens, load_pieces
from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import rows_of


def build_wordpiece_model(pieces):
    vocabulary = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    return WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)


@pytest.fixture(scope="module")
def vocabulary_path():
    return resolve_tokenizer_path(queries.WORD_PIECE_FILE)


@pytest.fixture(scope="module")
def library_counts(vocabulary_path):
    model = build_wordpiece_model(load_pieces(vocabulary_path))

    def compute_counts(text):
        words = re.findall(r"[^\W_]+|\S", text or "")
        pieces = [token.value for word in words for token in model.tokenize(word)]
        return len(words), len(pieces), pieces.count("[UNK]")

    return compute_counts


@settings(deadline=None, max_examples=500)
@given(
    st.sets(st.from_regex(r"(##)?[ab]{1,4}", fullmatch=True), max_size=14),
    st.lists(st.text("ab", min_size=1, max_size=12), max_size=10),
)
def test_automaton_count_matches_greedy_tokenization(pieces, words):
    counter = WordPieceCounter(pieces)
    model = build_wordpiece_model(pieces)
    for word in words:
        tokens = [token.value for token in model.tokenize(word)]
        assert counter.count_word(word) == (
            None if tokens == ["[UNK]"] else len(tokens)
        )


def test_long_word_with_repeated_partial_matches_takes_linear_time():
    counter = WordPieceCounter(["a", "##a", "a" * 5000 + "b", "##" + "a" * 5000 + "b"])
    assert counter.count_text("a" * 1_000_000) == (1, 1_000_000, 0)


def test_load_pieces_supports_txt_and_json_and_rejects_bpe(tmp_path, bpe_path):
    (tmp_path / "vocab.txt").write_text("[UNK]\nun\n##do\n")
    Tokenizer(build_wordpiece_model(["un", "##do"])).save(str(tmp_path / "vocab.json"))
    for name in ("vocab.txt", "vocab.json"):
        assert WordPieceCounter(load_pieces(str(tmp_path / name))).count_text(
            "undo, un"
        ) == (3, 4, 1)
    with pytest.raises(ValueError, match="not a WordPiece"):
        load_pieces(bpe_path)


def test_sample_counts_match_tokenizers_library(spark, small_data, library_counts):
    docs = queries.read_table(spark, small_data, "documents").collect()
    expected = Counter((row.doc_id, *library_counts(row.text)) for row in docs)
    assert rows_of(queries.word_piece_counts(spark, small_data)) == expected


def test_count_tokens_handles_edge_case_rows(spark, vocabulary_path, library_counts):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    expected = Counter(
        (doc_id, *library_counts(text)) for doc_id, text in make_edge_case_rows()
    )
    assert rows_of(count_tokens(docs_df, vocabulary_path)) == expected
    assert count_tokens(docs_df.limit(0), vocabulary_path).count() == 0
