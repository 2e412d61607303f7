import zlib
from collections import Counter
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcarbon.llm import encoding, queries
from gridcarbon.llm.grammar import compress
from gridcarbon.llm.token_shards import TokenStore
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of

TEXT_FRAGMENTS = [
    *"ab Z9.,'\n\t\r\x00\x1cé😀\u00a0\u0085\u2003\u3000",
    "  ",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(bpe_path):
    return encoding.BpeEncoder(Path(bpe_path).read_text())


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=5
    )
)
def test_fragment_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == list(
        map(encode, texts)
    )


def test_fragment_cache_eviction_does_not_change_token_ids(
    encoder, encode, monkeypatch
):
    monkeypatch.setattr(encoding, "_REMEMBERED_FRAGMENTS", 20)
    for seed in (1, 2, 1, 3):
        assert encoder.encode(pa.array([generate_text(200, seed)]))[
            0
        ].tolist() == encode(generate_text(200, seed))


def test_rejects_tokenizer_unsafe_for_fragment_encoding(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encoding.broadcast_tokenizer(
            spark, encoding.resolve_tokenizer_path("word_bpe_49k.json")
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 9), st.data())
def test_grammar_expands_any_slice_of_input(ids, repeats, data):
    ids *= repeats
    grammar = compress(np.array(ids, int))
    start, stop = (data.draw(st.integers(0, len(ids) + 1)) for _ in range(2))
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("unit", [[7], list(range(500))])
def test_repeated_sequences_compress_into_nested_rules(unit):
    grammar = compress(np.array(unit * 1024))
    assert len(grammar.sequence) + 2 * len(grammar.left) < 2 * len(unit) + 50
    assert grammar.lengths.max() >= 64 * len(unit)


def test_compress_replaces_more_frequent_of_overlapping_pairs():
    ids = [
        *chain(
            *([1, 2, 3, 10 + n] for n in range(4)), *([2, 3, 20 + n] for n in range(4))
        )
    ]
    grammar = compress(np.array(ids))
    assert (grammar.left[0], grammar.right[0]) == (2, 3)


def test_edge_case_rows_round_trip_in_order_via_full_scan_and_random_access(
    spark, tmp_path, bpe_path, encode
):
    rows = [
        *((n, generate_text(40, n)) for n in range(200, 100, -1)),
        *make_edge_case_rows(),
    ]
    store = TokenStore(spark, str(tmp_path))
    store.write(
        with_conflicting_columns(documents(spark, rows)), bpe_path, 2, shard_bytes=2000
    )

    stored_rows = sorted(store.read().collect(), key=lambda row: row.start)
    expected = Counter((doc_id, (*encode(text), 2)) for doc_id, text in rows)
    assert (
        Counter((row.doc_id, tuple(unpack_token_ids(row.ids))) for row in stored_rows)
        == expected
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(row[0] for row in rows[:-1]),
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]

    doc_ids = range(110, 170, 3)
    assert sorted(store.read(doc_ids).collect()) == [
        row for row in stored_rows if row.doc_id in doc_ids
    ]
    all_token_ids = [*chain(*(unpack_token_ids(row.ids) for row in stored_rows))]
    start = len(all_token_ids) - 5000
    stop = len(all_token_ids) - 1234
    chunks = sorted(store.read_range(start, stop).collect())
    assert len(chunks) > 1 and chunks[0].start == start
    assert [
        *chain(*(unpack_token_ids(chunk.ids) for chunk in chunks))
    ] == all_token_ids[start:stop]


def test_empty_table_produces_empty_store(spark):
    assert queries.store_and_digest(documents(spark, [])).count() == 0


def test_sample_digests_match_across_multiple_partitions(
    spark, medium_data, sample_sql, encode
):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    try:
        result = rows_of(queries.token_store_digests(spark, medium_data))
    finally:
        spark.conf.unset(conf_key)
    expected, start = [], 0
    for doc_id, text in sample_sql("SELECT doc_id, text FROM documents ORDER BY 1"):
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert result == Counter(expected)
