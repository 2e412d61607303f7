from collections import Counter

import corpus_pipeline
from gridcarbon.llm.token_shards import TokenStore
from gridcarbon.scratch import materialize
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def write_tables(spark, data_dir, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    items = table(spark, "item_id long, text string", [(1, generate_text(40, "exam"))])
    items.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs


def test_each_stage_processes_previous_stage_output(spark, tmp_path, encode):
    clean = [(n, generate_text(2000 + n, n), "ab"[n % 2]) for n in range(100, 160)]
    low_quality = (200, "buy $$$ now " * 20)
    near_duplicate = (201, clean[0][1].upper()[:1] + clean[0][1][1:] + " more")
    contaminated = (202, f"{generate_text(100, 202)} {generate_text(40, 'exam')}")
    rows = [
        *make_edge_case_rows(),
        *clean,
        clean[1],
        low_quality,
        near_duplicate,
        contaminated,
    ]
    docs = input_df = write_tables(spark, tmp_path, rows)

    stage_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
        stage_counts.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    valid_ids = [4, 7, None, *range(100, 160)]
    assert stage_counts[:3] == [
        Counter([*valid_ids, 101, 201, 202]),
        Counter([*valid_ids, 202]),
        Counter(valid_ids),
    ]
    assert {stage_counts[3][n] for n in range(100, 160, 2)} == {2}
    assert {stage_counts[3][n] for n in range(101, 160, 2)} == {0, 1}

    spark.conf.set(corpus_pipeline.TOKEN_STORE_SETTING, str(tmp_path / "tokens"))
    try:
        digests = corpus_pipeline.write_tokens(spark, docs, str(tmp_path)).collect()
    finally:
        spark.conf.unset(corpus_pipeline.TOKEN_STORE_SETTING)
    expected_lengths = Counter(
        (row.doc_id, len(encode(row.text)) + 1) for row in docs.collect()
    )
    assert Counter((row.doc_id, row.n_tokens) for row in digests) == expected_lengths
    assert (
        TokenStore(spark, str(tmp_path / "tokens")).read().count()
        == stage_counts[3].total()
    )


def test_pipeline_completes_when_all_documents_are_filtered_out(spark, tmp_path):
    write_tables(spark, tmp_path, [(1, None), (2, "too short")])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
