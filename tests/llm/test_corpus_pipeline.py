"""End-to-end pipeline tests on a synthetic corpus with injected data quality issues."""

from collections import Counter

import pyarrow as pa

import corpus_pipeline
from saldoflow.llm.pieces import load_tokenizer
from saldoflow.scaling.scratch import materialize
from tests.llm.corpus import (
    make_documents,
    junk,
    random_text,
    table,
    with_conflicting_columns,
    write_tables,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_removes_only_the_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, random_text(n), None, ["a", "b", None][n % 3]) for n in range(100)
    ]
    junk_rows = [(n, junk(n)) for n in range(100, 160)]
    duplicates = [(-1, random_text(1).lower()), clean_rows[2]]
    long_text = random_text(200, 30_000)
    near_duplicates = [(200, long_text), (201, long_text + " Kari tomu.")]
    rows = [
        *clean_rows,
        *junk_rows,
        *duplicates,
        *near_duplicates,
        (None, random_text(300)),
        (400, None),
        (401, ""),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    labels = table(
        spark, LABELS_SCHEMA, [(n, int(n < 100)) for n in range(0, 160, 2)] + [(401, 1)]
    )
    input_dir = write_tables(tmp_path, labels=labels)

    stage_outputs, current_df = [], docs
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.columns == docs.columns
        current_df = materialize(stage(spark, current_df, input_dir), name)
        stage_outputs.append(current_df.collect())
    after_quality, after_exact_dedup, after_near_dedup, after_mixing, after_encoding = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )

    assert after_near_dedup == Counter([*range(100), 200, None, 401])
    assert after_exact_dedup == after_near_dedup + Counter([201])
    assert after_quality == after_exact_dedup + Counter([-1, 2, 400])
    assert (
        after_mixing == after_encoding
        and max(after_mixing.values()) == 2
        and after_mixing.keys() <= after_near_dedup.keys() - {401}
    )
    decoded = load_tokenizer().decode_ids(
        pa.array([row.piece_ids for row in stage_outputs[-1]])
    )
    assert Counter(decoded.to_pylist()) == Counter(
        row.text for row in stage_outputs[-2]
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        documents=make_documents(spark, []),
        labels=table(spark, LABELS_SCHEMA, []),
    )
    result = corpus_pipeline.run(spark, input_dir)
    assert (result.columns, result.count()) == (
        ["doc_id", "lang", "source", "piece_ids", "n_pieces"],
        0,
    )
