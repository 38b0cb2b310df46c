"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

from __future__ import annotations

import corpus_pipeline
from barsignals import runtime
from barsignals.llm.tables import materialize_table
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_prose,
)

DOCUMENT_SCHEMA = "doc_id long, text string, n_chars long"


def write_tables(spark, output_dir, docs, labels, benchmark):
    make_documents_df(spark, docs, DOCUMENT_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    runtime.create_local_df(
        spark, labels, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{output_dir}/labels.parquet")
    runtime.create_local_df(
        spark, benchmark, "item_id long, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_each_stage_removes_only_its_target_cases(spark, tmp_path):
    passage = generate_prose(1000, 60)
    benchmark_text = generate_prose(1001, 25)
    texts = {n: generate_prose(n) for n in range(150)} | {
        200 + n: "### ".join(generate_prose(200 + n).split()) for n in range(20)
    }
    # 'grok' and 'blarg' are placeholders for toxic words.
    texts |= {
        300
        + n: f"{generate_prose(300 + n, 50)[:-1]} grok {generate_prose(350 + n, 50)[:-1]} blarg"
        for n in range(20)
    }
    texts |= {
        400: texts[1],
        401: replace_words(texts[2], 60),
        600: f"{generate_prose(600)} {benchmark_text}",
    }
    texts |= {
        500: f"{generate_prose(500)}\n{passage}",
        501: f"{passage}\n{generate_prose(501)}",
    }
    labels = [
        (n, int(not 200 <= n < 300), int(300 <= n < 400))
        for n in texts
        if n < 400 and n % 3
    ]
    edge_case_rows = [
        row for row in make_edge_case_rows() if row[0] not in (9004, 9005)
    ]
    input_dir = write_tables(
        spark,
        tmp_path,
        [(*row, None) for row in [*texts.items(), *edge_case_rows]],
        labels,
        [(1, benchmark_text)],
    )

    docs_df, removed_ids = spark.read.parquet(f"{input_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_table(stage(spark, docs_df, input_dir))
        assert output_df.dtypes == docs_df.dtypes
        removed_ids[name] = sorted(
            row.doc_id
            for row in docs_df.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .collect()
        )
        docs_df = output_df
    assert removed_ids == {
        "quality_classifier": [*range(200, 220), *range(300, 320), 9001, 9002, 9003],
        "near_duplicates": [400, 401, 9007],
        "repeated_passages": [],
        "decontamination": [600],
    }
    final_rows = {row.doc_id: row for row in docs_df.collect()}
    assert (final_rows[500].text, final_rows[501].text, final_rows[7].text) == (
        f"{generate_prose(500)}\n",
        f"\n{generate_prose(501)}",
        texts[7],
    )
    assert final_rows[500].n_chars == len(generate_prose(500)) + 1
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir).collect()
    } == set(final_rows)


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
