"""Test the corpus pipeline end to end. The texts and email address are synthetic."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cabtrail.llm.settings import get_tokenizer_path
from cabtrail.plans.scratch import stage
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(20, 0)
EMAIL_ADDRESS = "someone@example.com"


def tables(spark, output_dir, rows):
    docs_df = documents(spark, rows).selectExpr(
        "*",
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    documents(spark, [BENCHMARK_ITEM]).toDF("item_id", "text").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return docs_df


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_text = generate_text(200, 1)
    rows = [
        (0, f"{clean_text}\n{' | '.join(generate_text(400, 5).split())}"),
        (1, f"Home | Shop\n{clean_text}"),
        (1, f"Home | Shop\n{clean_text}"),
        (2, f"{clean_text} One more sentence."),
        (3, f"{generate_text(80, 2)} {BENCHMARK_ITEM}"),
        (4, f"{generate_text(80, 3)} Write to {EMAIL_ADDRESS} today."),
        (5, None),
        (6, ""),
        (None, generate_text(30_000, 4)),
    ]
    docs_df, ids_by_stage = with_conflicting_columns(tables(spark, tmp_path, rows)), []
    for _, run_stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        input_df, docs_df = docs_df, stage(run_stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append(sorted((row.doc_id for row in docs_df.collect()), key=str))
    assert ids_by_stage == [
        [1, 1, 2, 3, 4, None],
        [1, 3, 4, None],
        [1, 4, None],
        [1, 4, None],
    ]
    assert_conflicting_columns_preserved(docs_df)
    texts = {
        row.doc_id: row.text
        for row in docs_df.filter("n_chars = length(text)").collect()
    }
    assert texts[1] == clean_text and "@" in texts[4] and EMAIL_ADDRESS not in texts[4]

    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for segment in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        tokens_by_doc[segment.doc_id] += np.frombuffer(
            segment.token_ids, "<u4"
        ).tolist()
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in texts.items()
    }


def test_downstream_stages_accept_null_and_empty_texts(spark, tmp_path):
    docs_df = tables(spark, tmp_path, [(1, None), (1, None), (None, "")])
    counts = [
        run_stage(spark, docs_df, str(tmp_path)).count()
        for _, run_stage in corpus_pipeline.PIPELINE_STAGES
    ]
    assert counts == [0, 3, 3, 3, 3]


def test_empty_input_produces_no_sequences(spark, tmp_path):
    tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
