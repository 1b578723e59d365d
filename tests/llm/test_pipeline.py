"""Each corpus pipeline stage applies its transformation and preserves clean documents."""

import corpus_pipeline
from offermill.frames import create_literal_df
from offermill.llm.queries import load_word_vocabulary
from offermill.llm.tables import stored
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_random_words, prose
from tests.llm.test_quality_classifier import junk, labels

BENCHMARK_ITEM = prose(5000, 30)


def write_input_dir(spark, input_dir, doc_rows, label_rows):
    documents(spark, doc_rows).write.parquet(f"{input_dir}/documents.parquet")
    labels(spark, label_rows).write.parquet(f"{input_dir}/labels.parquet")
    benchmark_df = create_literal_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_filters_or_transforms_expected_documents(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("offermill.llm.tables._BROADCAST_BYTES", -1)
    rows = [(seed, prose(seed, 200)) for seed in range(60)]
    rows += [(seed, junk(seed)) for seed in range(60, 80)]
    # The password below is a dummy value.
    rows += [
        (80, replace_random_words(prose(1, 200), 0, 1)),
        (81, f"{prose(81)}\n{BENCHMARK_ITEM}"),
    ]
    rows += [(82, f"{prose(82)} password=k3Yb0ard77 end."), *EDGE_CASE_ROWS]
    label_rows = [(doc_id, int(doc_id not in range(60, 80))) for doc_id, _ in rows]
    input_dir = write_input_dir(spark, tmp_path, rows, label_rows)

    docs_df, dropped_ids = documents(spark, rows), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs_df, input_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        dropped_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids.append({doc_id for (doc_id,) in dropped_df.collect()})
        docs_df = output_df
    assert dropped_ids == [set(range(60, 80)), {80, 904, 908, None}, {81}, set()]
    redacted = docs_df.where("doc_id = 82").first()
    assert redacted.text.endswith(
        "password=[REDACTED] end."
    ) and redacted.n_chars == len(redacted.text)

    token_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir).collect()
    expected = load_word_vocabulary().tokenizer().encode(redacted.text).ids
    assert len(token_rows) == docs_df.count()
    assert [row.token_ids for row in token_rows if row.doc_id == 82] == [expected]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_dir(spark, tmp_path, [], [])).collect()
        == []
    )
