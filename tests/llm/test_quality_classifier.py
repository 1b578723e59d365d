"""The classifier is accurate on held-out labels, and site priors decide only borderline texts."""

import pytest
from pyspark.sql.functions import avg, col

from offermill.frames import create_literal_df
from offermill.llm.quality_classifier import (
    Sites,
    TextClassifier,
    drop_low_quality,
    score_quality,
)
from offermill.llm.queries import quality_report, source_sites
from offermill.sources.folder import load_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, words
from tests.support import assert_same_rows

BORDERLINE_TEXT = "12 34, 56; 78 " * 20


def junk(seed):
    """Generate synthetic spam text."""
    return " ".join(f"{word.upper()}!!" for word in words(seed, 100))


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [prose(seed) if seed % 2 else junk(seed) for seed in range(200)] + [
        BORDERLINE_TEXT
    ] * 100
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(300)] + [
        (None, 1),
        (0, None),
        (1, 7),
    ]
    return TextClassifier.fit(
        documents(spark, list(enumerate(texts))), labels(spark, label_rows)
    )


def test_accuracy_on_held_out_labels(spark, medium_dir):
    docs_df, labels_df = (
        load_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = TextClassifier.fit(
        docs_df, labels_df.where("doc_id % 2 = 0"), sample_rows=180
    )
    predictions_df = score_quality(docs_df, model, source_sites()).select(
        "doc_id", "kept"
    )
    held_out_df = predictions_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_quality_report_scores_every_document(spark, small_dir):
    report_df = quality_report(spark, small_dir)
    assert report_df.where("quality BETWEEN 0 AND 1").count() == 200


def test_host_and_path_priors_decide_borderline_texts_and_smooth_sparse_sites(
    spark, classifier
):
    generators = {"good.example/a/": prose, "bad.example/a/": junk}
    generators |= {"mixed.example/blog/": prose, "mixed.example/ads/": junk}
    rows = [
        (None, generate(i), f"http://{site}")
        for site, generate in generators.items()
        for i in range(60)
    ]
    rows += [
        (doc_id, BORDERLINE_TEXT, f"http://{site}page")
        for doc_id, site in enumerate(generators)
    ]
    rows += [(4, prose(1), "http://bad.example/a/"), (5, BORDERLINE_TEXT, "no url")]
    rows += [
        (6, BORDERLINE_TEXT, "http://tiny.example/"),
        (None, junk(1), "http://tiny.example/"),
    ]
    scored_df = score_quality(
        documents(spark, rows), classifier, Sites.of_url(col("source"))
    )
    scores = {row.doc_id: row for row in scored_df.collect()}
    assert [scores[doc_id].kept for doc_id in range(4)] == [True, False, True, False]
    assert scores[2].host_quality == pytest.approx(scores[3].host_quality)
    assert scores[1].quality < scores[4].quality < scores[4].text_quality
    assert scores[1].host_quality < scores[6].host_quality < scores[5].host_quality
    assert scores[5].path_quality == pytest.approx(0.5, abs=0.02)


def test_sites_differing_only_by_sampling_noise_use_global_prior(spark, classifier):
    rows = [(i, prose(i) if i % 5 else junk(i), f"host{i % 7}") for i in range(200)]
    scored_df = score_quality(documents(spark, rows), classifier, source_sites())
    assert scored_df.where(
        "abs(path_quality - 0.8) > 0.01 OR kept <> (doc_id % 5 > 0)"
    ).isEmpty()


def test_edge_case_rows_are_scored_and_filtering_preserves_columns(spark, classifier):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, junk(1)), (1, prose(1))])
    scored_df = score_quality(docs_df, classifier, source_sites()).where(
        "quality BETWEEN 0 AND 1"
    )
    assert scored_df.count() == docs_df.count()
    filtered_df = drop_low_quality(docs_df, classifier, source_sites())
    assert_same_rows(filtered_df.where("doc_id = 1"), documents(spark, [(1, prose(1))]))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_keeps_all_rows_when_training_data_is_missing_a_class(spark, rows):
    docs_df = documents(spark, rows)
    untrained_model = TextClassifier.fit(docs_df, labels(spark, [(908, 0), (12345, 1)]))
    assert_same_rows(
        drop_low_quality(docs_df, untrained_model, source_sites()), docs_df
    )
