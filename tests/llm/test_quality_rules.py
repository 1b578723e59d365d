"""Word and line metrics match a pure Python reference, and cleaning preserves prose."""

import random
import re
from collections import Counter

from offermill.llm.quality_rules import LINE_VIOLATIONS, assess_lines, clean_documents
from offermill.llm.queries import line_cleaning_report
from tests.llm.corpus import EDGE_CASE_ROWS, assert_no_python_udfs, documents, prose
from tests.support import assert_same_rows, get_physical_plan, fetch_sql_rows

# One synthetic line per violation type.
BAD_LINES = [
    "Home | News | About us | Contact.",
    "This site uses cookies.",
    "win*** $$$ now### %%%.",
    "BUY IT NOW!!",
    "read more",
]


def expected_quality_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_rows(spark):
    rng = random.Random(0)
    alphabet = ["a", "b", "😀", "#", " ", " ", "\n", "\r\n", "\x0b", " "]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(300))) for _ in range(200)
    ]
    rows = [*enumerate([*random_texts, "a a a", "a a a a", "a b"]), *EDGE_CASE_ROWS]
    metrics_df = assess_lines(documents(spark, rows))
    assert_same_rows(
        metrics_df.select(metrics_df.columns[:7]),
        [expected_quality_metrics(*row) for row in rows],
    )
    assert metrics_df.where("kept IS NULL OR base_failed AND kept").isEmpty()


def test_line_cleaning_report_matches_quality_labels_without_shuffle(spark, medium_dir):
    report_df = line_cleaning_report(spark, medium_dir)
    metrics = {row.doc_id: row for row in report_df.collect()}
    rows = fetch_sql_rows(medium_dir, "SELECT doc_id, text FROM documents")
    assert_same_rows(
        [row[:7] for row in metrics.values()],
        [expected_quality_metrics(*row) for row in rows],
    )
    labels = fetch_sql_rows(medium_dir, "SELECT doc_id, quality FROM labels")
    is_correct = [
        metrics[doc_id].kept == label
        for doc_id, label in labels
        if not metrics[doc_id].base_failed
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
    assert_no_python_udfs(report_df)
    assert "Exchange" not in get_physical_plan(report_df)


def test_drops_bad_lines_then_documents_with_too_much_removed(spark):
    clean_text = prose(1, 90)
    mixed_text = "\n".join(
        [*BAD_LINES, clean_text, "", clean_text.split("\n")[0][:20] + "."]
        + BAD_LINES[:1]
    )
    menu = "\n".join(f"item{i} | link{i} | page{i}" for i in range(40))
    docs_df = documents(
        spark, [(1, mixed_text), (2, f"{menu}\n{clean_text}"), (3, None)]
    )
    counts = assess_lines(docs_df).where("doc_id = 1").first()
    assert [
        counts[f"n_{violation}_lines"] for violation in (*LINE_VIOLATIONS, "dup")
    ] == [1] * 6
    expected_df = documents(spark, [(1, f"{clean_text}\n{clean_text[:20]}.")])
    assert_same_rows(
        clean_documents(docs_df).drop("n_chars"), expected_df.drop("n_chars")
    )


def test_empty_input_returns_no_rows(spark):
    assert assess_lines(documents(spark, [])).collect() == []
