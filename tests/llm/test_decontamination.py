"""Decontamination detects injected and paraphrased benchmark items and keeps clean documents."""

import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from offermill.frames import create_literal_df
from offermill.llm import latent
from offermill.llm.decontamination import (
    LeakRules,
    weighted_lcs,
    drop_contaminated,
    find_leaks,
)
from offermill.llm.queries import benchmark_leaks
from offermill.llm.words import hash_terms
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    prose,
    words,
)
from tests.support import assert_same_rows, fetch_sql_rows


def benchmark(spark, rows, extra_schema=""):
    return create_literal_df(spark, rows, "item_id long, text string" + extra_schema)


def make_contaminated_text(seed, passage):
    filler = words(seed, 200)
    position = random.Random(seed).randrange(201)
    return " ".join([*filler[:position], passage, *filler[position:]])


def pairs(leaks_df):
    return set(map(tuple, leaks_df.select("doc_id", "item_id").collect()))


def test_leak_report_matches_brute_force_search(spark, medium_dir):
    def load_trigrams(table, id_col):
        rows = fetch_sql_rows(medium_dir, f"SELECT {id_col}, text FROM {table}")
        tokenized = [
            (row_id, re.findall(r"\w+", text.lower())) for row_id, text in rows
        ]
        return [
            (row_id, set(zip(terms, terms[1:], terms[2:])))
            for row_id, terms in tokenized
        ]

    items = load_trigrams("benchmark", "item_id")
    expected = {
        (doc_id, item_id)
        for doc_id, doc_trigrams in load_trigrams("documents", "doc_id")
        for item_id, item_trigrams in items
        if len(item_trigrams & doc_trigrams) > 0.4 * len(item_trigrams)
    }
    assert pairs(benchmark_leaks(spark, medium_dir)) == expected != set()


def test_paraphrase_recall_across_multiple_blocks(spark):
    items = [(i, prose(5000 + i, 15 + i % 90)) for i in range(400)]
    rows = [
        (
            key,
            make_contaminated_text(
                key, replace_random_words(text, key, len(text.split()) // 5)
            ),
        )
        for key, text in items
    ]
    rows += [(i, prose(i, 300)) for i in range(1000, 1300)]
    detected = pairs(find_leaks(documents(spark, rows), benchmark(spark, items)))
    assert all(doc_id == item_id for doc_id, item_id in detected)
    assert len(detected) >= 0.98 * len(items)


def test_low_rank_index_recall_against_exhaustive_search(spark):
    items = [(i, prose(7000 + i, 20 + i)) for i in range(40)]
    rows = [
        (
            key,
            make_contaminated_text(
                key, replace_random_words(text, key, len(text.split()) // 3)
            ),
        )
        for key, text in items
    ]
    input_dfs = documents(spark, rows), benchmark(spark, items)
    exhaustive = pairs(find_leaks(*input_dfs, LeakRules(candidate_share=-1e9)))
    detected = pairs(find_leaks(*input_dfs, LeakRules(rank=30)))
    assert detected <= exhaustive and len(detected) >= 0.95 * len(exhaustive) > 30


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = [f"term{i}" for i in range(20)]
    paraphrase = " ".join(word if i % 2 else "other" for i, word in enumerate(question))
    rows = [
        (1, make_contaminated_text(1, f"{paraphrase}: Forty-two!")),
        (2, make_contaminated_text(2, paraphrase)),
    ]
    rows += [
        (3, make_contaminated_text(3, " ".join(reversed(question)) + " forty two"))
    ]
    rows += [(i, prose(i)) for i in range(10, 200)]
    items_df = benchmark(
        spark, [(7, " ".join(question), "forty two")], ", answer string"
    )
    leaks_df = find_leaks(documents(spark, rows), items_df)
    assert_same_rows(
        leaks_df.select("doc_id", "common_words", "answer_found"), [(1, 10, True)]
    )


def test_keeps_edge_case_rows_and_detects_item_present_in_most_documents(spark):
    item = prose(77, 30)
    contaminated = [
        (seed, make_contaminated_text(seed, item.upper())) for seed in range(99)
    ]
    contaminated.append((None, make_contaminated_text(0, item)))
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "one"),
        (None, prose(78, 500)),
    ]
    clean_df = drop_contaminated(
        documents(spark, EDGE_CASE_ROWS + contaminated), benchmark(spark, items)
    )
    assert_same_rows(clean_df, documents(spark, EDGE_CASE_ROWS))


def test_large_benchmark_is_fully_searched_across_multiple_scans(spark, monkeypatch):
    monkeypatch.setattr("offermill.llm.decontamination._BLOCKS_PER_SCAN", 1)
    items = [(i, prose(8000 + i, 40)) for i in range(3)]
    rows = [(key, make_contaminated_text(key, text)) for key, text in items] + [
        (9, prose(9))
    ]
    args = documents(spark, rows), benchmark(spark, items), LeakRules(block_passages=2)
    assert pairs(find_leaks(*args)) == {(0, 0), (1, 1), (2, 2)}
    assert_same_rows(drop_contaminated(*args).select("doc_id"), [(9,)])


def test_empty_tables_have_no_leaks(spark):
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, prose(1))])).collect()
        == []
    )
    assert (
        find_leaks(documents(spark, [(1, None)]), benchmark(spark, [])).collect() == []
    )


def test_randomized_svd_approximates_exact_svd(spark):
    texts = [
        " ".join(words(seed % 6, 30) + words(seed, 10)) for seed in range(100, 190)
    ]
    train_df = create_literal_df(
        spark, [(text, 1.0) for text in texts], "text string, weight double"
    )
    idf = latent.compute_idf(train_df)
    _, passage_terms = latent.extract_passage_terms(hash_terms(pa.array(texts)))
    index = latent.LatentIndex.fit(passage_terms, train_df, idf, rank=6)
    matrix = (
        np.array([np.isin(index.terms, terms) for terms in passage_terms])
        * idf[index.terms]
    )
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = np.linalg.svd(matrix / norms, compute_uv=False)[:6]
    np.testing.assert_allclose(
        np.linalg.norm(index.points / norms, axis=0), expected, rtol=1e-2
    )


@given(
    st.lists(st.integers(0, 4), min_size=5, max_size=9),
    st.lists(st.integers(0, 4), max_size=10),
)
def test_weighted_lcs_matches_recursive_definition(item_terms, doc_terms):
    @cache
    def lcs_weight(i, j):
        if i == len(item_terms) or j == len(doc_terms):
            return 0
        matched = (item_terms[i] == doc_terms[j]) * (item_terms[i] + 1) + lcs_weight(
            i + 1, j + 1
        )
        return max(matched, lcs_weight(i + 1, j), lcs_weight(i, j + 1))

    weight, _ = weighted_lcs(
        np.array(item_terms), np.array(item_terms) + 1.0, np.array(doc_terms)
    )
    assert weight == lcs_weight(0, 0)
