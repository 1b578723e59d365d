"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from itertools import product

from pyspark.sql.functions import lit

from offermill.frames import create_literal_df
from tests.support import get_physical_plan

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_NAMES = (
    "key",
    "row",
    "node",
    "count",
    "kept",
    "weight",
    "word",
    "piece",
    "edit",
    "unwanted",
    "repeated",
    "assessment",
    "owner",
    "host",
    "a.b",
)

_SYLLABLES = "ba co di fu ge ha ji ko lu me na po qui ra su te vo wa xi zo".split()
_WORDS = [
    first + second + third
    for third, second, first in product(["", *_SYLLABLES], *[_SYLLABLES] * 2)
]
_FREQUENCIES = [1 / rank for rank in range(1, len(_WORDS) + 1)]


def words(seed, count):
    """Sample ``count`` synthetic words from a Zipf distribution."""
    return random.Random(seed).choices(_WORDS, _FREQUENCIES, k=count)


def prose(seed, count=120):
    """Generate text of ``count`` synthetic words, with three sentences per line."""
    sampled_words = words(seed, count)
    sentences = [
        " ".join(sampled_words[i : i + 10]).capitalize() + "."
        for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"new{rng.randrange(10**6)}"
    return " ".join(tokens)


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "one"),
    (904, "ONE"),
    (905, "Ünï cödé 漢字 😀 é ΣΑΣ İ a b c d \x00 \x1c \x85 it's <|endoftext|>x"),
    (906, prose(906, 30_000)),
    (907, "x" * 20_000),
    (908, prose(908)),
    (908, prose(908)),
    (909, prose(909)),
    (909, prose(910)),
    (None, prose(911)),
    (None, prose(908)),
    (None, None),
]


def documents(spark, rows, add_conflicting_columns=True):
    """Build a documents DataFrame of up to three partitions from (id, text[, source]) rows."""
    document_rows = [
        (doc_id, text, text and "en", *(source or [None]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    df = create_literal_df(spark, document_rows, DOCUMENT_SCHEMA).coalesce(3)
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_NAMES if add_conflicting_columns}
    )


def assert_no_python_udfs(df):
    assert not any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
