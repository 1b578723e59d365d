"""Detect credentials in text and classify them as live or example by owner frequency.

A key copied from documentation appears under many unrelated owners, while a leaked key appears
under only one. Distinct repositories and owners are therefore counted per candidate hash across
the corpus. Only built-in functions are used, and only a secret's SHA-256 is shuffled or stored,
never the secret itself.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from offermill.frames import record
from offermill.functions.values import named, null_to_zero
from offermill.llm.tables import (
    select_keyed_texts,
    let,
    lookup,
    row_key,
    stored,
    unique_column_name,
)


class Detector(NamedTuple):
    """A regex rule that captures a secret of at least ``least_length`` characters in ``group``."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 0
    followed_by: str = ""


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least_length=8,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", r"[0-9a-f]{32,}"),
)
# Published token and key formats. In every pattern, the secret is at the end of the match.
DETECTORS = (
    *BASE_DETECTORS,
    Detector("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Detector("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Detector("bearer", r"Bearer\x20([\w.~+/=-]{20,})", group=1),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]{4,}+)", group=1, followed_by="@"),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]{31,}[A-Za-z0-9+/=])",
        group=1,
    ),
)

# Common placeholder values used instead of a real secret.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|xxxx|^(.)\1++$"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Document ownership columns and the thresholds for classifying a secret as an example.

    Null owners count as one owner, and null repositories count as one repository per owner.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 5
    example_repositories: int = 10


def find_secrets(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return one row per match in each distinct document, with its offsets, counts and verdict.

    ``start`` and ``end`` (exclusive) are code point offsets of the whole match; the secret itself
    begins at ``secret_start``. Matches of the same ``kind`` are leftmost and non-overlapping.
    The ``verdict`` is ``example`` for a placeholder or widely copied value, and ``shared`` for a
    value with a few owners. A single-owner value is ``live`` if it looks random, else ``weak``.
    """
    return (
        _build_findings(documents, ownership)
        .select("key.doc_id", "*")
        .drop("key", "rank")
    )


def summarize_secrets(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings`` sorted by start offset, then detector."""
    finding = struct("start", "rank", "kind", "end", "secret_start", "verdict")
    findings_by_key = (
        _build_findings(documents, ownership)
        .groupBy("key")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    return (
        documents.select(row_key().alias("key"))
        .join(lookup(findings_by_key), "key", "left")
        .select("key.doc_id", coalesce("findings", array()).alias("findings"))
    )


def redact_secrets(
    documents: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Return all documents with every non-example secret replaced by ``mask``.

    Overlapping secrets are merged into one mask. Other texts, including nulls, are unchanged.
    """
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("secret_start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct(
        "clear_from", (col("secret_start") - col("clear_from")).alias("length")
    )
    unmasked_spans = sort_array(collect_list(when(span["length"] >= 0, span)))
    edit_alias = unique_column_name(documents, "edit")
    edits = (
        _build_findings(documents, ownership)
        .where(col("verdict") != "example")
        .withColumn("clear_from", null_to_zero(F.max("end").over(preceding_window)))
        .groupBy("key")
        .agg(unmasked_spans.alias("stretches"), F.max("end").alias("rest_from"))
        .select(struct("*").alias(edit_alias))
    )
    edit, text = col(edit_alias), col("text")

    def apply_mask(characters: Column) -> Column:
        unmasked_segments = transform(
            edit["stretches"],
            lambda segment: array_join(
                F.slice(characters, segment["clear_from"] + 1, segment["length"]), ""
            ),
        )
        return concat_ws(mask, unmasked_segments, substr(text, edit["rest_from"] + 1))

    return (
        documents.join(lookup(edits), row_key() == edit["key"], "left")
        .withColumn(
            "text",
            when(edit.isNull(), text).otherwise(let(split(text, ""), apply_mask)),
        )
        .drop(edit_alias)
    )


def _build_findings(documents: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    owner_hash = xxhash64(named(ownership.owner))
    repo_hash = xxhash64(owner_hash, named(ownership.repository))
    texts = select_keyed_texts(
        documents, owner_hash.alias("owner"), repo_hash.alias("repository")
    )
    match_array = concat(
        *(_extract_matches(col("text"), *entry) for entry in enumerate(DETECTORS))
    )
    matches = stored(
        texts.select("key", "owner", "repository", inline(match_array)), "matches"
    )
    ownership_counts = lookup(
        matches.where(col("secret_sha256").isNotNull())
        .groupBy("secret_sha256")
        .agg(
            count_distinct("repository").alias("n_repositories"),
            count_distinct("owner").alias("n_owners"),
        )
    )
    is_widespread = (col("n_owners") >= ownership.example_owners) & (
        col("n_repositories") >= ownership.example_repositories
    )
    verdict = (
        when(col("is_placeholder") | is_widespread, "example")
        .when(col("n_owners") > 1, "shared")
        .when(col("looks_random"), "live")
        .otherwise("weak")
    )
    cumulative_window = Window.partitionBy("key", "rank").orderBy("number")
    return (
        matches.drop("owner", "repository")
        .distinct()
        .withColumn(
            "end", F.sum(col("gap") + col("length")).over(cumulative_window).cast("int")
        )
        .join(ownership_counts, "secret_sha256")
        .select(
            "key",
            "rank",
            lit([detector.kind for detector in DETECTORS])[col("rank")].alias("kind"),
            (col("end") - col("length")).alias("start"),
            (col("end") - col("secret_length")).alias("secret_start"),
            "end",
            "secret_sha256",
            "n_repositories",
            "n_owners",
            verdict.alias("verdict"),
        )
    )


def _extract_matches(text: Column, rank: int, detector: Detector) -> Column:
    """Extract a detector's matches, each with the preceding gap length used to compute offsets.

    A match whose secret is too short is kept with a null hash, since it affects later offsets.
    """
    _, pattern, group, min_length, lookahead = detector
    full_pattern = f"{pattern}(?={lookahead})" if lookahead else pattern

    def build_record(match: Column, index: Column, gaps: Column) -> Column:
        return let(
            regexp_extract(match, pattern, group),
            lambda secret: record(
                rank=lit(rank),
                number=index,
                gap=length(gaps[index]),
                length=length(match),
                secret_length=length(secret),
                secret_sha256=when(length(secret) >= min_length, sha2(secret, 256)),
                is_placeholder=secret.rlike(_PLACEHOLDER_PATTERN),
                looks_random=_looks_random(secret),
            ),
        )

    def build_records(matches: Column) -> Column:
        return let(
            when(size(matches) > 0, split(text, full_pattern)),
            lambda gaps: transform(
                matches, lambda match, index: build_record(match, index, gaps)
            ),
        )

    return let(regexp_extract_all(text, lit(full_pattern), 0), build_records)


def _looks_random(secret: Column) -> Column:
    """Check whether ``secret`` has letters, digits and at least seven distinct characters."""
    has_enough_distinct = size(array_distinct(split(secret, ""))) >= 7
    return secret.rlike("[0-9]") & secret.rlike("[A-Za-z]") & has_enough_distinct
