"""Rule-based cleaning: drop non-prose lines, then drop documents that lose too much text.

All rules are row-level built-in expressions, so the corpus is read once and never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from offermill.frames import record
from offermill.llm.tables import let, unique_column_name, text_or_empty

LINE_VIOLATIONS = ("navigation", "boilerplate", "symbols", "shouting", "punctuation")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_MENU_SEPARATOR_PATTERN = r"\x20[|>»›·•/]\x20"
_SENTENCE_END_PATTERN = r"""[.!?:…。！？]["'”’»)\]]*+(?:\s|\z)"""
# Phrases typical of cookie banners, page headers and footers, and placeholder text.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "skip to content",
    "back to top",
    "click here",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. Text percentages are measured in code points."""

    longest_menu_item: int = 30
    longest_boilerplate: int = 200
    most_symbol_percent: int = 10
    longest_sentence: int = 1000
    least_words: int = 50
    most_repeat_percent: int = 50
    most_lost_percent: int = 50


def assess_lines(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, quality metrics, ``clean_text`` and a ``kept`` flag for each document.

    Metrics on the raw text are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words in any repeated
    trigram). ``base_failed`` flags text that is too short (including null or empty) or too repetitive.

    ``clean_text`` excludes blank lines, duplicate lines and lines with one of `LINE_VIOLATIONS`,
    which are counted in ``n_<violation>_lines``. ``lost_share`` is the fraction of line text removed.
    """
    return documents.select(
        "doc_id", inline(array(_assess_text(text_or_empty(), rules)))
    )


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass `assess_lines`, with their text cleaned."""
    assessment_col = unique_column_name(documents, "assessment")
    return (
        documents.withColumn(
            assessment_col, explode(array(_assess_text(text_or_empty(), rules)))
        )
        .where(col(assessment_col)["kept"])
        .withColumn("text", col(assessment_col)["clean_text"])
        .drop(assessment_col)
    )


def _assess_text(text: Column, rules: QualityRules) -> Column:
    def build_assessment(stats: Column) -> Column:
        words, lines = stats["words"], stats["lines"]
        base_failed = (words["count"] < rules.least_words) | (
            100 * words["repeated"] > rules.most_repeat_percent * words["count"]
        )
        clean_lines = F.filter(lines["judged"], lambda line: line["fault"].isNull())[
            "line"
        ]
        removed_chars = lines["length"] - _total_length(clean_lines)

        def count_lines_with(violation: str) -> Column:
            return _array_size(
                F.filter(lines["judged"], lambda line: line["fault"] == violation)
            )

        return record(
            n_words=words["count"],
            word_chars=words["length"],
            n_symbols=regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long"),
            n_dup_lines=lines["count"] - size(lines["judged"]),
            n_repeat_words=words["repeated"],
            base_failed=base_failed,
            kept=~base_failed
            & (100 * removed_chars <= rules.most_lost_percent * lines["length"]),
            lost_share=removed_chars / greatest(lines["length"], lit(1)),
            **{
                f"n_{violation}_lines": count_lines_with(violation)
                for violation in LINE_VIOLATIONS
            },
            clean_text=array_join(clean_lines, "\n"),
        )

    def summarize_words(words: Column) -> Column:
        return record(
            count=_array_size(words),
            length=_total_length(words),
            repeated=_count_repeated_trigram_words(words),
        )

    def summarize_lines(lines: Column) -> Column:
        checked_lines = transform(
            array_distinct(lines),
            lambda line: record(line=line, fault=_first_violation(line, rules)),
        )
        return record(
            count=_array_size(lines), length=_total_length(lines), judged=checked_lines
        )

    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return let(
        record(
            words=let(all_words, summarize_words),
            lines=let(non_blank_lines, summarize_lines),
        ),
        build_assessment,
    )


def _first_violation(line: Column, rules: QualityRules) -> Column:
    """Return the first of `LINE_VIOLATIONS` that applies to the line, or null."""
    length = F.length(line).cast("long")

    def count_matches(pattern: str) -> Column:
        return regexp_count(line, lit(pattern)).cast("long")

    is_menu = let(
        count_matches(_MENU_SEPARATOR_PATTERN),
        lambda count: (count >= 2) & (length <= (count + 1) * rules.longest_menu_item),
    )
    is_boilerplate = (length <= rules.longest_boilerplate) & lower(line).rlike(
        "|".join(_BOILERPLATE_PHRASES)
    )
    return (
        when(is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(
            100 * count_matches(_SYMBOL_PATTERN) > rules.most_symbol_percent * length,
            "symbols",
        )
        .when(~line.rlike(r"[\p{Ll}\p{Lo}]") & line.rlike(r"\p{Lu}{2}"), "shouting")
        .when(
            length > count_matches(_SENTENCE_END_PATTERN) * rules.longest_sentence,
            "punctuation",
        )
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words that belong to a trigram occurring more than once.

    Sorting integers is much cheaper than sorting strings, so each trigram is first packed into a
    long, with its hash in the high bits and its position in the low bits. Only trigrams with a
    duplicate hash are then compared as strings.
    """
    position_mask = (1 << 31) - 1

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    starts = when(size(words) >= 3, sequence(lit(0), size(words) - 3)).otherwise(
        array()
    )
    packed = transform(
        starts, lambda pos: xxhash64(*get_trigram(pos)).bitwiseAND(~position_mask) + pos
    )
    candidates = _find_duplicates(
        packed, lambda a, b: a.bitwiseXOR(b).bitwiseAND(~position_mask) == 0
    )
    trigrams = transform(
        transform(
            candidates, lambda value: value.bitwiseAND(position_mask).cast("int")
        ),
        lambda pos: record(run=concat_ws(" ", *get_trigram(pos)), place=pos),
    )
    duplicate_starts = _find_duplicates(trigrams, lambda a, b: a["run"] == b["run"])[
        "place"
    ]
    word_positions = transform(
        duplicate_starts, lambda pos: array(pos, pos + 1, pos + 2)
    )
    return _array_size(array_distinct(flatten(word_positions)))


def _find_duplicates(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``values`` and return those that match an adjacent element according to ``is_match``."""
    return let(
        sort_array(values),
        lambda sorted_values: F.filter(
            sorted_values,
            lambda value, index: is_match(value, get(sorted_values, index - 1))
            | is_match(value, get(sorted_values, index + 1)),
        ),
    )


def _array_size(values: Column) -> Column:
    return size(values).cast("long")


def _total_length(texts: Column) -> Column:
    return F.length(concat_ws("", texts)).cast("long")
