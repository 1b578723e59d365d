"""Schema validation for tables and value validation for the output dataset."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, count, count_if, inline, lit, when

from offermill.columns import EVENT_KEY, FEATURES, LABEL
from offermill.frames import create_literal_df, record
from offermill.functions.values import round_to_cents, type_name

log = logging.getLogger(__name__)

FINDING_SCHEMA = "rule string, column_name string, checked_rows bigint, violations bigint, status string"
_COLUMN_CHECK_SCHEMA = (
    "column_name string, expected_type string, actual_type string, status string, "
    "table_passes boolean"
)


def check_schema(
    df: DataFrame, expected_types: Mapping[str, str], table_name: str = "table"
) -> DataFrame:
    """Validate a schema against ``expected_types``, a mapping of column names to type names.

    A missing column is an error and fails validation. A column whose type name does not contain
    the expected substring only logs a warning. Extra columns are ignored, and no rows are read.
    """
    actual_types = {field.name: type_name(field.dataType) for field in df.schema}
    has_required_columns = expected_types.keys() <= actual_types.keys()
    findings = []
    for column, expected_type in expected_types.items():
        status = "ok"
        if column not in actual_types:
            status = "missing"
            log.error("%s lacks the column %s", table_name, column)
        elif expected_type not in actual_types[column]:
            status = "type_mismatch"
            log.warning(
                "%s.%s is %s instead of %s",
                table_name,
                column,
                actual_types[column],
                expected_type,
            )
        findings.append(
            (
                column,
                expected_type,
                actual_types.get(column),
                status,
                has_required_columns,
            )
        )
    return create_literal_df(df.sparkSession, findings, _COLUMN_CHECK_SCHEMA)


def findings_aggregate() -> Column:
    """Build an aggregate expression returning an array of violation counts per rule and column.

    Keys must not be null, the label must be 0 or 1, and features must not be negative after
    rounding to cents.
    """

    def build_finding(rule: str, column: str, is_violation: Column) -> Column:
        return record(
            rule=lit(rule),
            column_name=lit(column),
            checked_rows=count("*"),
            violations=count_if(is_violation),
            status=when(count_if(is_violation) > 0, "warn").otherwise("ok"),
        )

    not_binary = col(LABEL).isNull() | ~col(LABEL).isin(0, 1)
    return array(
        *(build_finding("null_key", key, col(key).isNull()) for key in EVENT_KEY),
        build_finding("non_binary", LABEL, not_binary),
        *(
            build_finding(
                "negative", name, (col(name) < 0) & (round_to_cents(name) < 0)
            )
            for name in FEATURES
        ),
    )


def compute_validation_findings(dataset: DataFrame) -> DataFrame:
    """Evaluate `findings_aggregate` in a single pass and return one row per rule and column."""
    return dataset.agg(findings_aggregate().alias("findings")).select(
        inline("findings")
    )


def log_violations(findings: list[Row]) -> list[Row]:
    """Log a warning for each rule and column with violations, and return ``findings`` unchanged.

    Violations never fail a run or cause rows to be dropped.
    """
    for rule, column, checked_rows, violations, _ in findings:
        if violations:
            log.warning(
                "%d of %d rows break %s in %s", violations, checked_rows, rule, column
            )
    return findings
