"""Parse a single CSV record with an unknown number of fields.

``from_csv`` requires a fixed schema, pads short records and reads past an unclosed quote, so it
cannot distinguish malformed lines from valid ones.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# A field is either quoted, with inner quotes escaped by doubling, or extends to the next comma.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def csv_fields(line: Column) -> Column:
    """Split ``line`` into unquoted, untrimmed fields; return null if its quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), transform(fields, _unquote)
    )


def has_malformed_quoting(line: Column) -> Column:
    """Check whether a quoted field in ``line`` is unclosed or has text after its closing quote."""
    return line.contains('"') & ~line.rlike(_RECORD_PATTERN)


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
