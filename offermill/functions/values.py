"""Expressions for missing values, monetary amounts and column types."""

import re
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    greatest,
    isnan,
    least,
    lit,
    log1p,
    map_keys,
    map_values,
    octet_length,
    rint,
    signum,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

FLOATING_TYPES = (FloatType, DoubleType)
TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)

# The largest integer whose exponential is still a finite double.
_MAX_LOG_VALUE = 709.0
# Size in bytes of each fixed-width type; unlisted fixed-width types default to 8.
_TYPE_BYTES = {
    "void": 0,
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "float": 4,
    "date": 4,
    "decimal": 16,
}


def named(name: str) -> Column:
    """Return the top-level column ``name``, escaping any dots or backticks in the name."""
    return col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(or_, conditions, lit(False))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return when(~isnan(number), number)


def value_or_null(field: StructField) -> Column:
    """Return the column for ``field``, replacing NaN with null for floating-point types."""
    value = named(field.name)
    return nan_to_null(value) if isinstance(field.dataType, FLOATING_TYPES) else value


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def round_to_cents(amount: Column | str) -> Column:
    """Round ``amount`` half up to two decimal places."""
    return F.round(amount, 2)


def round_field_to_cents(field: StructField) -> Column:
    """Round a numeric ``field`` to two decimals so that sums matching to the cent compare equal.

    Rounding converts through a decimal string and is slow, so integer types and zeros skip it.
    """
    value = value_or_null(field)
    if isinstance(field.dataType, IntegralType):
        return value
    return when(value == 0, value).otherwise(round_to_cents(value))


def clip(number: Column, low: float, high: float) -> Column:
    """Clip ``number`` to the range ``[low, high]``."""
    return least(greatest(number, lit(low)), lit(high))


def signed_log(number: Column) -> Column:
    """Compress heavy tails with ``sign(v) * ln(1 + |v|)``. Always finite; null and NaN return 0.

    ``v`` is rounded to six decimals so that summation order does not affect the result.
    """
    value = rint(null_to_zero(nan_to_null(number.cast("double"))) * 1e6) / 1e6
    return signum(value) * least(log1p(F.abs(value)), lit(_MAX_LOG_VALUE))


def type_name(data_type: DataType) -> str:
    """Return the lowercase SQL type name without its parameters, such as ``struct``."""
    return re.split(r"[<( ]", data_type.simpleString(), maxsplit=1)[0]


def logical_bytes(value: Column, data_type: DataType) -> Column:
    """Return the uncompressed size of ``value`` in bytes, or 0 for null."""
    if isinstance(data_type, (StringType, BinaryType)):
        size = octet_length(value)
    elif isinstance(data_type, StructType):
        field_sizes = (
            logical_bytes(value[field.name], field.dataType) for field in data_type
        )
        size = sum(field_sizes, lit(0))
    elif isinstance(data_type, ArrayType):
        item_type = data_type.elementType
        size = array_sum(transform(value, lambda item: logical_bytes(item, item_type)))
    elif isinstance(data_type, MapType):
        key_bytes = logical_bytes(map_keys(value), ArrayType(data_type.keyType))
        size = key_bytes + logical_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    else:
        size = when(value.isNotNull(), _TYPE_BYTES.get(type_name(data_type), 8))
    return null_to_zero(size).cast("bigint")


def array_sum(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, number: acc + number)


def row_bytes(schema: StructType) -> Column:
    """Sum `logical_bytes` over all columns of a row."""
    return sum(
        (logical_bytes(named(field.name), field.dataType) for field in schema), lit(0)
    )
