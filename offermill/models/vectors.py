"""Build MLlib vectors from columns in the JVM."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, to_json
from pyspark.sql.types import StructField, StructType

from offermill.frames import record

_SPARSE_VECTOR_TYPE = 0


def dense_vector(values: Iterable[Column]) -> Column:
    """Build a dense vector from numeric columns."""
    return array_to_vector(array(*values))


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector from an ascending array of indices and an array of their values.

    Spark has no built-in function for this, but it can deserialize vectors from JSON.
    """
    vector = record(
        type=lit(_SPARSE_VECTOR_TYPE), size=lit(size), indices=indices, values=values
    )
    wrapper_schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(record(vector=vector)), wrapper_schema)["vector"]
