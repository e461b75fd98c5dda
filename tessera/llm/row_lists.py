"""Carry many rows as one: a list of structs beside arrays that were made from all of them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import types as T


def list_type(fields: list[T.StructField]) -> T.ArrayType:
    """The type of a column that carries rows with these fields."""
    return T.ArrayType(T.StructType(fields), containsNull=False)


def to_list(columns: list[pa.Array], names: list[str]) -> pa.ListArray:
    """One list that holds all rows of the columns."""
    rows = pa.StructArray.from_arrays(columns, names=names)
    return pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)


def to_columns(rows: pa.ListScalar) -> list[pa.Array]:
    """The columns of the rows in a list."""
    return rows.values.flatten()
