"""Add columns computed in Arrow batches from the UTF-8 bytes of a text column."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def annotate(df: DataFrame, text_col: str, fields: str,
             compute: Callable[[], Callable[[bytes], tuple]],
             keep: list[str] | None = None) -> DataFrame:
    """``df`` with the columns of the DDL string ``fields`` added to each row.

    ``compute()`` runs once per task and returns the function from a text's
    UTF-8 bytes (a null text: ``b""``) to the new values.  ``keep`` names the
    input columns to return, all of them by default; those that share a name
    with a new column are left out.
    """
    new = T.StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    columns = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    source = df.select(*[f"`{c}`" for c in columns], df[f"`{text_col}`"].alias("text"))
    schema = T.StructType([*source.schema.fields[:-1], *new.fields])
    n_kept = len(columns)
    # The text travels once: the last column is a second copy only when it is also kept.
    text_at = columns.index(text_col) if text_col in columns else None
    if text_at is not None:
        source = df.select(*[f"`{c}`" for c in columns])

    def task(batches):
        value_of = compute()
        types = None
        for batch in batches:
            texts = batch.column(n_kept if text_at is None else text_at)
            raw = texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary())
            rows = [value_of(x.as_py() or b"") for x in raw]
            if types is None:
                from pyspark.sql.pandas.types import to_arrow_schema
                types = to_arrow_schema(new)
            values = zip(*rows, strict=True) if rows else [[] for _ in types]
            arrays = [pa.array(list(v), f.type) for v, f in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays(batch.columns[:n_kept] + arrays,
                                             names=batch.schema.names[:n_kept] + types.names)

    return source.mapInArrow(task, schema)
