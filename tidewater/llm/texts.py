"""Running a Python function over whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Words are maximal runs of anything but these six characters, which is also
#: what ``bytes.split()`` splits on.
SPACES = " \t\n\v\f\r"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_result(docs: DataFrame, text: str, into: str, fields: str,
                     prepare: Callable[[], Callable[[str], tuple]]) -> DataFrame:
    """``docs`` plus one struct column ``into`` computed from the column ``text``.

    ``prepare`` runs once per task and returns the function from a text to the
    tuple of ``fields`` (a DDL string).  A null text counts as empty.  A column
    already called ``into`` is replaced; all others pass through untouched.
    """
    docs = docs.drop(into)
    result = T.StructType.fromDDL(fields)
    schema = T.StructType([*docs.schema.fields, T.StructField(into, result)])
    arrow = to_arrow_type(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = prepare()
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            rows = [measure(t or "") for t in column.to_pylist()]
            values = zip(*rows) if rows else [()] * len(arrow)
            made = [pa.array(list(v), f.type) for v, f in zip(values, arrow)]
            struct = pa.StructArray.from_arrays(made, fields=list(arrow))
            yield pa.RecordBatch.from_arrays([*batch.columns, struct], names=[*batch.schema.names, into])

    return docs.mapInArrow(run, schema)
