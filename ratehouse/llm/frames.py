"""Small helpers for operators that add columns to arbitrary tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratehouse.session import new_work_path

_ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()), "array<double>": pa.list_(pa.float64()),
}


def column(name: str) -> Column:
    """A column by its exact name, whatever characters that holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the columns that an operator is about to produce itself."""
    taken = {n.lower() for n in names}
    return df.select(*[column(c) for c in df.columns if c.lower() not in taken])


def in_slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def append_columns(df: DataFrame, source: str, added: dict[str, str],
                   compute: Callable[[list], dict[str, list]], at_once: int | None = None) -> DataFrame:
    """Add columns computed in Python from the values of ``source``, batch by batch.

    ``added`` maps the new names to Spark type names.  All other columns pass
    through as Arrow data, so their types and nulls stay as they are.  ``at_once``
    limits the rows held in memory where the new values are large.
    """
    kept = without(df, added)
    place = [c.lower() for c in kept.columns].index(source.lower())
    schema = T.StructType(kept.schema.fields + [
        T.StructField(n, T._parse_datatype_string(t)) for n, t in added.items()])
    names = [*kept.columns, *added]

    def run(batches):
        for batch in in_slices(batches, at_once) if at_once else batches:
            new = compute(batch.column(place).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(new[n], type=_ARROW[t]) for n, t in added.items())],
                names=names)

    return kept.mapInArrow(run, schema)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage, keeps results stable when executors are lost, and gives
    the planner the table's real size.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
