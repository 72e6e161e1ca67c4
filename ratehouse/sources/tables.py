"""Read a named table from a folder of Parquet tables, with its declared schema.

Every table lives at ``<folder>/<name>.parquet`` (a file or a directory of part
files).  Columns are selected and cast to the declared types so the rest of the
library never depends on how a writer typed them, and so Catalyst can prune the
scan to the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratehouse import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, keep_extra: bool = False) -> DataFrame:
    """Select the schema's columns in order, cast to their types; absent ones are NULL.

    With ``keep_extra`` the columns the schema does not name follow, unchanged.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        col = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(col.cast(field.dataType).alias(field.name))
    if keep_extra:
        known = {f.name.lower() for f in schema.fields}
        cols += [F.col(f"`{c}`") for c in df.columns if c.lower() not in known]
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``name`` from ``folder``; known tables are conformed to their schema."""
    df = spark.read.parquet(table_path(folder, name))
    schema = schemas.WAREHOUSE_TABLES.get(name) or schemas.LANDED_TABLES.get(name)
    return conform(df, schema) if schema is not None else df
