"""The Parquet star-schema warehouse: create, read, append and staged overwrite.

A warehouse is a folder holding ``dim_currency``, ``dim_date`` and
``fact_exchange_rate`` as Parquet tables, plus the load-status and
unmatched-code tables that loads append to.  Parquet has no transactions, so
writers follow a fixed order (dates before facts) and overwrites go through a
staged copy that is kept until the overwrite has succeeded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ratehouse import schemas
from ratehouse.session import new_work_path
from ratehouse.sources.tables import conform, table_path

AUX_TABLES = {
    "load_status": schemas.LOAD_STATUS,
    "unmatched_codes": schemas.UNMATCHED_CODES,
}
# Created by the first job that writes to them.
LOG_TABLES = {
    "catalog_loads": schemas.CATALOG_LOADS,
    "service_days": schemas.SERVICE_DAYS,
    "currency_history": schemas.CURRENCY_HISTORY,
}


class Warehouse:
    """A warehouse folder.  All writes go through this class.

    ``stored`` names tables of another folder that are read in place before this
    folder's own rows; they are never copied or written to.
    """

    def __init__(self, spark: SparkSession, root: str, stored: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stored = stored or {}

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def schema_of(self, name: str):
        return (schemas.WAREHOUSE_TABLES | AUX_TABLES | LOG_TABLES)[name]

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def create_if_absent(self) -> "Warehouse":
        """Create every table that is absent as an empty Parquet table."""
        for name in list(schemas.WAREHOUSE_TABLES) + list(AUX_TABLES):
            empty = self.spark.createDataFrame([], self.schema_of(name))
            empty.write.mode("ignore").parquet(self.path(name))
        return self

    def table(self, name: str) -> DataFrame:
        """Read a table; columns added after creation follow the declared ones."""
        df = conform(self.spark.read.parquet(self.path(name)), self.schema_of(name), keep_extra=True)
        if name in self.stored:
            df = Warehouse(self.spark, self.stored[name]).table(name).unionByName(df, allowMissingColumns=True)
        return df

    def open_to_sql(self) -> "Warehouse":
        """Let plain SQL read the three star tables by name, as they are now."""
        for name in schemas.WAREHOUSE_TABLES:
            self.table(name).createOrReplaceTempView(name)
        return self

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, conformed to the table's schema."""
        conform(df, self.schema_of(name)).write.mode("append").parquet(self.path(name))

    def replace(self, name: str, df: DataFrame, arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> str:
        """Overwrite a table from a staged copy; returns the staged path.

        ``df`` usually reads the table it replaces, and Spark cannot overwrite
        a path it is reading.  The new rows are written to a fresh staging
        location first, then the table is overwritten from that copy.  The
        staged copy is kept, so a failed overwrite can be redone from it.
        ``arrange`` may deal the staged rows to files anew.
        """
        staged = new_work_path(self.spark, f"staged-{name}")
        df.write.mode("errorifexists").parquet(staged)
        arrange(self.spark.read.parquet(staged)).write.mode("overwrite").parquet(self.path(name))
        return staged

    @classmethod
    def copy_of(cls, spark: SparkSession, source_folder: str, label: str = "warehouse",
                tables=tuple(schemas.WAREHOUSE_TABLES)) -> "Warehouse":
        """A writable warehouse in the work folder on top of another folder's tables.

        Used to run a load against a read-only snapshot of a warehouse.  Facts are
        read in place, the small dimensions are copied, and tables not listed
        start empty.
        """
        target = cls(spark, new_work_path(spark, label),
                     {name: source_folder for name in tables if name == "fact_exchange_rate"})
        for name in tables:
            if name in target.stored:
                continue
            source = Warehouse(spark, source_folder)
            source.table(name).write.mode("errorifexists").parquet(target.path(name))
        return target.create_if_absent()

    @classmethod
    def empty(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        return cls(spark, new_work_path(spark, label)).create_if_absent()
