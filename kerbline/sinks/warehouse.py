"""Spark catalog table sink for curated records."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.text import sql_string
from kerbline.layout import DAY_COLUMN
from kerbline.storage import Folder


@dataclass(frozen=True)
class CatalogTable:
    """A table in the session's catalog. A missing schema is created at ``schema_location``, if given."""

    schema: str
    table: str
    schema_location: str | None = None

    @property
    def name(self) -> str:
        return f"{_quote_identifier(self.schema)}.{_quote_identifier(self.table)}"

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def create_for(self, df: DataFrame) -> None:
        """Create the schema and a Parquet table with the columns of ``df``, if they do not exist.

        The table is partitioned by ``DAY_COLUMN`` if ``df`` has that column. It is an external table, so a session
        without a metastore can still read data written by earlier sessions.
        """
        spark = df.sparkSession
        schema = _quote_identifier(self.schema)
        if spark.catalog.tableExists(self.name):
            return
        location = (
            f" LOCATION {sql_string(self.schema_location)}"
            if self.schema_location
            else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{location}")
        location = f"{unquote(spark.catalog.getDatabase(schema).locationUri)}/{self.table.lower()}"
        location_sql = sql_string(location)
        columns = ", ".join(
            f"{_quote_identifier(name)} {dtype}" for name, dtype in df.dtypes
        )
        partition_clause = (
            f"PARTITIONED BY ({DAY_COLUMN})" if DAY_COLUMN in df.columns else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet {partition_clause} LOCATION {location_sql}"
        )
        if partition_clause and Folder(location).exists():
            spark.catalog.recoverPartitions(self.name)

    def append(self, df: DataFrame) -> bool:
        """Append rows, creating the table if needed. Always returns True, as duplicate loads are not detected."""
        self.create_for(df)
        df.selectExpr(*self.read(df.sparkSession).columns).write.insertInto(self.name)
        return True


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
