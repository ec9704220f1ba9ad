"""Exactly-once appends to a table in a SQL database.

Spark's JDBC writer commits per task. A task lost after its commit is retried and inserts duplicates, and a failed job
leaves a partial load. To avoid this, tasks write rows with unique IDs to a per-load staging table. A single transaction
then inserts the deduplicated rows into the target and records the load in a ledger table in the same schema.

Failed jobs are retried, so a job must not fail once its transaction has committed. If the commit acknowledgement is
lost, the ledger determines the outcome, and failure to drop the staging table only logs a warning.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.runtime import materialize_as_parquet

ROW_NUMBER_COLUMN = "load_row"
LEDGER_SUFFIX = "_loads"

_LEDGER_COLUMNS = "load_id VARCHAR(100) NOT NULL PRIMARY KEY, row_count DECIMAL(19)"
_LOAD_ID_PATTERN = re.compile(r"[\w .:-]{1,100}", re.ASCII)
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JdbcTable:
    """A table in a SQL database. ``options`` are Spark JDBC writer options, such as ``user`` and ``password``.

    The user needs permission to create tables in the schema. The optional ``load_id`` is an idempotency key: repeating
    a load with the same ID is a no-op, so a job with an unknown outcome can safely be rerun.
    """

    url: str = field(repr=False)
    schema: str
    table: str
    options: dict[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16
    load_id: str | None = None

    def __post_init__(self):
        if self.load_id and not _LOAD_ID_PATTERN.fullmatch(self.load_id):
            raise ValueError(
                "a load id is up to 100 letters, digits, spaces and the signs _ . : -"
            )

    def append(self, df: DataFrame) -> bool:
        """Append rows atomically, creating the table if needed. Returns False if the load ID is already recorded."""
        spark = df.sparkSession
        run_id = uuid.uuid4().hex[:16]
        target = f"{self.schema}.{self.table}"
        staging = f"{self.schema}.kerbline_{run_id}"
        ledger = target + LEDGER_SUFFIX
        load_id = self.load_id or run_id
        # Let Spark create the tables, since it knows each database's column types.
        self._write(df.limit(0), target)
        with closing(Database.connect(spark, self.url, self.options)) as database:
            if not database.has_table(ledger):
                database.transact(f"CREATE TABLE {ledger} ({_LEDGER_COLUMNS})")
            if _is_load_recorded(database, ledger, load_id):
                return False

        # Materialize so that row IDs are stable across task retries.
        numbered_df = materialize_as_parquet(
            df.withColumn(ROW_NUMBER_COLUMN, F.monotonically_increasing_id())
        )
        expected_count = numbered_df.count()
        with self._staging(numbered_df, staging) as database:
            staged_count, distinct_count = database.numbers(
                f"SELECT COUNT(*), COUNT(DISTINCT {database.quoted(ROW_NUMBER_COLUMN)}) FROM {staging}"
            )
            if distinct_count != expected_count:
                raise RuntimeError(
                    f"only {distinct_count} of {expected_count} rows reached the database; none were loaded"
                )
            columns = ", ".join(map(database.quoted, df.columns))
            source = (
                staging
                if staged_count == distinct_count
                else f"(SELECT DISTINCT * FROM {staging}) once"
            )
            try:
                database.transact(
                    f"INSERT INTO {ledger} (load_id, row_count) VALUES ('{load_id}', {expected_count})",
                    f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {source}",
                )
            except Py4JJavaError:
                with closing(
                    Database.connect(spark, self.url, self.options)
                ) as new_connection:
                    if not _is_load_recorded(new_connection, ledger, load_id):
                        raise
        return True

    @contextmanager
    def _staging(self, df: DataFrame, table: str) -> Iterator[Database]:
        """Write rows to a new staging table and yield a new connection. Drop the table on exit, even after an error."""
        self._write(df.limit(0), table, "errorifexists")
        try:
            self._write(df, table)
            with closing(
                Database.connect(df.sparkSession, self.url, self.options)
            ) as database:
                yield database
        finally:
            try:
                with closing(
                    Database.connect(df.sparkSession, self.url, self.options)
                ) as database:
                    database.transact(f"DROP TABLE {table}")
            except Py4JJavaError:
                _log.warning("the staging table %s could not be dropped", table)

    def _write(self, df: DataFrame, table: str, mode: str = "append") -> None:
        options = {
            "numPartitions": str(self.max_connections),
            "batchsize": "10000",
            **self.options,
        }
        df.write.jdbc(self.url, table, mode=mode, properties=options)


class Database:
    """A ``java.sql.Connection`` and its Spark JDBC dialect, for statements that Spark's writer cannot execute."""

    def __init__(self, connection: Any, dialect: Any):
        self._connection = connection
        self._dialect = dialect
        connection.setAutoCommit(False)

    @classmethod
    def connect(
        cls, spark: SparkSession, url: str, options: dict[str, str]
    ) -> Database:
        jvm = spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        properties.update(options)
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        return cls(_open_connection(jvm, url, properties), dialect)

    def quoted(self, column: str) -> str:
        return self._dialect.quoteIdentifier(column)

    def has_table(self, table: str) -> bool:
        """Check whether a table exists as Spark does, by testing whether a zero-row query succeeds."""
        try:
            with self._statement() as statement:
                statement.executeQuery(self._dialect.getTableExistsQuery(table))
        except Py4JJavaError:
            return False
        return True

    def numbers(self, query: str) -> list[int]:
        """Run a single-row query and return its values as integers."""
        with self._statement() as statement:
            result = statement.executeQuery(query)
            result.next()
            return [
                result.getLong(index + 1)
                for index in range(result.getMetaData().getColumnCount())
            ]

    def transact(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._statement() as statement:
            for sql in statements:
                statement.executeUpdate(sql)

    def close(self) -> None:
        """Close the connection. No transaction is ever left open, so errors from a lost connection are ignored."""
        with suppress(Py4JJavaError):
            self._connection.close()

    @contextmanager
    def _statement(self) -> Iterator[Any]:
        try:
            with closing(self._connection.createStatement()) as statement:
                yield statement
            self._connection.commit()
        except BaseException:
            self._connection.rollback()
            raise


def _is_load_recorded(database: Database, ledger: str, load_id: str) -> bool:
    return database.numbers(
        f"SELECT COUNT(*) FROM {ledger} WHERE load_id = '{load_id}'"
    ) != [0]


def _open_connection(jvm: Any, url: str, properties: Any) -> Any:
    """Open a JDBC connection. Assumes an earlier Spark JDBC write has registered the database's driver."""
    return jvm.java.sql.DriverManager.getConnection(url, properties)
