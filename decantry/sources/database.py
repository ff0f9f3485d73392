"""Read from and write to relational databases over JDBC."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.concurrency import map_concurrently
from decantry.operators.constraints import check_unique
from decantry.session import is_local_mode
from decantry.sources.ddl import TableDefinition, Dialect
from decantry.spec import TableSpec

log = logging.getLogger(__name__)

BATCH_ROWS = 1000
DELETE_ROWS = 100_000
SETTINGS_PREFIX = "spark.decantry.jdbc."

# Databases report a duplicate key either with the unique violation SQLSTATE, or with the generic
# constraint violation SQLSTATE plus a vendor error code (Oracle, MySQL or SQL Server).
_REPEATED_KEY_STATE = "23505"
_VIOLATION_STATE = "23000"
_REPEATED_KEY_CODES = (1, 1062, 2627)


@dataclass(frozen=True)
class Database:
    """A JDBC database client. At most ``connections`` tasks access each table concurrently."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    types: Mapping[str, str] = field(default_factory=dict)

    @property
    def dialect(self) -> Dialect:
        return Dialect(self.url.split(":")[1], self.types)

    def has(self, spec: TableSpec) -> bool:
        try:
            self.execute(f"SELECT 1 FROM {spec.name} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    def query(self, statement: str) -> DataFrame:
        """Push a query down to the database and return its result. Intended for small results."""
        return self.spark.read.jdbc(
            self.url, f"({statement}) q", properties=dict(self.properties)
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a full table, in parallel range partitions if its first key column is numeric."""
        key, options = spec.key[0], {}
        if key not in spec.text_columns:
            low, high = self.query(
                f"SELECT MIN({key}) lo, MAX({key}) hi FROM {spec.name}"
            ).first()
            options = {
                "column": key,
                "lowerBound": int(low or 0),
                "upperBound": int(high or 0),
                "numPartitions": self.connections,
            }
        df = self.spark.read.jdbc(
            self.url, spec.name, properties=dict(self.properties), **options
        )
        return spec.conform(df)

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Insert rows in batches, one transaction per task. A rejected row fails the write."""
        df = spec.conform(df)
        for group_df in (
            _split_by_null_text_columns(df, spec)
            if self.dialect.vendor == "derby"
            else [df]
        ):
            writer = group_df.write.options(
                batchsize=BATCH_ROWS, numPartitions=self.connections
            )
            writer = writer.option("isolationLevel", "READ_COMMITTED")
            writer.jdbc(
                self.url, spec.name, mode="append", properties=dict(self.properties)
            )

    def create_missing(self, definitions: Iterable[TableDefinition]) -> None:
        """Create missing tables, leaving existing ones unchanged. List parent tables first."""
        for definition in definitions:
            if not self.has(definition.spec):
                self.execute(*definition.statements(self.dialect))

    def replace_all(self, tables: Mapping[TableSpec, DataFrame]) -> None:
        """Fully refresh tables with their constraints enabled. List parent tables first.

        Missing tables are created and existing definitions are preserved. That rules out Spark's
        overwrite mode, which drops the table, and TRUNCATE, which foreign keys prevent.
        """
        self.create_missing(map(TableDefinition, tables))
        for spec in reversed(tables):
            self.empty(spec)
        pending = list(tables)
        while pending:
            ready = [spec for spec in pending if spec.parents.isdisjoint(pending)]
            map_concurrently(
                self.spark, lambda spec: self._fill(spec, tables[spec]), ready
            )
            pending = [spec for spec in pending if spec not in ready]

    def empty(self, spec: TableSpec, rows_at_once: int = DELETE_ROWS) -> None:
        """Delete all rows, batching by range if the key is numeric to keep transactions small."""
        key, bounds = spec.key[0], ()
        if key not in spec.text_columns:
            stats_query = (
                f"SELECT MIN({key}) lo, MAX({key}) hi, COUNT(*) n FROM {spec.name}"
            )
            low, high, count = (
                int(value or 0) for value in self.query(stats_query).first()
            )
            bounds = (
                low + (high - low) * offset // count
                for offset in range(0, count, rows_at_once)
            )
        batch_deletes = (
            f"DELETE FROM {spec.name} WHERE {key} < {bound}" for bound in bounds
        )
        self.execute(*batch_deletes, f"DELETE FROM {spec.name}")

    def execute(self, *statements: str) -> None:
        """Execute each statement in its own transaction."""
        java_props = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            java_props.setProperty(name, value)
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, java_props
        )
        try:
            jdbc_statement = connection.createStatement()
            for statement in statements:
                jdbc_statement.execute(statement)
        finally:
            connection.close()

    def _fill(self, spec: TableSpec, df: DataFrame) -> None:
        # If an executor is lost just after a task commits, the retried task hits duplicate keys.
        # That is the only failure that clearing and reloading the table can fix.
        try:
            self.append(spec, df)
        except Py4JJavaError as error:
            if not (
                self._is_repeated_key(error) and check_unique(df, spec.key).isEmpty()
            ):
                raise
            log.warning(
                "a task may have written its rows of %s twice; starting over", spec.name
            )
            self.empty(spec)
            self.append(spec, df)

    def _is_repeated_key(self, error: Py4JJavaError) -> bool:
        sql_exception_class = self.spark._jvm.java.lang.Class.forName(
            "java.sql.SQLException"
        )
        cause = error.java_exception
        while cause is not None and not sql_exception_class.isInstance(cause):
            cause = cause.getCause()
        sql_state = None if cause is None else cause.getSQLState()
        if sql_state == _VIOLATION_STATE:
            return cause.getErrorCode() in _REPEATED_KEY_CODES
        return sql_state == _REPEATED_KEY_STATE


def _split_by_null_text_columns(df: DataFrame, spec: TableSpec) -> Iterator[DataFrame]:
    """Yield one DataFrame per combination of null string columns, with those columns dropped.

    Spark binds null strings as CLOBs for Derby, which rejects them for VARCHAR columns.
    """
    null_cols = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in spec.text_columns)
    )
    for (names,) in df.select(null_cols).distinct().collect():
        yield df.filter(null_cols == names).drop(*filter(None, names.split(",")))


def connect(spark: SparkSession, url: str) -> Database:
    """Return a client for ``url``, configured from the settings under ``spark.decantry.jdbc``.

    ``connections`` limits concurrent writers and ``types`` is a JSON mapping of Spark types to
    database types. Other settings, such as ``user``, become connection properties.
    """
    properties = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX) and name != f"{SETTINGS_PREFIX}url"
    }
    connections = int(properties.pop("connections", Database.connections))
    types = json.loads(properties.pop("types", "{}"))
    return Database(spark, url, properties, connections, types)


@contextmanager
def open_database(spark: SparkSession, url: str | None = None) -> Iterator[Database]:
    """Open the database at ``url``, which defaults to ``spark.decantry.jdbc.url``.

    If neither is set, a local session falls back to a temporary in-memory Derby database.
    """
    if url := url or spark.conf.get(f"{SETTINGS_PREFIX}url", None):
        yield connect(spark, url)
        return
    if not is_local_mode(spark):
        raise ValueError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    in_memory_url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{in_memory_url};create=true")
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(
                f"{in_memory_url};drop=true"
            )
