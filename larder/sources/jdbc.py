"""Creating, loading and reading tables in a relational database over JDBC."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from larder.session import is_local
from larder.sources.scratch import new_scratch_path

_CONFIG_PREFIX = "spark.larder.jdbc."
_MAX_LOAD_ATTEMPTS = 3
_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}

# SQLSTATE codes that PostgreSQL and Derby return when dependent objects block a DROP.
_DEPENDENCY_SQL_STATES = ("2BP01", "X0Y23", "X0Y25")


class DependentObjectsError(RuntimeError):
    """Raised when a table or view cannot be replaced because an external object depends on it."""


@dataclass(frozen=True)
class TableDefinition:
    """A table's keys and constraints. Columns not listed in ``nullable`` are NOT NULL."""

    name: str
    primary_key: str
    unique: str | None = None
    lengths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    nullable: Sequence[str] = ()

    @property
    def incoming(self) -> str:
        """The name of the staging table that the next version is loaded into."""
        return f"{self.name}_incoming"


@dataclass(frozen=True)
class Database:
    """A PostgreSQL or Apache Derby database, with concurrency capped at ``connections``.

    ``properties`` are JDBC connection properties such as ``user`` and ``password``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """The database named by ``spark.larder.jdbc.url``, ``.user`` and ``.password``."""
        keys = ("url", "user", "password")
        config = {
            key: value
            for key in keys
            if (value := spark.conf.get(_CONFIG_PREFIX + key, None))
        }
        if "url" not in config:
            raise LookupError(f"Set {_CONFIG_PREFIX}url to the database's JDBC URL")
        return cls(spark, config.pop("url"), config)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create a Derby database in a scratch folder, visible only to this local session."""
        scratch_uri = urlparse(new_scratch_path(spark))
        if not is_local(spark) or scratch_uri.scheme not in ("", "file"):
            raise LookupError(
                f"Set {_CONFIG_PREFIX}url; executors cannot reach an embedded database"
            )
        # Derby would otherwise write its log to the working directory.
        system_properties = spark._jvm.System.getProperties()
        system_properties.putIfAbsent(
            "derby.stream.error.file", f"{scratch_uri.path}.log"
        )
        return cls(spark, f"jdbc:derby:{scratch_uri.path};create=true", connections=2)

    def replace_tables(
        self,
        tables: Sequence[tuple[TableDefinition, DataFrame]],
        views: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically replace the tables, listed parents first. Each input is read more than once.

        Rows are loaded into unindexed staging tables. A single transaction then swaps them in,
        adds the key constraints and recreates the ``views`` from their queries, so readers never
        see a partial load. Drops do not cascade: if other objects depend on a table or view,
        ``DependentObjectsError`` is raised and the transaction is rolled back.
        """
        for table, df in tables:
            self._load(table, df)
        table_defs, views = [table for table, _ in tables], views or {}
        self._transaction(
            dict.fromkeys(views, "VIEW")
            | {table.name: "TABLE" for table in reversed(table_defs)},
            *(
                statement
                for table in table_defs
                for statement in self.switch_statements(table)
            ),
            *(f"CREATE VIEW {name} AS {query}" for name, query in views.items()),
        )

    def read_view(self, name: str, partition_expr: str | None = None) -> DataFrame:
        """Read a view, in parallel if given a ``partition_expr`` with non-negative values."""
        predicates = [
            f"mod({partition_expr}, {self.connections}) = {i}"
            for i in range(self.connections)
        ]
        properties = {"fetchsize": "10000", **self.properties}
        return self.spark.read.jdbc(
            self.url,
            name,
            predicates=predicates if partition_expr else None,
            properties=properties,
        )

    def read_table(self, table: TableDefinition) -> DataFrame:
        """Read a table in parallel, partitioned by primary key range."""
        key = f'"{table.primary_key}"'
        bounds_df = self.query(
            f"SELECT min({key}) AS low, max({key}) AS high FROM {table.name}"
        )
        lower_bound, upper_bound = (bound or 0 for bound in bounds_df.first())
        return self.spark.read.jdbc(
            self.url,
            table.name,
            table.primary_key,
            lower_bound,
            upper_bound + self.connections,
            self.connections,
            properties=dict(self.properties),
        )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.spark.read.jdbc(
            self.url, f"({sql}) answer", properties=dict(self.properties)
        )

    def create_statement(self, table: TableDefinition, df: DataFrame) -> str:
        columns = [self._column(table, column) for column in df.schema]
        if (unique_column := self._unique_column(table)) != table.unique:
            columns.append(
                f""""{unique_column}" GENERATED ALWAYS AS ("{table.unique}" || '.')"""
            )
        return f"CREATE TABLE {table.incoming} ({', '.join(columns)})"

    def switch_statements(self, table: TableDefinition) -> list[str]:
        """Return the DDL that gives a staging table its final name and key constraints."""
        constraints = [f'PRIMARY KEY ("{table.primary_key}")']
        if table.unique:
            constraints.append(f'UNIQUE ("{self._unique_column(table)}")')
        for column, parent in table.foreign_keys.items():
            constraints.append(
                f'FOREIGN KEY ("{column}") REFERENCES {parent} ("{column}")'
            )
        rename_sql = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        return [
            rename_sql.format(table.incoming, table.name),
            *(
                f"ALTER TABLE {table.name} ADD {constraint}"
                for constraint in constraints
            ),
        ]

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _unique_column(self, table: TableDefinition) -> str | None:
        """Return the UNIQUE column. Derby ignores trailing spaces, so text uses a suffixed copy."""
        return (
            "exact_text"
            if self._is_derby and table.unique in table.lengths
            else table.unique
        )

    def _column(self, table: TableDefinition, column: StructField) -> str:
        spark_type = column.dataType.simpleString()
        if column.name in table.lengths:
            # Derby measures length in UTF-16 code units, and a character takes up to two.
            sql_type = (
                f"VARCHAR({table.lengths[column.name] * (2 if self._is_derby else 1)})"
            )
        elif spark_type == "string":
            sql_type = "CLOB" if self._is_derby else "TEXT"
        else:
            sql_type = _SQL_TYPES[spark_type]
        return f'"{column.name}" {sql_type}{"" if column.name in table.nullable else " NOT NULL"}'

    def _load(self, table: TableDefinition, df: DataFrame) -> None:
        """Load the staging table and check its row count, as a task lost after commit reruns."""
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self._transaction(
                {table.incoming: "TABLE"}, self.create_statement(table, df)
            )
            writer.jdbc(self.url, table.incoming, "append", dict(self.properties))
            row_count = self.query(
                f"SELECT count(*) AS loaded FROM {table.incoming}"
            ).first()[0]
            if row_count == df.count():
                return
        raise RuntimeError(
            f"Every attempt to load {table.name} left a wrong number of rows"
        )

    def _transaction(
        self, objects_to_drop: Mapping[str, str], *statements: str
    ) -> None:
        """Drop the given objects if they exist and run the statements in a single transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        connection.setAutoCommit(False)
        try:
            for name, object_type in objects_to_drop.items():
                if _has_table(connection, name):
                    _drop_object(connection, object_type, name)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _drop_object(connection: Any, object_type: str, name: str) -> None:
    try:
        connection.createStatement().execute(f"DROP {object_type} {name}")
    except Py4JJavaError as error:
        if error.java_exception.getSQLState() not in _DEPENDENCY_SQL_STATES:
            raise
        reason = error.java_exception.getMessage()
        raise DependentObjectsError(
            f"Drop what depends on {name} first: {reason}"
        ) from error


def _has_table(connection: Any, name: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    tables = metadata.getTables(None, connection.getSchema(), stored_name, None)
    try:
        return tables.next()
    finally:
        tables.close()
