"""Publish tables to a relational database over JDBC, with primary and foreign key constraints."""

import os
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import DatabaseError
from forecourt.schema import Field, Table
from forecourt.session import run_concurrently

URL_SETTING = "spark.forecourt.database.url"
USER_SETTING = "spark.forecourt.database.user"
CONNECTIONS_SETTING = "spark.forecourt.database.connections"
PASSWORD_ENV_VAR = "FORECOURT_DATABASE_PASSWORD"

DEFAULT_CONNECTIONS = 8
ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class DatabaseSettings:
    """JDBC connection settings. `connections` limits the number of concurrent write tasks per table."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def configured(cls, spark: SparkSession) -> "DatabaseSettings | None":
        """Load settings from the Spark config and the password from the environment. Return None if no URL is set."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            return None
        connections = int(spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS)))
        return cls(
            url,
            spark.conf.get(USER_SETTING, None),
            os.environ.get(PASSWORD_ENV_VAR),
            connections,
        )

    @property
    def options(self) -> dict[str, str]:
        jdbc_options = {"url": self.url, "user": self.user, "password": self.password}
        return {name: value for name, value in jdbc_options.items() if value}


class Dialect:
    """The default SQL dialect, compatible with PostgreSQL."""

    def column_type(self, column: Field) -> str:
        """Return the column's SQL type in a published table."""
        return f"varchar({column.width})" if column.width else column.type

    def staging_type(self, column: Field) -> str:
        """Return the column's SQL type in a staging table."""
        return self.column_type(column)

    def derived_key_columns(self, table: Table) -> dict[str, str]:
        """Return extra integer primary key columns, mapped to the SQL expressions that populate them."""
        return {}

    def catalog_name(self, name: str) -> str:
        """Convert an unquoted table name to the case used in the database catalog."""
        return name.lower()

    def create_staging(self, table: Table, staging_name: str) -> str:
        """Return the DDL to create a staging table without key constraints."""
        return f"CREATE TABLE {staging_name} ({', '.join(f'{f.name} {self.staging_type(f)}' for f in table.fields)})"

    def drop(self, table: Table) -> str:
        """Return the DDL to drop a published table and its dependent views."""
        return f"DROP TABLE {table.name} CASCADE"

    def recreate(self, table: Table, staging_name: str) -> list[str]:
        """Return the SQL to create a table and load it from staging. Keys are added last to build indexes in bulk."""
        derived_columns = self.derived_key_columns(table)
        column_defs = [
            f"{f.name} {self.column_type(f)}{' NOT NULL' * f.required}"
            for f in table.fields
        ]
        column_defs += [f"{name} int NOT NULL" for name in derived_columns]
        select_exprs = [
            f"CAST({f.name} AS {self.column_type(f)})" for f in table.fields
        ] + list(derived_columns.values())
        constraints = [
            f"PRIMARY KEY ({', '.join([*table.primary_key, *derived_columns])})"
        ]
        for key in table.enforced_keys:
            constraints.append(
                f"FOREIGN KEY ({key.column}) REFERENCES {key.parent.name} ({key.parent_column})"
            )
        return [
            f"CREATE TABLE {table.name} ({', '.join(column_defs)})",
            f"INSERT INTO {table.name} SELECT DISTINCT {', '.join(select_exprs)} FROM {staging_name}",
            *(
                f"ALTER TABLE {table.name} ADD {constraint}"
                for constraint in constraints
            ),
            *(
                f"CREATE INDEX {table.name}_by_{name} ON {table.name} ({name})"
                for name in table.indexed
            ),
        ]


class DerbyDialect(Dialect):
    """The SQL dialect for Apache Derby, the embedded database that ships with Spark."""

    # Key columns that are not trimmed. Derby ignores trailing spaces in comparisons, so add their lengths to the key.
    UNTRIMMED_KEYS = ("cod_instalacao", "tag", "produto")

    def column_type(self, column: Field) -> str:
        # Derby measures length in UTF-16 code units, and a code point can take two.
        return f"varchar({2 * column.width})" if column.width else column.type

    def staging_type(self, column: Field) -> str:
        # Spark binds null strings as CLOBs, which Derby only accepts for CLOB columns.
        return "clob" if column.width else column.type

    def derived_key_columns(self, table: Table) -> dict[str, str]:
        return {
            f"{name}_length": f"LENGTH({name})"
            for name in table.primary_key
            if name in self.UNTRIMMED_KEYS
        }

    def catalog_name(self, name: str) -> str:
        return name.upper()

    def drop(self, table: Table) -> str:
        return f"DROP TABLE {table.name}"


class Database:
    """Replaces and queries tables. Data moves directly between executors and the database, bypassing the driver."""

    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        self._spark = spark
        self._settings = settings
        self._dialect = (
            DerbyDialect() if settings.url.startswith("jdbc:derby:") else Dialect()
        )

    def check(self) -> None:
        """Test the connection, raising DatabaseError with the database's message on failure."""
        self.execute([])

    def execute(self, statements: Iterable[str]) -> None:
        """Execute statements in a single transaction."""
        with self._transaction() as connection:
            jdbc_statement = connection.createStatement()
            for sql in statements:
                jdbc_statement.execute(sql)

    def query(self, sql: str) -> DataFrame:
        """Push a SELECT down to the database and return the result as a DataFrame."""
        return (
            self._spark.read.format("jdbc")
            .options(query=sql, **self._settings.options)
            .load()
        )

    def replace(self, tables: Mapping[Table, DataFrame]) -> None:
        """Drop and recreate `tables`, which must list parents before children.

        Executors write to staging tables without key constraints, so task retries are safe. A single
        transaction then swaps in the deduplicated rows, so readers see either all old tables or all new ones.
        """
        run_id = uuid.uuid4().hex[:12]
        staging_names = {table: f"staging_{run_id}_{table.name}" for table in tables}
        self.execute(
            self._dialect.create_staging(table, name)
            for table, name in staging_names.items()
        )
        try:
            run_concurrently(
                self._spark,
                lambda table: self._append(tables[table], staging_names[table]),
                tables,
            )
            drop_statements = [
                self._dialect.drop(table)
                for table in reversed(list(tables))
                if self._has(table)
            ]
            self.execute(
                drop_statements
                + [
                    sql
                    for table in tables
                    for sql in self._dialect.recreate(table, staging_names[table])
                ]
            )
        finally:
            self.execute(f"DROP TABLE {name}" for name in staging_names.values())

    def _append(self, df: DataFrame, table_name: str) -> None:
        write_options = {
            "numPartitions": self._settings.connections,
            "batchsize": ROWS_PER_BATCH,
        }
        df.write.format("jdbc").options(
            dbtable=table_name, **write_options, **self._settings.options
        ).mode("append").save()

    def _has(self, table: Table) -> bool:
        with self._transaction() as connection:
            name = self._dialect.catalog_name(table.name)
            return (
                connection.getMetaData()
                .getTables(None, connection.getSchema(), name, None)
                .next()
            )

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        settings = self._settings
        try:
            connection = self._spark._jvm.java.sql.DriverManager.getConnection(
                settings.url, settings.user, settings.password
            )
        except Py4JJavaError as error:
            reason = str(error.java_exception.getMessage()).replace(
                settings.url, "the configured URL"
            )
            raise DatabaseError(
                f"Cannot connect to the database (see {URL_SETTING}): {reason}"
            ) from None
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except Py4JJavaError as error:
            raise DatabaseError(
                f"The database refused a statement: {error.java_exception.getMessage()}"
            ) from error
        finally:
            connection.rollback()
            connection.close()
