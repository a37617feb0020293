"""JDBC sink for the result tables.

Executors write new rows to a staging table in parallel batches, and the rows are then merged into
the target transactionally. The SQL is portable across Derby, MySQL and PostgreSQL.

Databases often ignore case or trailing spaces when comparing strings, so rows are matched on
``row_key``, a hash of the exact key that compares the same under any collation. The blacklist is
the exception: it has only a ``user_id`` column, and external systems may create and append to it.
"""

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.predicates import all_of, all_not_null
from clicktide.operators.blacklist import drop_listed
from clicktide.scratch import new_folder
from clicktide.session import is_local
from clicktide.sinks.catalog import BLACKLIST
from clicktide.sinks.table import MergeMode, Table

MAX_TEXT_CHARACTERS = 255
URL_SETTING = "spark.clicktide.jdbc.url"

_ROW_KEY = "row_key"
_ROW_KEY_DIGITS = 32
_JDBC_BLACKLIST = Table(BLACKLIST.name, "user_id string", key=("user_id",))


def fits_database(df: DataFrame, required_cols: Sequence[str] | None = None) -> Column:
    """Match rows with no oversized strings and no nulls in ``required_cols`` (default: all)."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    length_checks = (
        F.isnull(name) | (F.length(name) <= MAX_TEXT_CHARACTERS) for name in string_cols
    )
    return all_not_null(
        df.columns if required_cols is None else required_cols
    ) & all_of(length_checks)


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` holds connection properties such as user and password.

    Reads and writes use ``connections`` parallel connections and batches of ``batch_size`` rows.
    Bulk writes commit roughly every ``transaction_rows`` rows.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 1000
    connections: int = 8
    transaction_rows: int = 100_000

    def exists(self, table: Table) -> bool:
        with self._connection() as connection:
            return (
                connection.getMetaData()
                .getTables(*_get_table_identifier(connection, table), None)
                .next()
            )

    def create(self, table: Table) -> None:
        """Create the table if it does not exist."""
        if self.exists(table):
            return
        if table is BLACKLIST:
            self.execute(
                [f"CREATE TABLE {table.name} ({self._columns(_JDBC_BLACKLIST)})"]
            )
        else:
            self.execute(
                [self._definition(table, table.name), _create_index_sql(table.name)]
            )

    def read(self, table: Table) -> DataFrame:
        """Read the table, in parallel if it has a ``row_key``. A missing table reads as empty."""
        jdbc_table = _get_jdbc_table(table)
        if not self.exists(table):
            return jdbc_table.empty(self.spark)
        predicates, options = None, self._options()
        if table is not BLACKLIST:
            predicates = [
                *_key_range_predicates(self.connections),
                f"{_ROW_KEY} IS NULL",
            ]
        return jdbc_table.conform(
            self.spark.read.jdbc(
                self.url, table.name, predicates=predicates, properties=options
            )
        )

    def replace(self, changes: Mapping[Table, DataFrame]) -> None:
        """Upsert rows in a single transaction, replacing all existing rows with matching keys."""
        self._apply(changes, added=())

    def merge(self, changes: Mapping[Table, DataFrame]) -> None:
        """Upsert like ``replace``, but increment the existing counts of ``ADD`` tables."""
        self._apply(
            changes, added=[table for table in changes if table.merge is MergeMode.ADD]
        )

    def replace_in_bulk(
        self, table: Table, df: DataFrame, days: Collection[str] = ()
    ) -> None:
        """Upsert like ``replace``, in chunks. Any other existing rows for ``days`` are deleted.

        Each key range is committed in its own transaction. After a failure, every key has either
        its old rows or its new ones, and a retry completes the write.
        """
        self.create(table)
        with self._staged(table, df) as staging_table:
            row_count = self._number(f"SELECT COUNT(*) FROM {staging_table}")
            for key_range in _key_range_predicates(
                max(math.ceil(row_count / self.transaction_rows), 1)
            ):
                day_filter = (
                    f"{table.day} IN ({', '.join(map(_quote_literal, sorted(days)))})"
                )
                deletes = (
                    [f"DELETE FROM {table.name} WHERE {key_range} AND {day_filter}"]
                    if days
                    else []
                )
                self.execute(
                    deletes + self._moves(table, staging_table, False, key_range)
                )

    def execute(self, statements: Sequence[str]) -> None:
        """Execute statements in a single transaction, rolling back and re-raising on error."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _apply(
        self, changes: Mapping[Table, DataFrame], added: Collection[Table]
    ) -> None:
        statements = []
        with ExitStack() as exit_stack:
            for table, df in changes.items():
                self.create(table)
                staging_table = exit_stack.enter_context(self._staged(table, df))
                statements += self._moves(
                    table, staging_table, table in added, *_key_range_predicates(1)
                )
            self.execute(statements)

    def _moves(
        self, table: Table, staging_table: str, additive: bool, key_range: str
    ) -> list[str]:
        """Build the statements that upsert one key range from the staging table into the target.

        A task that fails just after committing is retried and stages its rows twice. Deduplication
        requires a sort, so ``DISTINCT`` is only used when a key actually occurs more than once.
        """
        from_clause = f"FROM {staging_table} WHERE {key_range}"
        duplicates = self._number(
            f"SELECT COUNT(*) {from_clause} GROUP BY {_ROW_KEY} HAVING COUNT(*) > 1"
        )
        columns = ", ".join([_ROW_KEY, *_get_jdbc_table(table).columns])
        select_sql = (
            f"SELECT {'DISTINCT' if duplicates else ''} {columns} {from_clause}"
        )
        if table is BLACKLIST:
            return [self._listing(select_sql)]
        insert_sql = f"INSERT INTO {table.name} ({columns}) {select_sql}"
        join_condition = f"{staging_table}.{_ROW_KEY} = {table.name}.{_ROW_KEY}"
        is_staged = f"{key_range} AND EXISTS (SELECT 1 FROM {staging_table} WHERE {join_condition})"
        if not additive:
            return [f"DELETE FROM {table.name} WHERE {is_staged}", insert_sql]
        assignments = ", ".join(
            f"{name} = {name} + (SELECT MAX({staging_table}.{name}) FROM {staging_table} WHERE {join_condition})"
            for name in table.columns
            if name not in table.key
        )
        is_new = f"NOT EXISTS (SELECT 1 FROM {table.name} WHERE {join_condition})"
        return [
            f"UPDATE {table.name} SET {assignments} WHERE {is_staged}",
            f"{insert_sql} AND {is_new}",
        ]

    def _listing(self, select_sql: str) -> str:
        """Build the blacklist INSERT, avoiding primary key conflicts on IDs that collate equal."""
        insert_sql = f"INSERT INTO {BLACKLIST.name} (user_id) SELECT user_id FROM ({select_sql}) fresh"
        with self._connection() as connection:
            if (
                not connection.getMetaData()
                .getPrimaryKeys(*_get_table_identifier(connection, BLACKLIST))
                .next()
            ):
                return insert_sql
        conflict_sql = f"SELECT 1 FROM {BLACKLIST.name} listed WHERE listed.user_id = fresh.user_id"
        return f"{insert_sql} WHERE NOT EXISTS ({conflict_sql}) GROUP BY user_id"

    @contextmanager
    def _staged(self, table: Table, df: DataFrame) -> Iterator[str]:
        if table is BLACKLIST:
            table, df = _JDBC_BLACKLIST, drop_listed(df, self.read(BLACKLIST))
        staging_table = f"{table.name}_stage_{uuid4().hex[:12]}"
        key_json = F.to_json(
            F.array(*(F.col(name).cast("string") for name in table.key))
        )
        key_hash = F.substring(F.sha2(key_json, 256), 1, _ROW_KEY_DIGITS)
        keyed_df = table.conform(df).withColumn(_ROW_KEY, key_hash)
        self.execute([self._definition(table, staging_table)])
        try:
            partitioned_df = keyed_df.repartition(
                self.connections, _ROW_KEY
            ).sortWithinPartitions(_ROW_KEY)
            partitioned_df.write.jdbc(
                self.url, staging_table, mode="append", properties=self._options()
            )
            self.execute([_create_index_sql(staging_table)])
            yield staging_table
        finally:
            self.execute([f"DROP TABLE {staging_table}"])

    def _definition(self, table: Table, table_name: str) -> str:
        return f"CREATE TABLE {table_name} ({_ROW_KEY} CHAR({_ROW_KEY_DIGITS}), {self._columns(table)})"

    def _columns(self, table: Table) -> str:
        # Derby measures string length in UTF-16 code units, and one character can take two.
        max_length = MAX_TEXT_CHARACTERS * (
            2 if self.url.startswith("jdbc:derby:") else 1
        )
        sql_types = {
            "string": f"VARCHAR({max_length})",
            "bigint": "BIGINT",
            "int": "INTEGER",
        }
        return ", ".join(
            f"{column} {sql_types[dtype]}" for column, dtype in table.types.items()
        )

    def _number(self, query: str) -> int:
        """Return the first value of the query result, or 0 if there are no rows."""
        with self._connection() as connection:
            statement = connection.createStatement()
            statement.setMaxRows(1)
            result_set = statement.executeQuery(query)
            return result_set.getLong(1) if result_set.next() else 0

    def _options(self) -> dict[str, str]:
        batch_size = str(self.batch_size)
        return {"batchsize": batch_size, "fetchsize": batch_size, **self.properties}

    @contextmanager
    def _connection(self):
        """Open a raw JDBC connection, as Spark's writer lacks deletes and transaction control."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        if "driver" in self.properties:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.properties["driver"])
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def _get_jdbc_table(table: Table) -> Table:
    return _JDBC_BLACKLIST if table is BLACKLIST else table


def _get_table_identifier(connection, table: Table) -> tuple[str, str, str]:
    stores_uppercase = connection.getMetaData().storesUpperCaseIdentifiers()
    table_name = table.name.upper() if stores_uppercase else table.name
    return connection.getCatalog(), connection.getSchema(), table_name


def _key_range_predicates(num_ranges: int) -> list[str]:
    """Return SQL predicates that split non-null ``row_key`` values into equal ranges."""
    bounds = [f"'{16**8 * n // num_ranges:08x}'" for n in range(1, num_ranges)]
    lower = [f"{_ROW_KEY} IS NOT NULL", *(f"{_ROW_KEY} >= {bound}" for bound in bounds)]
    upper = [*(f" AND {_ROW_KEY} < {bound}" for bound in bounds), ""]
    return [low + high for low, high in zip(lower, upper)]


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _create_index_sql(table_name: str) -> str:
    return f"CREATE INDEX {table_name}_by_key ON {table_name} ({_ROW_KEY})"


def get_session_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.clicktide.jdbc.url``.

    If unset, a local session gets a new embedded database using Spark's bundled Derby. It runs
    in-process and opens no port, so other processes, including executors, cannot connect to it.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(spark, url)
    if not is_local(spark):
        raise ValueError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    folder_uri = urlparse(new_folder(spark, "database"))
    location = (
        folder_uri.path
        if folder_uri.scheme in ("", "file")
        else f"memory:{uuid4().hex}"
    )
    # Prevent Derby from creating a log file in the working directory.
    system_properties = spark._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(spark, f"jdbc:derby:{location};create=true", connections=4)
