"""JDBC access to the serving database."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, xxhash64
from pyspark.sql.types import DateType, DoubleType, FloatType, StringType

from quotemill.functions.prices import nan_to_null
from quotemill.sources import files
from quotemill.workspace import runs_in_one_process, get_shared_folder

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.quotemill.serving."
WRITE_ATTEMPTS = 3


class ServingError(RuntimeError):
    """The serving database, or one of its tables, cannot be used."""


@dataclass(frozen=True)
class Database:
    """Connection settings. `properties` are JDBC options such as `user` and `password`.

    A table is read in about `readers` partitions and written by at most `writers` tasks, `batch_rows` rows per request.
    If `indexed` is set, a newly created master table gets an index on its date column.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_prefix: str = "quotes_"
    readers: int = 8
    writers: int = 8
    batch_rows: int = 10_000
    indexed: bool = True

    def options(self, **overrides) -> dict:
        batch_options = {"batchsize": self.batch_rows, "fetchsize": self.batch_rows}
        return {"url": self.url, **batch_options, **self.properties, **overrides}

    def table_name(self, table: str) -> str:
        return self.table_prefix + table


def get_session_database(spark: SparkSession) -> Database:
    """Return the database at `spark.quotemill.serving.url`; other settings under that prefix become JDBC options.

    If the URL is unset, local mode falls back to new tables in an embedded Derby database in the shared folder.
    Executors in other processes cannot access that database, so the URL is required on a cluster.
    """
    settings = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTINGS_PREFIX)
    }
    if "url" in settings:
        return Database(settings.pop("url"), settings)
    if not runs_in_one_process(spark):
        raise ServingError(
            f"Set {SETTINGS_PREFIX}url to a JDBC database that all executors can reach"
        )
    embedded_database = get_embedded_database(
        spark, f"{get_shared_folder(spark)}/database"
    )
    return replace(embedded_database, table_prefix=f"run_{uuid.uuid4().hex}_")


def get_embedded_database(spark: SparkSession, folder: str) -> Database:
    """Return a Derby database embedded in the Spark process and stored in a local folder. It opens no port."""
    if not files.make_folder(spark, folder).startswith("file:"):
        raise ServingError(
            f"An embedded database cannot live in {folder}; set {SETTINGS_PREFIX}url"
        )
    local_path = folder.removeprefix("file:")
    # Derby would otherwise write its log to the current directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{local_path}/derby.log"
    )
    # Concurrent writers to a Derby table block each other, and full scans are faster than using its index.
    return Database(
        f"jdbc:derby:{local_path}/serving;create=true", writers=1, indexed=False
    )


def ensure_table(rows: DataFrame, database: Database, table: str) -> bool:
    """Create an empty table with the schema of `rows` if it does not exist. Return whether it was created."""
    table_name = database.table_name(table)
    try:
        _load(rows.sparkSession, database, table, dbtable=table_name)
    except ServingError:
        rows.limit(0).write.format("jdbc").options(
            **database.options(dbtable=table_name)
        ).mode("ignore").save()
        return True
    return False


def truncate_and_load(rows: DataFrame, database: Database, table: str) -> int:
    """Truncate a table, keeping its definition, load the materialised `rows` and return the row count.

    NaN is stored as null, since not every database accepts it. Each task writes a date range and commits
    independently, so a task lost just after its commit inserts duplicates when retried. A row count check detects
    this, and only the dates with mismatched counts are rewritten. A table without a `date` column is fully reloaded.
    """
    spark = rows.sparkSession
    table_name = database.table_name(table)
    float_columns = [
        column.name
        for column in rows.schema
        if isinstance(column.dataType, FloatType | DoubleType)
    ]
    output_df = rows.withColumns(
        {column: nan_to_null(column) for column in float_columns}
    )
    has_date_column = "date" in rows.columns

    def write_jdbc(df: DataFrame, mode: str) -> None:
        if has_date_column and database.writers > 1:
            df = df.repartitionByRange(
                database.writers, "date", xxhash64(*rows.columns)
            )
        options = database.options(
            dbtable=table_name, truncate=True, numPartitions=database.writers
        )
        df.write.format("jdbc").options(**options).mode(mode).save()

    def rewrite_mismatched_dates() -> None:
        date_column = _get_partition_expressions(spark, database, table)[0]
        source_counts = set(map(tuple, rows.groupBy("date").count().collect()))
        mismatched_dates = {
            day
            for day, _ in source_counts
            ^ set(_count_rows_by(spark, database, table, date_column))
        }
        _execute(
            spark,
            database,
            [
                f"DELETE FROM {table_name} WHERE {_equals_predicate(date_column, day)}"
                for day in mismatched_dates
            ],
        )
        write_jdbc(
            output_df.filter(
                col("date").isin(mismatched_dates - {None})
                | (isnull("date") & (None in mismatched_dates))
            ),
            "append",
        )

    expected_count = rows.count()
    for attempt in range(WRITE_ATTEMPTS):
        if attempt and has_date_column:
            rewrite_mismatched_dates()
        else:
            write_jdbc(output_df, "overwrite")
        actual_count = count_rows(spark, database, table)
        if actual_count == expected_count:
            return actual_count
        log.warning(
            "Table %s holds %d rows instead of %d", table, actual_count, expected_count
        )
    raise ServingError(
        f"Table {table} holds {actual_count} rows instead of {expected_count} after {WRITE_ATTEMPTS} writes"
    )


def create_date_index(spark: SparkSession, database: Database, table: str) -> None:
    """Index a new table's `date` column so that range reads avoid a full table scan."""
    table_name = database.table_name(table)
    index_name = f"{table_name.rpartition('.')[2]}_dates"
    _execute(
        spark,
        database,
        [
            f"CREATE INDEX {index_name} ON {table_name} ({_quote_identifier(spark, database, 'date')})"
        ],
    )


def count_rows(spark: SparkSession, database: Database, table: str) -> int:
    """Return a table's row count, computed in the database."""
    query = f"SELECT COUNT(*) AS row_total FROM {database.table_name(table)}"
    return int(_load(spark, database, table, query=query).first()[0])


def read_serving_table(
    spark: SparkSession, database: Database, table: str
) -> DataFrame:
    """Read a whole table in roughly equal partitions, with bounds derived from row counts in the database.

    Partitions are date ranges. Skewed dates and tables without dates are split by string column length, which
    every database can compare. Together the partition predicates cover all values, including null.
    """

    def build_predicates(
        within: str, expressions: Sequence[str], target_rows: float | None
    ) -> Iterator[str]:
        split_expr, *remaining_exprs = expressions
        counts = _count_rows_by(spark, database, table, split_expr, within)
        target_rows = (
            target_rows or sum(count for _, count in counts) / database.readers
        )
        lower_bound, partition_rows = "1 = 1", 0
        for index, (value, count) in enumerate(counts):
            partition_rows += count
            next_count = counts[index + 1][1] if index + 1 < len(counts) else None
            if (
                next_count is None
                or partition_rows + next_count / 2 > target_rows
                or next_count > target_rows
            ):
                upper_bound = (
                    "1 = 1"
                    if next_count is None
                    else _at_most_predicate(split_expr, value)
                )
                predicate = f"{within} AND {lower_bound} AND ({upper_bound})"
                yield from (
                    build_predicates(predicate, remaining_exprs, target_rows)
                    if partition_rows > 1.5 * target_rows and remaining_exprs
                    else [predicate]
                )
                lower_bound = _greater_than_predicate(split_expr, value)
                partition_rows = 0

    expressions = _get_partition_expressions(spark, database, table)
    predicates = (
        list(build_predicates("1 = 1", expressions, None))
        if expressions and database.readers > 1
        else None
    )
    properties = {key: str(value) for key, value in database.options().items()}
    table_name = database.table_name(table)
    return spark.read.jdbc(
        database.url, table_name, predicates=predicates or None, properties=properties
    )


def _get_partition_expressions(
    spark: SparkSession, database: Database, table: str
) -> list[str]:
    """Return expressions for the date columns, then the string column lengths, in the database's SQL dialect."""
    schema = _load(spark, database, table, dbtable=database.table_name(table)).schema
    date_columns, string_columns = (
        [
            _quote_identifier(spark, database, column.name)
            for column in schema
            if isinstance(column.dataType, data_type)
        ]
        for data_type in (DateType, StringType)
    )
    return date_columns + [f"{{fn LENGTH({column})}}" for column in string_columns]


def _count_rows_by(
    spark: SparkSession,
    database: Database,
    table: str,
    value: str,
    within: str = "1 = 1",
) -> list[tuple]:
    """Count rows grouped by the date or length expression `value`, sorted by key ascending with nulls first."""
    subquery = f"SELECT {value} AS cut FROM {database.table_name(table)} WHERE {within}"
    counts_df = _load(
        spark,
        database,
        table,
        query=f"SELECT cut, COUNT(*) AS row_total FROM ({subquery}) cuts GROUP BY cut",
    )
    return sorted(
        ((key, int(count)) for key, count in counts_df.collect()),
        key=lambda row: (row[0] is not None, row[0]),
    )


def _sql_literal(value: date | int) -> str:
    return f"{{d '{value.isoformat()}'}}" if isinstance(value, date) else str(value)


def _equals_predicate(expression: str, value: date | None) -> str:
    return (
        f"{expression} IS NULL"
        if value is None
        else f"{expression} = {_sql_literal(value)}"
    )


def _at_most_predicate(expression: str, value: date | int | None) -> str:
    return f"{expression} IS NULL" + (
        "" if value is None else f" OR {expression} <= {_sql_literal(value)}"
    )


def _greater_than_predicate(expression: str, value: date | int | None) -> str:
    return (
        f"{expression} IS NOT NULL"
        if value is None
        else f"{expression} > {_sql_literal(value)}"
    )


def _get_dialect(spark: SparkSession, database: Database):
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url)


def _quote_identifier(spark: SparkSession, database: Database, column: str) -> str:
    return _get_dialect(spark, database).quoteIdentifier(column)


def _execute(
    spark: SparkSession, database: Database, statements: Sequence[str]
) -> None:
    """Execute statements that Spark's JDBC writer does not support, using Spark's own connection factory."""
    jvm = spark._jvm
    settings = jvm.PythonUtils.toScalaMap(
        {key: str(value) for key, value in database.options(dbtable="none").items()}
    )
    options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(settings)
    connection = (
        _get_dialect(spark, database).createConnectionFactory(options).apply(-1)
    )
    try:
        jdbc_statement = connection.createStatement()
        for statement in statements:
            jdbc_statement.executeUpdate(statement)
    finally:
        connection.close()


def _load(spark: SparkSession, database: Database, table: str, **options) -> DataFrame:
    try:
        return spark.read.format("jdbc").options(**database.options(**options)).load()
    except (Py4JJavaError, PySparkException) as error:
        raise ServingError(
            f"Cannot reach table {database.table_name(table)} in the serving database"
        ) from error
