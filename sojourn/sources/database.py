"""Access to a relational database through JDBC."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, StringType, StructType


@dataclass(frozen=True)
class Database:
    """A JDBC database client. The driver jar must be on Spark's classpath.

    Attributes:
        url: the JDBC URL.
        properties: additional JDBC options, such as ``user`` and ``password``.
        max_connections: the maximum number of tasks that connect to the database concurrently.
        text_type: the SQL type for string columns in new tables. Set it if Spark's default for this
            database is a large object (LOB) type that doesn't support comparisons.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    text_type: str | None = None

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a table, view or aliased subquery, in parallel if an integer ``partition_column`` is given."""
        if partition_column is None:
            return self._load(dbtable=table)
        df = self._load(dbtable=table)
        source_name = next(
            name for name in df.columns if name.lower() == partition_column.lower()
        )
        quoted_column = self.column_list([source_name])
        lower_bound, upper_bound = self._load(
            query=f"SELECT MIN({quoted_column}) AS lo, MAX({quoted_column}) AS hi FROM {table}"
        ).first()
        if lower_bound is None:
            return df
        return self._load(
            dbtable=table,
            partitionColumn=source_name,
            lowerBound=lower_bound,
            upperBound=upper_bound,
        )

    def create(self, table: str, df: DataFrame) -> None:
        """Create a table from ``df``, failing if the table already exists."""
        options = self._options(dbtable=table, batchsize=10_000)
        string_columns = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
        if self.text_type and string_columns:
            options["createTableColumnTypes"] = ", ".join(
                f"`{name}` {self.text_type}" for name in string_columns
            )
        df.write.format("jdbc").options(**options).save()

    def execute(self, statement: str) -> None:
        """Execute one SQL statement in its own transaction."""
        with self._connection() as connection:
            connection.createStatement().executeUpdate(statement)

    def column_list(self, names: Sequence[str]) -> str:
        """Return ``names`` as a comma-separated list, quoted with Spark's JDBC dialect for this database."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return ", ".join(dialect.quoteIdentifier(name) for name in names)

    def _load(self, **options: object) -> DataFrame:
        options = self._options(preferTimestampNTZ=True, fetchsize=10_000, **options)
        return self.spark.read.format("jdbc").options(**options).load()

    def _options(self, **options: object) -> dict[str, object]:
        return {
            "url": self.url,
            "numPartitions": self.max_connections,
            **options,
            **self.properties,
        }

    @contextmanager
    def _connection(self) -> Iterator:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


@dataclass(frozen=True)
class TableSource:
    """A table, view or aliased subquery. ``columns`` maps expected names to source names where they differ."""

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, database: Database, schema: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read the source and conform it to ``schema``. Numbers cast to strings are formatted as integers."""
        df = database.read(
            self.name,
            partition_column and self.columns.get(partition_column, partition_column),
        )
        numeric_columns = {
            source.name.lower()
            for source in df.schema
            if isinstance(source.dataType, NumericType)
        }
        columns = []
        for target_field in StructType.fromDDL(schema):
            source_name = self.columns.get(target_field.name, target_field.name)
            column = col(f"`{source_name.replace('`', '``')}`")
            if source_name.lower() in numeric_columns and isinstance(
                target_field.dataType, StringType
            ):
                column = column.cast("decimal(38, 0)")
            columns.append(column.cast(target_field.dataType).alias(target_field.name))
        return df.select(columns)
