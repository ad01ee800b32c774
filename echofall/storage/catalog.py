"""Register Parquet directories as Spark catalog tables with bucketing, comments and properties.

Spark only gets bucketing metadata from the catalog, which may not persist across sessions. Each
table therefore stores its definition in ``_table.json`` next to its data, so that any session can
register it again. All tables are external, so dropping one never deletes data files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from echofall.storage import files

TABLE_METADATA_FILE = "_table.json"

# Table property that marks a catalog entry as created by echofall and safe to replace.
_OWNER_PROPERTY = ("declared_by", "echofall")
_REGISTRATION_LOCK = Lock()


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_ddl_with_comments(schema: StructType) -> str:
    """Convert a schema to DDL, using long name and units metadata as column comments if present."""
    columns = []
    for field in schema:
        column = f"`{field.name}` {field.dataType.simpleString()}"
        if "long_name" in field.metadata:
            column += " COMMENT " + _quote_sql_string(
                "{long_name} [{units}]".format_map(field.metadata)
            )
        columns.append(column)
    return ", ".join(columns)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"echofall_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class TableDefinition:
    """Catalog metadata for a table. ``columns`` is DDL and includes the partition columns."""

    name: str
    columns: str
    partitions: Sequence[str]
    properties: Mapping[str, str]
    bucket_key: Sequence[str] = ()
    buckets: int = 0

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> TableDefinition | None:
        """Load the table definition stored at ``path``, or return None if there is none."""
        is_directory = files.exists(spark, path) and files.is_directory(spark, path)
        metadata = is_directory and files.read_json(
            spark, f"{path}/{TABLE_METADATA_FILE}"
        )
        return cls(**metadata) if metadata else None

    def store(self, spark: SparkSession, path: str) -> None:
        """Save this definition next to the table's data files."""
        files.write_json(spark, f"{path}/{TABLE_METADATA_FILE}", asdict(self))

    def write(
        self, df: DataFrame, path: str, *outer_partitions: str, **options: str
    ) -> None:
        """Write to a new directory with the table's partitioning and bucketing, without a shuffle."""
        writer = df.write.options(**options).partitionBy(
            *outer_partitions, *self.partitions
        )
        writer = (
            writer.bucketBy(self.buckets, *self.bucket_key) if self.buckets else writer
        )
        with _temporary_table_name(df.sparkSession) as name:
            writer.saveAsTable(
                name, "parquet", path=files.qualify_path(df.sparkSession, path)
            )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table with its bucketing, regardless of what is registered under its name."""
        with _temporary_table_name(spark) as name:
            # Spark discovers undeclared partitions on disk, so the entry can be dropped right away.
            replace(self, name=name, partitions=())._create(spark, path)
            return spark.table(name)

    def register(self, spark: SparkSession, path: str) -> None:
        """Register the table, replacing an existing catalog entry only if echofall created it."""
        identifier = f"IDENTIFIER({_quote_sql_string(self.name)})"
        with _REGISTRATION_LOCK:
            if spark.catalog.tableExists(self.name):
                if (
                    _OWNER_PROPERTY
                    not in spark.sql(f"SHOW TBLPROPERTIES {identifier}").collect()
                ):
                    raise ValueError(
                        f"{self.name} is the name of another table or view"
                    )
                spark.sql(f"DROP TABLE {identifier}")
            self._create(spark, path)
            spark.sql(f"ALTER TABLE {identifier} RECOVER PARTITIONS")

    def _create(self, spark: SparkSession, path: str) -> None:
        property_items = (*self.properties.items(), _OWNER_PROPERTY)
        properties = (
            f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
            for key, value in property_items
        )
        clauses = [
            f"CREATE TABLE IDENTIFIER({_quote_sql_string(self.name)}) ({self.columns}) USING parquet",
            f"LOCATION {_quote_sql_string(files.qualify_path(spark, path))}",
            f"TBLPROPERTIES ({', '.join(properties)})",
        ]
        if self.partitions:
            clauses.append(f"PARTITIONED BY ({', '.join(self.partitions)})")
        if self.buckets:
            bucket_cols = ", ".join(self.bucket_key)
            clauses.append(f"CLUSTERED BY ({bucket_cols}) INTO {self.buckets} BUCKETS")
        spark.sql(" ".join(clauses))


def register_table(spark: SparkSession, path: str) -> None:
    """Register the table at ``path`` in the session catalog if it has a stored definition."""
    if definition := TableDefinition.of(spark, path):
        definition.register(spark, path)
