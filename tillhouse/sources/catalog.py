"""Register Parquet directories as external tables in the SQL catalog."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillhouse.sources.folder import Folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableFiles(NamedTuple):
    """A table's DDL schema and the location of its Parquet files.

    ``partitions`` maps partition specs such as ``a=1/b=2`` to paths. If omitted, they are discovered under ``location``.
    """

    schema: str
    location: str
    partition_by: tuple[str, ...] = ()
    partitions: Mapping[str, str] | None = None


def sql_name(*parts: str) -> str:
    """Return a backtick-quoted, dot-separated SQL identifier, such as a qualified table name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database if it does not exist. Dropping it deletes ``location``, so do not store data there."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {sql_name(database)} LOCATION {_quote_sql_string(location)}"
    )


def register_external_table(
    spark: SparkSession, database: str, table: str, files: TableFiles
) -> None:
    """Register Parquet files as an external table without copying them. Dropping the table keeps the files.

    An existing table keeps its definition, but its partitions and cached file listing are
    refreshed. It is recreated only if the partition columns of its directory have changed.
    """
    qualified_name = sql_name(database, table)
    if spark.catalog.tableExists(qualified_name):
        spark.catalog.refreshTable(qualified_name)
        existing_partition_cols = tuple(
            column.name
            for column in spark.catalog.listColumns(qualified_name)
            if column.isPartition
        )
        if existing_partition_cols != files.partition_by:
            if not _is_external_at(spark, qualified_name, files.location):
                raise ValueError(
                    f"{qualified_name} is registered with other files and other partitions; drop the table first"
                )
            spark.sql(f"DROP TABLE {qualified_name}")
    partition_by_clause = (
        f"PARTITIONED BY ({', '.join(map(sql_name, files.partition_by))})"
        if files.partition_by
        else ""
    )
    location = _quote_sql_string(files.location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({files.schema}) USING PARQUET {partition_by_clause} LOCATION {location}"
    )
    if files.partitions is not None:
        _set_partitions(spark, qualified_name, files)
    elif files.partition_by:
        spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")


def release_external_table(
    spark: SparkSession, database: str, table: str, location: str
) -> None:
    """Drop the table if it is an external table at ``location``. The data files are kept."""
    qualified_name = sql_name(database, table)
    if spark.catalog.tableExists(qualified_name) and _is_external_at(
        spark, qualified_name, location
    ):
        spark.sql(f"DROP TABLE {qualified_name}")


def _set_partitions(
    spark: SparkSession, qualified_name: str, files: TableFiles
) -> None:
    """Sync partitions, dropping stale ones first so concurrent queries see no duplicates. No files are deleted."""
    if not _is_external_at(spark, qualified_name, files.location):
        raise ValueError(
            f"{qualified_name} is registered with other files; drop the table first"
        )
    existing_partitions = {
        row[0] for row in spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
    }
    if stale_partitions := existing_partitions - files.partitions.keys():
        spark.sql(
            f"ALTER TABLE {qualified_name} DROP {', '.join(map(_partition_clause, stale_partitions))}"
        )
    if new_partitions := files.partitions.keys() - existing_partitions:
        clauses = (
            f"{_partition_clause(spec)} LOCATION {_quote_sql_string(files.partitions[spec])}"
            for spec in new_partitions
        )
        spark.sql(f"ALTER TABLE {qualified_name} ADD {' '.join(clauses)}")


def _partition_clause(partition: str) -> str:
    pairs = (part.split("=") for part in partition.split("/"))
    assignments = (
        f"{sql_name(column)} = {'NULL' if value == NULL_PARTITION else _quote_sql_string(value)}"
        for column, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"


def _is_external_at(spark: SparkSession, qualified_name: str, location: str) -> bool:
    """Return whether this is an external table at ``location``, so it can be redefined without affecting any files."""
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}").collect()
    }
    return (
        details["Type"] == "EXTERNAL"
        and Folder(spark, details["Location"]).uri == Folder(spark, location).uri
    )


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted table names in a database, excluding temporary views."""
    tables = spark.sql(f"SHOW TABLES IN {sql_name(database)}").collect()
    return sorted(row.tableName for row in tables if not row.isTemporary)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
