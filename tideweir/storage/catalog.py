"""Create and replace tables in the Spark session catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tideweir.functions.text import quoted, sql_string

_BACKUP_SUFFIX = "_being_replaced"


def replace_table(
    df: DataFrame, namespace: str, name: str, location: str | None = None
) -> DataFrame:
    """Create or replace ``namespace.name`` from ``df`` and return the table as read from the catalog.

    The namespace is created if it is missing, at ``location`` if one is given. ``df`` may read from the
    table being replaced: it is first written to a staging table in a new directory, which is then
    renamed. A failed write leaves the existing table unchanged, and its files are never deleted.

    The existing table is kept as a backup until the staging table has been renamed. The backup is restored
    if that rename fails, or on the next call if the process crashed between the two renames.
    """
    spark = df.sparkSession
    location_clause = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(namespace)}{location_clause}")

    version = uuid.uuid4().hex
    table, staging_table, backup_table, archive_table = (
        f"{quoted(namespace)}.{quoted(name + suffix)}"
        for suffix in ("", f"_{version}", _BACKUP_SUFFIX, f"_replaced_{version}")
    )
    if spark.catalog.tableExists(backup_table):
        spark.sql(
            f"ALTER TABLE {backup_table} RENAME TO {archive_table if spark.catalog.tableExists(table) else table}"
        )
    # A relative path resolves under the namespace directory and makes the table external, so renaming moves no data.
    df.write.format("parquet").option("path", f"{name}_{version}").saveAsTable(
        staging_table
    )
    if not spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")
        return spark.table(table)

    # Dropping a managed table would delete its files.
    is_managed = spark.catalog.getTable(table).tableType == "MANAGED"
    spark.sql(f"ALTER TABLE {table} RENAME TO {backup_table}")
    try:
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")
    except BaseException:
        spark.sql(f"ALTER TABLE {backup_table} RENAME TO {table}")
        raise
    spark.sql(
        f"ALTER TABLE {backup_table} RENAME TO {archive_table}"
        if is_managed
        else f"DROP TABLE {backup_table}"
    )
    return spark.table(table)
