"""Publishing output tables so that readers never see a half-written one.

Every write goes to a fresh version folder ``<root>/<table>/v<run id>``.  Only
when the write has committed is the catalog table pointed at it (created on
first use, ``ALTER TABLE ... SET LOCATION`` afterwards), so a reader sees
either the previous version or the new one.  A partitioned output is read
through a view, which turns to the new version in one statement.  A failed or stopped run leaves
an unreferenced folder and the previous version in place; rerunning
publishes a complete new version.  Earlier versions are kept for readers
still using them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidyspark.sources.workspace import run_id


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def version_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}/v{run_id()}"


def publish(
    df: DataFrame,
    root: str,
    table: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as a new version of catalog table ``table`` and return the table."""
    spark = df.sparkSession
    path = version_path(root, table)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    point_table(spark, table, path, partitioned=bool(partition_by))
    return spark.table(table)


def point_table(spark: SparkSession, table: str, path: str, partitioned: bool = False) -> None:
    """Make catalog table ``table`` read the Parquet data at ``path``."""
    if partitioned:
        # Partition locations live in the catalog, so each version is a table of
        # its own, complete before the view that readers use turns to it.
        version = f"{table}_{path.rsplit('/', 1)[1].replace('-', '_')}"
        spark.catalog.createTable(version, path=path, source="parquet")
        spark.catalog.recoverPartitions(version)
        spark.sql(f"CREATE OR REPLACE VIEW {_quote(table)} AS SELECT * FROM {_quote(version)}")
    elif spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet")
