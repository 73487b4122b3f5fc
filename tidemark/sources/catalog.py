"""Register the raw tables in a catalog under two-part names.

Tables are registered as external (unmanaged) tables over their files, so
dropping or replacing a registration never deletes data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import fresh_work_dir
from tidemark.sources.tables import SCHEMAS, table_path


def register_catalog(spark: SparkSession, base_dir: str, database: str = "staging",
                     location: str | None = None, names: list[str] | None = None) -> list[str]:
    """Register each table of ``base_dir`` as ``database.name``; returns the names.

    An existing external registration of the same name is replaced; a
    managed table of that name is refused, since replacing it would delete
    its data.
    """
    db_location = location or fresh_work_dir(spark, f"{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{db_location}'")
    registered = []
    for name in names or list(SCHEMAS):
        full = f"{database}.{name}"
        path = table_path(base_dir, name)
        if spark.catalog.tableExists(full):
            table = spark.catalog.getTable(full)
            if table.tableType != "EXTERNAL":
                raise ValueError(f"{full} exists as a {table.tableType} table; not replacing it")
            spark.sql(f"DROP TABLE `{database}`.`{name}`")
        spark.catalog.createTable(full, path=path, source="parquet", schema=SCHEMAS[name])
        registered.append(full)
    return registered


def scan_catalog_table(spark: SparkSession, base_dir: str,
                       name: str = "staging.order_feed") -> DataFrame:
    """Register the raw tables under two-part names and read one back by its name."""
    database = name.split(".", 1)[0]
    register_catalog(spark, base_dir, database=database)
    return spark.table(name)

