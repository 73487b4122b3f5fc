"""Catalog registration and the JDBC query source."""

import uuid

import pytest

from tidemark.session import fresh_work_dir
from tidemark.sources.catalog import register_catalog

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_tables_register_as_external_two_part_names(spark, data_root):
    names = register_catalog(spark, f"{data_root}/sf0.001", database="tm_catalog_test")
    assert "tm_catalog_test.order_feed" in names
    assert spark.catalog.getTable("tm_catalog_test.order_feed").tableType == "EXTERNAL"
    again = register_catalog(spark, f"{data_root}/odd", database="tm_catalog_test")
    assert again == names
    assert spark.table("tm_catalog_test.order_feed").count() == \
        spark.read.parquet(f"{data_root}/odd/order_feed.parquet").count()


def test_a_managed_table_is_not_replaced(spark, data_root):
    location = fresh_work_dir(spark, "managed")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS tm_managed_test LOCATION '{location}'")
    spark.sql("CREATE TABLE IF NOT EXISTS tm_managed_test.region_map USING parquet AS SELECT 1 AS r_code")
    with pytest.raises(ValueError):
        register_catalog(spark, f"{data_root}/sf0.001", database="tm_managed_test",
                         names=["region_map"])
    assert spark.table("tm_managed_test.region_map").count() == 1
