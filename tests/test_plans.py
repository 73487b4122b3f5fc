"""Physical properties row comparisons cannot see: pushdown, pruning, broadcast, files."""

import contextlib
import glob
import io
import os

import pyarrow.orc as orc

from tidemark.plans import employee_export as ee
from tidemark.plans import feed_checks as fc
from tidemark.plans import order_refresh as orf
from tidemark.sinks.orc import write_partitioned_orc


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_delta_pushes_the_cutoff_into_the_scan_and_broadcasts_regions(spark, data_root):
    text = plan(orf.orders_delta_enrich(spark, f"{data_root}/sf0.001"))
    assert "GreaterThan(load_ts," in text
    assert "BroadcastHashJoin" in text
    assert "note" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_upsert_broadcasts_the_delta_keys(spark, data_root):
    text = plan(orf.history_upsert(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text


def test_projection_reads_only_needed_columns(spark, data_root):
    text = plan(fc.load_ts_text(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<order_key:bigint,load_ts:timestamp_ntz>" in text


def test_snapshot_files_are_zlib_orc_by_order_date(spark, data_root, tmp_path):
    prefix = str(tmp_path / "orders_flat_")
    orf.incremental_refresh(spark, f"{data_root}/sf0.001", prefix=prefix)
    files = glob.glob(prefix + "2025-12-26/order_date=*/*.orc")
    assert files
    assert {orc.ORCFile(f).compression for f in files} == {"ZLIB"}


def test_export_partitions_keep_text_and_share_the_null_directory(spark, data_root, tmp_path):
    out = str(tmp_path / "emp")
    ee.employee_export(spark, f"{data_root}/odd", out_dir=out)
    dirs = {os.path.basename(d) for d in glob.glob(out + "/state=*")}
    assert "state=__HIVE_DEFAULT_PARTITION__" in dirs
    assert all(not d.endswith("=") for d in dirs)


def test_cached_delta_is_read_from_memory_by_both_branches(spark, data_root):
    from tidemark.plans import building_blocks as bb

    df = bb.cache_table(spark, f"{data_root}/sf0.001")
    text = plan(df)
    # both union branches scan the cached relation, not the files
    assert text.split("\n\n")[0].count("Scan In-memory table delta_cached") == 2
    df.count()
    spark.catalog.uncacheTable("delta_cached")


def test_day_partitioned_feed_prunes_directories(spark, data_root, tmp_path):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from tidemark.operators.delta import enriched_delta
    from tidemark.operators.watermark import resolve_cutoff
    from tidemark.sources.tables import ORDER_FEED, read_table

    base = f"{data_root}/odd"
    feed = read_table(spark, base, "order_feed")
    path = str(tmp_path / "feed_by_day")
    feed.withColumn("load_date", F.to_date("load_ts")).write.partitionBy("load_date").parquet(path)
    by_day = spark.read.schema(T.StructType(ORDER_FEED.fields + [
        T.StructField("load_date", T.DateType())])).parquet(path)
    region = read_table(spark, base, "region_map")
    cutoff = resolve_cutoff(read_table(spark, base, "orders_loaded"))
    pruned = enriched_delta(by_day, region, cutoff, day_partition="load_date")
    assert "PartitionFilters: [isnotnull(load_date" in plan(pruned)
    assert sorted(map(tuple, pruned.collect()), key=str) == \
        sorted(map(tuple, enriched_delta(feed, region, cutoff).collect()), key=str)


def rows_scanned(df) -> int:
    """Rows that the scan of a query without a shuffle handed on."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_search_by_key_skips_most_of_a_sorted_file(spark, tmp_path):
    # Keys arrive in mixed order; every second one is missing.
    rows = spark.range(100_000).selectExpr("id * 7919 % 100000 * 2 AS k", "'2025-12-01' AS day")
    sorted_path = write_partitioned_orc(rows, str(tmp_path / "sorted"), "day", key="k")
    plain_path = write_partitioned_orc(rows, str(tmp_path / "plain"), "day")
    assert rows_scanned(spark.read.orc(plain_path).where("k = 5000")) == 100_000
    found = spark.read.orc(sorted_path).where("k = 5000")
    assert 0 < rows_scanned(found) <= 20_000 and found.count() == 1
    # Lies between the keys of a stretch, so only the Bloom filter can rule it out.
    assert rows_scanned(spark.read.orc(sorted_path).where("k = 5001")) <= 10_000
