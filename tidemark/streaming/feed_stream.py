"""Streaming loads of the order feed.

The feed is read as a file stream with its declared schema; each run
processes what is available and stops (``availableNow``), and the
checkpoint makes a restart neither lose nor repeat a file.  The cutoff is
fixed before a stream starts (a constant, computed once from the loaded
orders); the region dimension joins each micro-batch as a static table.

Sinks are exactly-once: the ORC file sink commits through its own log, and
``foreachBatch`` writers put each batch in a directory named by its batch
id and overwrite only that directory, so a batch replayed after a failure
replaces its own partial output.

Stateful operators keep their state in the checkpoint; on a cluster, run
them with the RocksDB state store provider so the state can outgrow memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.delta import enrich_with_state
from tidemark.operators.joins import DIMENSION_BROADCAST_ROWS, broadcast_if_bounded
from tidemark.operators.merge import upsert
from tidemark.operators.watermark import after_cutoff, resolve_cutoff
from tidemark.plans.feed_checks import QUARANTINE_SCHEMA, classify_feed
from tidemark.plans.order_refresh import REFRESH_CTES_SQL as _CTES
from tidemark.session import fresh_work_dir, join_path
from tidemark.sinks.orc import ORC_COMPRESSION, read_orc, write_partitioned_orc
from tidemark.sinks.snapshots import beside, exists, swap_in
from tidemark.sources.tables import HISTORY_COLUMNS, ORDER_FEED, ORDERS_FLAT, read_table, table_path

# Input of one micro-batch: a backlog is worked off in several.
BATCH_BYTES = 64 * 2**30

FEED_COLUMNS = [f.name for f in ORDER_FEED.fields]
DEDUP_SCHEMA = T.StructType(ORDERS_FLAT.fields + [T.StructField("load_ts", T.TimestampNTZType())])
TOTALS_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("qty", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
])
LATEST_SCHEMA = DEDUP_SCHEMA


def read_feed_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The order feed as a stream of the files arriving in ``source_dir``.

    ``file_glob`` restricts the files taken (for a folder that also holds
    other tables).  A micro-batch takes files until they reach ``batch_bytes``,
    and at least one; ``max_files_per_trigger`` bounds their number instead.
    """
    reader = spark.readStream.schema(ORDER_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(batch_bytes))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source_dir)


def feed_table_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``order_feed`` table below ``base_dir`` as a stream, stored as a folder of files or as one file.

    Spark streams folders only, so a single file is picked out of its folder by name.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, "order_feed"))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return read_feed_stream(spark, path.toString())
    return read_feed_stream(spark, base_dir, file_glob=path.getName())


def _run_until_caught_up(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def incremental_load_stream(stream: DataFrame, region_map: DataFrame, cutoff_text: str | None,
                            sink_path: str, checkpoint: str) -> None:
    """Append the enriched rows after the cutoff to a zlib ORC sink partitioned by order date."""
    delta = enrich_with_state(stream.where(after_cutoff(F.col("load_ts"), cutoff_text)), region_map)
    _run_until_caught_up(
        delta.writeStream.format("orc").outputMode("append")
        .partitionBy("order_date").option("compression", ORC_COMPRESSION)
        .option("checkpointLocation", checkpoint).option("path", sink_path))


def deduplicated_load_stream(stream: DataFrame, region_map: DataFrame, cutoff_text: str | None,
                             sink_path: str, checkpoint: str) -> None:
    """Append each distinct feed row after the cutoff once, across batches and restarts.

    The set of rows already seen is streaming state in the checkpoint.
    """
    distinct = (stream.where(after_cutoff(F.col("load_ts"), cutoff_text))
                .dropDuplicates(FEED_COLUMNS))
    dim = broadcast_if_bounded(region_map.select("r_code", "state"), DIMENSION_BROADCAST_ROWS)
    out = (distinct.join(dim, "r_code")
           .select(*[f.name for f in DEDUP_SCHEMA.fields]))
    _run_until_caught_up(
        out.writeStream.format("orc").outputMode("append")
        .partitionBy("order_date").option("compression", ORC_COMPRESSION)
        .option("checkpointLocation", checkpoint).option("path", sink_path))


def _batch_dir(root: str, batch_id: int) -> str:
    return join_path(root, f"batch={batch_id}")


def quarantine_stream(stream: DataFrame, region_map: DataFrame, main_path: str,
                      quarantine_path: str, checkpoint: str) -> None:
    """Validate each micro-batch: loadable rows to the main sink, failing rows with a reason apart."""
    dim = broadcast_if_bounded(region_map.select("r_code"), DIMENSION_BROADCAST_ROWS)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_feed(batch, dim).persist()
        (classified.where(F.col("reason").isNull()).drop("reason")
         .write.mode("overwrite").option("compression", ORC_COMPRESSION)
         .orc(_batch_dir(main_path, batch_id)))
        (classified.where(F.col("reason").isNotNull())
         .write.mode("overwrite").option("compression", ORC_COMPRESSION)
         .orc(_batch_dir(quarantine_path, batch_id)))
        classified.unpersist()

    _run_until_caught_up(stream.writeStream.foreachBatch(write)
                         .option("checkpointLocation", checkpoint))


def state_totals_stream(stream: DataFrame, region_map: DataFrame, cutoff_text: str | None,
                        totals_path: str, checkpoint: str) -> None:
    """Keep per (state, order date) totals of the enriched rows current as files arrive.

    Running totals live in the checkpointed aggregation state; after each
    batch the complete (small) totals table replaces the published one.
    """
    delta = enrich_with_state(stream.where(after_cutoff(F.col("load_ts"), cutoff_text)), region_map)
    totals = delta.groupBy("state", "order_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("qty").alias("qty"),
        F.sum(F.col("qty") * F.col("price")).alias("revenue"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("compression", ORC_COMPRESSION).orc(totals_path)

    _run_until_caught_up(totals.writeStream.outputMode("complete").foreachBatch(publish)
                         .option("checkpointLocation", checkpoint))


def latest_rows(rows: DataFrame) -> DataFrame:
    """Per non-NULL key, the rows of its greatest load time (all on ties); NULL-key rows all stay."""
    keyed = rows.where(F.col("order_key").isNotNull())
    newest = keyed.groupBy("order_key").agg(F.max("load_ts").alias("load_ts"))
    winners = keyed.join(newest, ["order_key", "load_ts"], "left_semi")
    return winners.unionByName(rows.where(F.col("order_key").isNull()))


def upsert_latest_stream(stream: DataFrame, region_map: DataFrame, cutoff_text: str | None,
                         state_path: str, checkpoint: str) -> None:
    """Merge each batch's enriched rows into the table of winning delta rows.

    Version ``batch=N`` of the table is version ``N-1`` plus batch N's rows,
    reduced to each key's latest load time.  It holds delta rows only, so a
    batch rewrites a delta-sized table, never the whole history.  A replayed
    batch rebuilds the same version from the same inputs.
    """
    spark = stream.sparkSession
    dim = broadcast_if_bounded(region_map.select("r_code", "state"), DIMENSION_BROADCAST_ROWS)
    columns = [f.name for f in LATEST_SCHEMA.fields]

    def merge(batch: DataFrame, batch_id: int) -> None:
        incoming = (batch.where(after_cutoff(F.col("load_ts"), cutoff_text))
                    .join(dim, "r_code").select(*columns))
        if batch_id > 0:
            previous = read_orc(spark, _batch_dir(state_path, batch_id - 1), LATEST_SCHEMA)
            incoming = previous.unionByName(incoming)
        (latest_rows(incoming).write.mode("overwrite").option("compression", ORC_COMPRESSION)
         .orc(_batch_dir(state_path, batch_id)))

    _run_until_caught_up(stream.writeStream.foreachBatch(merge)
                         .option("checkpointLocation", checkpoint))


def last_version(spark: SparkSession, checkpoint: str) -> int | None:
    """The last committed batch id of a stream, from its checkpoint's commit log.

    None when the stream has not committed a batch yet.
    """
    try:
        commits = spark.read.text(join_path(checkpoint, "commits")).inputFiles()
    except AnalysisException:
        return None
    ids = [int(p.rstrip("/").rsplit("/", 1)[-1]) for p in commits
           if p.rstrip("/").rsplit("/", 1)[-1].isdigit()]
    return max(ids) if ids else None


def merge_latest(history: DataFrame, state_path: str, checkpoint: str, history_path: str) -> str | None:
    """Write history with all batches so far merged in; returns the written table's directory.

    There is one table per last committed batch, which appears only when it is
    complete.  A run that brought no batch writes nothing, and one that failed
    here starts again from the same rows.  None before the first batch.
    """
    spark = history.sparkSession
    version = last_version(spark, checkpoint)
    if version is None:
        return None
    path = _batch_dir(history_path, version)
    if not exists(spark, path):
        latest = read_orc(spark, _batch_dir(state_path, version), LATEST_SCHEMA).select(*HISTORY_COLUMNS)
        new = beside(spark, path, "new")
        write_partitioned_orc(upsert(history, latest), new, "order_date", mode="errorifexists", key="order_key")
        swap_in(spark, new, path)
    return path


# ---------------------------------------------------------------- queries


def _setup(spark: SparkSession, base_dir: str, label: str):
    work = fresh_work_dir(spark, label)
    loaded = read_table(spark, base_dir, "orders_loaded")
    region_map = read_table(spark, base_dir, "region_map")
    return work, resolve_cutoff(loaded), region_map


def _twice(run: Callable[[], None]) -> None:
    # The second start is a restart from the checkpoint with no new files.
    run()
    run()


def _sink_rows(spark: SparkSession, path: str, schema: T.StructType, checkpoint: str) -> DataFrame:
    """A stream's output read back; empty when it never committed a batch (no input files)."""
    if last_version(spark, checkpoint) is None:
        return spark.createDataFrame([], schema)
    return read_orc(spark, path, schema)


def stream_incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed into zlib ORC after a fixed cutoff, restart once, read the sink back."""
    work, cutoff, region_map = _setup(spark, base_dir, "stream-load")
    sink, ck = join_path(work, "orders"), join_path(work, "checkpoint")
    _twice(lambda: incremental_load_stream(
        feed_table_stream(spark, base_dir),
        region_map, cutoff, sink, ck))
    return _sink_rows(spark, sink, ORDERS_FLAT, ck)


def stream_deduplicated_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed dropping exact resends across batches and restarts; read the sink back."""
    work, cutoff, region_map = _setup(spark, base_dir, "stream-dedup")
    sink, ck = join_path(work, "orders"), join_path(work, "checkpoint")
    _twice(lambda: deduplicated_load_stream(
        feed_table_stream(spark, base_dir),
        region_map, cutoff, sink, ck))
    return _sink_rows(spark, sink, DEDUP_SCHEMA, ck)


def stream_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream-validate the feed into main and quarantine sinks; return the quarantine."""
    work, _, region_map = _setup(spark, base_dir, "stream-quarantine")
    main, quarantine = join_path(work, "loadable"), join_path(work, "quarantine")
    ck = join_path(work, "checkpoint")
    _twice(lambda: quarantine_stream(
        feed_table_stream(spark, base_dir),
        region_map, main, quarantine, ck))
    return _sink_rows(spark, quarantine, QUARANTINE_SCHEMA, ck)


def stream_state_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming totals per state and order date of the rows after the cutoff."""
    work, cutoff, region_map = _setup(spark, base_dir, "stream-totals")
    totals, ck = join_path(work, "totals"), join_path(work, "checkpoint")
    _twice(lambda: state_totals_stream(
        feed_table_stream(spark, base_dir),
        region_map, cutoff, totals, ck))
    return _sink_rows(spark, totals, TOTALS_SCHEMA, ck)


def stream_upsert_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed into a latest-version upsert of history; return the merged history as written."""
    work, cutoff, region_map = _setup(spark, base_dir, "stream-upsert")
    state, ck, merged = [join_path(work, name) for name in ("latest", "checkpoint", "orders_flat")]
    history = read_table(spark, base_dir, "orders_flat")

    def run() -> None:
        upsert_latest_stream(feed_table_stream(spark, base_dir), region_map, cutoff, state, ck)
        merge_latest(history, state, ck, merged)

    _twice(run)
    written = merge_latest(history, state, ck, merged)
    return history if written is None else read_orc(spark, written, ORDERS_FLAT)


# ------------------------------------ expected results as SQL (DuckDB)


STREAMED_DELTA_SQL = _CTES + "SELECT * FROM delta"

DEDUPLICATED_DELTA_SQL = _CTES + """
SELECT e.order_key, e.qty, e.price, r.state, e.order_date, e.load_ts
FROM (SELECT DISTINCT * FROM extracted) e JOIN region_map r ON e.r_code = r.r_code
"""

STREAMED_TOTALS_SQL = _CTES + """
SELECT state, order_date, count(*) AS rows, sum(qty) AS qty, sum(qty * price) AS revenue
FROM delta GROUP BY state, order_date
"""

QUARANTINED_ROWS_SQL = """
SELECT * FROM (
  SELECT f.*,
         CASE WHEN f.order_key IS NULL THEN 'null_key'
              WHEN f.load_ts IS NULL THEN 'null_load_ts'
              WHEN f.order_date IS NULL THEN 'null_order_date'
              WHEN f.r_code IS NULL OR f.r_code NOT IN (SELECT r_code FROM region_map)
                THEN 'unknown_region'
         END AS reason
  FROM order_feed f
) WHERE reason IS NOT NULL
"""

LATEST_UPSERT_SQL = _CTES + """,
timed AS (
  SELECT e.order_key, e.qty, e.price, r.state, e.order_date, e.load_ts
  FROM extracted e JOIN region_map r ON e.r_code = r.r_code
), latest AS (
  SELECT t.order_key, t.qty, t.price, t.state, t.order_date FROM timed t
  WHERE t.order_key IS NULL
     OR t.load_ts = (SELECT max(load_ts) FROM timed u WHERE u.order_key = t.order_key)
)
SELECT * FROM latest
UNION ALL
SELECT h.* FROM orders_flat h
WHERE h.order_key IS NULL OR h.order_key NOT IN (SELECT order_key FROM timed WHERE order_key IS NOT NULL)
"""
