"""Shards of near-equal bytes by splitting the corpus like a k-d tree.

A node that must hold several shards is split along the dimension in which its
documents spread widest, at the point where the bytes on either side match the
number of shards on either side (the weighted median for an even number).
Splitting ends when every node is one shard.

Dimensions are numbers that follow from the text, such as its size and its bytes
per character, so equal texts lie at one point.  Each is scaled to its own range
in the corpus and cut into bins.  Documents of the bin in which a split falls
are ordered by a hash of their text, and equal texts go to one side together;
only a group that alone is larger than a shard is divided.
All sums are taken by Spark over small groups; the driver sees one row per
tree node.

Defined results: null text has 0 bytes; a null in a dimension counts as the
smallest value; equal rows are placed separately within their group; an empty
table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tables import free_name, keep, number_copies, read_corpus, running_totals
from tidemark.operators.joins import broadcast_if_bounded

SHARDS = 8
DIMENSIONS = ["log_size", "bytes_per_character"]
BINS = 1024
SLICES = 4096
SPLIT_BROADCAST_ROWS = 1_000_000

SPLIT = T.StructType([T.StructField(n, T.LongType()) for n in
                      ("node", "shards", "left", "dim", "bin", "text_hash", "row_slice")])


def _unit(hashed: Column) -> Column:
    return hashed / 2.0**64 + 0.5


def coordinates(df: DataFrame, dimensions: list[str]) -> Column:
    """Each row's position in every dimension, as an array of values in 0..1 over the range of ``df``."""
    ends = df.agg(*[f(F.col(d).cast("double")) for d in dimensions for f in (F.min, F.max)]).first()
    return F.array(*[
        F.coalesce((F.col(d).cast("double") - low) / (high - low), F.lit(0.0)) if low is not None and low < high
        else F.lit(0.0) for d, low, high in zip(dimensions, ends[::2], ends[1::2])])


def _crossing(rows: DataFrame, part: Column, goals: DataFrame) -> DataFrame:
    """The part of each node in which the running bytes reach ``goal``: node, part, before, bytes, goal."""
    in_order = Window.partitionBy("node").orderBy("part")
    return (rows.groupBy("node", part.alias("part")).agg(F.sum("size").alias("bytes"))
            .withColumn("before", F.sum("bytes").over(in_order) - F.col("bytes"))
            .join(goals.select("node", "goal"), "node")
            .where(F.col("before") + F.col("bytes") >= F.col("goal"))
            .groupBy("node").agg(F.min_by(F.struct("part", "before", "bytes", "goal"), "part").alias("c"))
            .select("node", "c.*"))


def _split_nodes(rows: DataFrame, todo: list[tuple[int, int]], n_dims: int) -> list[tuple]:
    """One SPLIT row for every (node, shards) in ``todo``; empty nodes get none."""
    spark = rows.sparkSession
    shards = dict(todo)
    small = F.broadcast  # the tables below have one row per node
    spread = rows.groupBy("node").agg(
        F.sum("size").alias("total"),
        *[(F.max(F.col("at")[i]) - F.min(F.col("at")[i])).alias(f"d{i}") for i in range(n_dims)]).collect()
    plan = []
    for r in spread:
        if shards.get(r["node"], 1) > 1:
            widths = [r[f"d{i}"] for i in range(n_dims)]
            left = shards[r["node"]] // 2
            plan.append((r["node"], widths.index(max(widths)), left,
                         r["total"] * left / shards[r["node"]], float(r["total"])))
    if not plan:
        return []
    nodes = spark.createDataFrame(plan, "node long, dim int, left long, goal double, total double")
    inside = (rows.join(small(nodes.select("node", "dim")), "node")
              .withColumn("bin", F.floor(F.col("at")[F.col("dim")] * (BINS - 1))))
    found = {}

    def narrowed(df: DataFrame, cut: list, part: Column) -> tuple[DataFrame, DataFrame]:
        at = spark.createDataFrame([(c["node"], c["part"], float(c["goal"] - c["before"])) for c in cut],
                                   "node long, cut long, goal double")
        return df.join(small(at.select("node", "cut")), "node").where(part == F.col("cut")).drop("cut"), at

    by_bin = _crossing(inside, F.col("bin"), nodes).collect()
    in_bin, goals = narrowed(inside, by_bin, F.col("bin"))
    by_slice = _crossing(in_bin, F.col("text_slice"), goals).collect()
    in_slice, goals = narrowed(in_bin, by_slice, F.col("text_slice"))
    by_text = _crossing(in_slice, F.col("text_hash"), goals).collect()
    in_text, goals = narrowed(in_slice, by_text, F.col("text_hash"))
    by_row = {c["node"]: c for c in _crossing(in_text, F.col("row_slice"), goals).collect()}
    bins = {c["node"]: c["part"] for c in by_bin}
    for c in by_text:
        node = c["node"]
        _, dim, left, _, total = next(p for p in plan if p[0] == node)
        if c["bytes"] > total / shards[node]:
            row_slice = by_row[node]["part"]
        else:  # the whole group goes to the side that it fits better
            row_slice = SLICES if c["goal"] - c["before"] > c["bytes"] / 2 else 0
        found[node] = (node, shards[node], left, dim, bins[node], c["part"], row_slice)
    return list(found.values())


def place_in_tree(df: DataFrame, splits: DataFrame) -> DataFrame:
    """One level down: rows of split nodes move to a child, named by its first shard."""
    joined = df.alias("r").join(
        broadcast_if_bounded(splits, SPLIT_BROADCAST_ROWS).alias("s"), F.col("r.node") == F.col("s.node"), "left")
    position = F.struct(F.floor(F.col("r.at")[F.col("s.dim").cast("int")] * (BINS - 1)).alias("a"),
                        F.col("r.text_hash").alias("b"), F.col("r.row_slice").alias("c"))
    cut = F.struct(F.col("s.bin").alias("a"), F.col("s.text_hash").alias("b"), F.col("s.row_slice").alias("c"))
    node = F.when(F.col("s.node").isNull() | (position < cut), F.col("r.node")).otherwise(
        F.col("r.node") + F.col("s.left"))
    return joined.select(*[F.col(f"r.{c}") for c in df.columns if c != "node"], node.alias("node"))


def kd_shards(rows: DataFrame, dimensions: list[str], shards: int | None = None,
              target_bytes: int | None = None) -> DataFrame:
    """``rows`` with ``shard`` (0 ..): give the number of shards or the bytes each should have.

    ``rows`` has ``size``, ``text_hash`` (equal for equal texts), ``row_hash``
    and the dimensions.
    """
    if shards is None:
        total = rows.agg(F.sum("size")).first()[0] or 0
        shards = max(1, math.ceil(total / target_bytes))
    start = rows.withColumns({
        "at": coordinates(rows, dimensions), "node": F.lit(0).cast("long"),
        "text_slice": F.floor(_unit(F.col("text_hash")) * (SLICES - 1)),
        "row_slice": F.floor(_unit(F.col("row_hash")) * (SLICES - 1))})
    # The tree is built on narrow rows, written once a level; all of each row is read only to place it.
    narrow = start.select("size", "at", "node", "text_hash", "text_slice", "row_slice")
    placed, todo = start, [(0, shards)]
    while any(n > 1 for _, n in todo):
        narrow = keep(narrow, "nodes")
        splits = _split_nodes(narrow, todo, len(dimensions))
        if not splits:
            break
        level = rows.sparkSession.createDataFrame(splits, SPLIT)
        narrow, placed = place_in_tree(narrow, level), place_in_tree(placed, level)
        todo = [part for node, n, left, *_ in splits for part in ((node, left), (node + left, n - left))]
    return placed.withColumn("shard", F.col("node").cast("int")).drop("at", "node", "text_slice", "row_slice")


def _sized(text: Column) -> dict[str, Column]:
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    return {"size": size, "log_size": F.log2(size), "bytes_per_character": F.octet_length(text) / F.greatest(
                F.char_length(text), F.lit(1)),
            "text_crc32": F.crc32(F.coalesce(text, F.lit("")).cast("binary")),
            "text_hash": F.xxhash64(text)}


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document, for eight shards of near-equal bytes."""
    docs = (read_corpus(spark, tables_dir).withColumns(_sized(F.col("text")))
            .select("doc_id", "lang", "source", "size", "text_crc32", "text_hash", *DIMENSIONS))
    rows = keep(number_copies(docs).withColumn(
        "row_hash", F.xxhash64("doc_id", "text_hash", "source", "lang", "copy")), "sizes")
    placed = keep(kd_shards(rows, DIMENSIONS, SHARDS), "shards")
    return running_totals(placed, "shard", "row_hash", F.lit(1), "nth").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("nth") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with the shard each document belongs to."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    whole = keep(whole.withColumns(_sized(F.col("doc.text"))).withColumns({
        "row_hash": F.xxhash64("doc.doc_id", "text_hash", F.monotonically_increasing_id())}), "corpus")
    placed = kd_shards(whole, DIMENSIONS, SHARDS)
    return placed.select("doc.*", F.col("shard").alias(free_name(docs, "shard")))
