"""Mix sources to target weights by weighted fair queueing.

Every source gets a target number of words: its weight's share of the budget
(all words there are), but at most ``max_passes`` times what it holds; what
is cut off goes to the other sources by weight until none is above.  The
documents of a source queue in shuffled order, and again for each further
pass over the source.  A document's virtual finish time is the number of its
source's words queued up to its end, divided by the source's target.  In the
global order of finish times the targets, and so the budget, are used up at
time 1, where the mixture ends.  A document that is being served then is taken
in part; where only whole documents are wanted, it is taken if more than half
of it is served.

The order is a hash of the document, so reruns agree and long documents have no
advantage over short ones.

Defined results: null or empty text has size 0 and nothing of it is taken;
a null source is a source of its own, after all others; equal documents queue
separately; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import keep, number_copies, read_corpus, running_totals, words_of
from tidemark.operators.joins import broadcast_if_bounded

WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
SOURCE_BROADCAST_ROWS = 100_000


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """Per source (source, source_size, target); ``weights`` go round the sorted sources."""
    everything = Window.partitionBy(F.lit(1))
    by_name = everything.orderBy(F.asc_nulls_last("source"))
    # Sources fill up to the same level of words per weight unless their cap is lower.
    by_cap = everything.orderBy("cap_level", F.asc_nulls_last("source"))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.array(*[F.lit(w) for w in weights])[(F.row_number().over(by_name) - 1) % len(weights)]
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight.cast("double"))
            .withColumn("cap", (max_passes * F.col("source_size")).cast("double"))
            .withColumn("cap_level", F.col("cap") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onwards))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def queue_sources(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """``sized`` with source_size, target and ``queued``, the words of its source up to each row's end.

    ``sized`` has ``source``, ``size`` and ``place``, a 64-bit hash that
    shuffles the rows of a source.
    """
    targets = keep(source_targets(sized, weights, max_passes), "targets").select(
        F.col("source").alias("_source"), "source_size", "target")
    aimed = sized.join(broadcast_if_bounded(targets, SOURCE_BROADCAST_ROWS),
                       F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return running_totals(aimed, "source", "place", F.col("size"), "queued")


def mix_sources(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """``queue_sources`` with ``taken``, the words that the mixture takes of each row, and its first ``finish_time``."""
    # Words of the source's target that are left when a turn of the row begins.
    left = [F.floor("target") - turn * F.col("source_size") - F.col("queued") + F.col("size")
            for turn in range(max_passes)]
    taken = sum(F.greatest(F.lit(0), F.least(F.col("size"), words)) for words in left)
    return queue_sources(sized, weights, max_passes).withColumns({
        "taken": taken.cast("long"), "finish_time": F.when(F.col("size") > 0, F.col("queued") / F.col("target"))})


def mixture_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mixture takes of every document, in the order of their finish times."""
    docs = read_corpus(spark, tables_dir).select(
        "doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size"),
        F.xxhash64("text").alias("text_hash"))
    sized = keep(number_copies(docs).select(
        "doc_id", "source", "size", F.xxhash64("doc_id", "text_hash", "copy").alias("place")), "sizes")
    return (mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "source", "finish_time")
            .orderBy(F.asc_nulls_last("finish_time")))


def mix_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mixture; a document taken twice is there twice.

    Whether a document is taken follows from its place in the queue alone, so
    a few places per source tell it and whole documents are never shuffled.
    """
    place = F.xxhash64("doc_id", "text")
    sized = keep(docs.select("source", F.size(words_of(F.col("text"))).cast("long").alias("size"), place.alias("place")),
                 "sizes")
    queued = keep(queue_sources(sized).where("size > 0"), "queue")
    served = [turn * F.col("source_size") + F.col("queued") - F.col("size") / 2 <= F.col("target")
              for turn in range(MAX_PASSES)]
    last = queued.groupBy("source").agg(*[F.max(F.when(s, F.col("place"))).alias(f"last{i}") for i, s in enumerate(served)])
    # Rows with the same place are repeated rows: of those at the end, the right share is taken.
    shares = (queued.join(broadcast_if_bounded(last.withColumnRenamed("source", "_source"), SOURCE_BROADCAST_ROWS),
                          F.col("source").eqNullSafe(F.col("_source")))
              .groupBy("source").agg(*[F.max(f"last{i}").alias(f"last{i}") for i in range(MAX_PASSES)],
                                     *[F.avg(F.when(F.col("place") == F.col(f"last{i}"), s.cast("int"))).alias(f"share{i}")
                                       for i, s in enumerate(served)]))
    ends = keep(shares, "ends").withColumnRenamed("source", "_source")
    copies = sum(F.coalesce((F.col("_place") < F.col(f"last{i}")) | (
        (F.col("_place") == F.col(f"last{i}")) & (F.rand(i) < F.col(f"share{i}"))), F.lit(False)).cast("int")
        for i in range(MAX_PASSES))
    has_words = F.coalesce(F.col("text"), F.lit("")).rlike("[^\\x20\\x09-\\x0D]")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("source").alias("_own"),
                        F.when(has_words, place).alias("_place"))
    return (whole.join(broadcast_if_bounded(ends, SOURCE_BROADCAST_ROWS), F.col("_own").eqNullSafe(F.col("_source")))
            .withColumn("_copies", copies).where("_copies > 0")
            .withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("doc.*"))
