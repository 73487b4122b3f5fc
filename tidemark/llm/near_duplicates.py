"""Groups of near-duplicate documents by MinHash, with odd sketches to check candidates.

A document is its set of distinct shingles of WORDS consecutive words, or of
as many as the caller asks for.
Documents whose sets have a Jaccard similarity of at least 0.8 are linked, and
linked documents form a component.

1. Each text yields MinHash samples.  Bands of samples are bucket keys.  Further
   samples, the smallest code in each of SKETCH_BITS ranges of codes, are folded
   into a parity bitmap (odd sketch).  The number of bits in which two sketches
   differ estimates a high similarity to about 0.01.
2. Equal sets are merged, so exact copies cost nothing further.
3. In each bucket every set is paired with the one that shares buckets with the
   most others, as the original of a group of copies does.  Pairs whose sizes
   and sketches allow a link are confirmed on the full sets.  This joins up
   large groups of copies with one pair per member.
4. Only sets of different components that still share a bucket are then paired
   with each other, again only where sizes and sketches allow a link.

Two sets of similarity 0.8 share no bucket with a probability below 0.00003.

Defined results: text without words has an empty set and is linked with
nothing; a text of fewer words than a shingle has one shingle, all its words;
repeated documents are one component; null ids never name a component that
holds other ids; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import keep, read_corpus, send_code
from tidemark.operators.joins import has_at_most
from tidemark.operators.keyfilter import BLOCK_BITS, MOST_BLOCKS, bitmap_words, is_set

send_code(__name__)

WORDS = 5
REPORT_WORDS = 4
PERCENT = 80
BANDS, ROWS = 20, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 2048
# Standard deviations by which the sketches of linked sets may differ more than expected.
SKETCH_MARGIN = 4
CHUNK_BYTES = 1 << 20
GAPS = (b" ", b"\n", b"\t", b"\r", b"\v", b"\f")

_RANDOM = np.random.default_rng(20)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_PLACES = _RANDOM.integers(1, 2**63, 16, np.uint64) | np.uint64(1)
_FLIPS = _RANDOM.integers(0, 2**63, SAMPLES, np.uint64)
_FACTORS = _RANDOM.integers(1, 2**63, SAMPLES, np.uint64) | np.uint64(1)
_IS_GAP = np.isin(np.arange(256), [32, *range(9, 14)])
_BASE = 0x9E3779B97F4A7C15 - 2  # odd, so that it has an inverse modulo 2**64
_usual_powers: list[np.ndarray] = []


def _powers(count: int) -> list[np.ndarray]:
    """At least ``count`` powers of the base and of its inverse."""
    if _usual_powers and count <= CHUNK_BYTES:
        return _usual_powers
    powers = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        p = np.full(max(count, CHUNK_BYTES), base, np.uint64)
        p[0] = 1
        powers.append(np.cumprod(p, dtype=np.uint64))
    if count <= CHUNK_BYTES:
        _usual_powers.extend(powers)
    return powers


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values with all bits stirred."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _word_codes(text: bytes) -> np.ndarray:
    """A 64-bit code per word: a polynomial in its bytes, from running sums over the whole text."""
    codes = []
    at = 0
    while at < len(text):
        stop = min(len(text), at + CHUNK_BYTES)
        if stop < len(text):  # end the chunk between words; a word that fills it is taken whole
            gap = max(text.rfind(c, at, stop) for c in GAPS)
            if gap < at:
                gap = min((g for c in GAPS if (g := text.find(c, stop)) >= 0), default=len(text) - 1)
            stop = gap + 1
        up, down = _powers(stop - at)
        part = np.frombuffer(text, np.uint8, stop - at, at)
        edges = np.flatnonzero(np.diff(_IS_GAP[part], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_CODES[part] * up[:len(part)], dtype=np.uint64)])
        codes.append((sums[ends] - sums[starts]) * down[starts])
        at = stop
    return _mixed(np.concatenate(codes)) if codes else np.zeros(0, np.uint64)


def shingle_set(text: str | None, n_words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit codes of the shingles of ``text``; only A-Z is lower-cased."""
    words = _word_codes((text or "").encode().lower())
    if not len(words):
        return words
    width = min(n_words, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total += words[i:i + count] * _PLACES[i]
    return np.unique(_mixed(total))


def minhash_samples(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of SAMPLES hash functions."""
    lowest = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        part = shingles[at:at + 1024]
        np.minimum(lowest, ((part ^ _FLIPS[:, None]) * _FACTORS[:, None]).min(axis=1), out=lowest)
    return lowest


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity of the number of range minima that fall on each of SKETCH_BITS bits, as signed 64-bit words."""
    ranges = shingles >> np.uint64(64 - int(math.log2(SKETCH_BITS)))
    samples = shingles[np.flatnonzero(np.diff(ranges, prepend=ranges[0] + np.uint64(1)))]
    bits = _mixed(samples) % np.uint64(SKETCH_BITS)
    odd = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def most_different_bits(n: Column, m: Column) -> Column:
    """Differing sketch bits that linked sets of ``n`` and ``m`` shingles hardly ever exceed.

    Small sets have nearly every shingle sampled, so their count is almost exact;
    its spread grows with the share of ranges that hold a sample.
    """
    least = PERCENT / 100
    used = 1 - F.exp(-(n + m) / (1 + least) / SKETCH_BITS)  # share of ranges with a sample
    samples = SKETCH_BITS * used * (1 - least) * (2 - F.exp(-F.greatest(n, m) / SKETCH_BITS))
    expected = SKETCH_BITS / 2 * (1 - F.exp(-2 * samples / SKETCH_BITS))
    return expected + SKETCH_MARGIN * F.sqrt(expected * used) + 1


def _signatures(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    band_places = np.arange(BANDS, dtype=np.uint64) * _PLACES[5]
    for batch in batches:
        sizes, ids, bands, sketches = [], [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), n_words)
            sizes.append(len(shingles))
            if not len(shingles):
                ids.append(None), bands.append(None), sketches.append(None)
                continue
            twice = np.array([shingles.sum(dtype=np.uint64), _mixed(shingles ^ _PLACES[1]).sum(dtype=np.uint64)])
            ids.append(twice.tobytes())
            samples = minhash_samples(shingles)
            keys = (samples.reshape(BANDS, ROWS) * _PLACES[:ROWS]).sum(axis=1, dtype=np.uint64)
            bands.append(_mixed(keys + band_places).view(np.int64))
            sketches.append(odd_sketch(shingles))
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in kept], pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
            [*kept, "n_shingles", "set_id", "bands", "sketch"])


def _may_link(a: str, b: str) -> Column:
    """Sizes and sketches of the sets ``a`` and ``b`` allow a link."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differing = sum(F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i]))
                    for i in range(SKETCH_BITS // 64))
    return (100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & (differing <= most_different_bits(n, m))


def _confirm(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""
    known: dict[bytes, np.ndarray] = {}

    def shingles(key: bytes, text: pa.Scalar) -> np.ndarray:
        if key not in known:
            if len(known) >= 64:
                known.clear()
            known[key] = shingle_set(text.as_py(), n_words)
        return known[key]

    for batch in batches:
        a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
        linked = []
        for i, (x, y, s, t) in enumerate(zip(a, b, batch.column("text_a"), batch.column("text_b"))):
            p, q = shingles(x, s), shingles(y, t)
            both = len(np.intersect1d(p, q, assume_unique=True))
            if 100 * both >= PERCENT * (len(p) + len(q) - both):
                linked.append(i)
        yield batch.select(["a", "b"]).take(pa.array(linked, pa.int64()))


def _text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("x"), F.xxhash64(F.lit(1), text).alias("y"))


def confirm_links(pairs: DataFrame, sets: DataFrame, docs: DataFrame, n_words: int = WORDS) -> DataFrame:
    """The ``pairs`` (a, b) of set ids that are linked, by the texts that ``sets`` name in ``docs``."""
    pairs = keep(pairs, "pairs")
    needed = (pairs.select("a").distinct().union(pairs.select("b").distinct()).toDF("set_id").distinct()
              .join(sets.select("set_id", "text_key"), "set_id"))
    texts = keep(docs.select("text", _text_key(F.col("text")).alias("text_key")).join(needed, "text_key")
                 .groupBy("set_id").agg(F.first("text").alias("text")), "texts")
    a, b = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return keep(pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
                .mapInArrow(functools.partial(_confirm, n_words=n_words), "a binary, b binary"), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """(set_id, component) for all ends of ``links`` (a, b); a component is named by its smallest set.

    Every end is moved to the smallest neighbour, in turns among larger and
    among smaller ones, until all hang on the smallest of their component.
    """
    stars = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "stars")
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        stars = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        moved = stars.join(lowest, "a")
        stars = keep(moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .unionByName(lowest.toDF("a", "b")).distinct(), "stars")
        # Finished when every end hangs on one set that itself hangs on none.
        ends = (stars.select(F.col("a").alias("x"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
                .unionByName(stars.select(F.col("b").alias("x"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))
                .groupBy("x").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")))
        if not ends.where("hangs > 1 OR (hangs = 1 AND holds = 1)").take(1):
            break
    roots = stars.select(F.col("b").alias("set_id"), F.col("b").alias("component")).distinct()
    return stars.toDF("set_id", "component").unionByName(roots)


def near_duplicate_components(docs: DataFrame, columns: list[str], n_words: int = WORDS) -> DataFrame:
    """``columns`` of every row of ``docs`` with n_shingles and ``component`` (null for empty sets)."""
    signed = keep(docs.select(*columns, "text", _text_key(F.col("text")).alias("text_key")).mapInArrow(
        functools.partial(_signatures, n_words=n_words), ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
        + ", text_key struct<x:long,y:long>, n_shingles long, set_id binary, bands array<long>, sketch array<long>"),
        "signatures")
    sets = keep(signed.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.first("n_shingles").alias("n_shingles"), F.min("text_key").alias("text_key"),
        F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "sets")
    facts = sets.select("set_id", "n_shingles", "sketch")

    in_bucket = keep(sets.select("set_id", F.explode("bands").alias("bucket")), "buckets")
    shared = in_bucket.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    member = keep(in_bucket.join(shared, "bucket"), "shared")
    # The original of a group of copies is in the buckets of most of them.
    known = member.groupBy("set_id").agg(F.sum("n").alias("company"))
    centre = (member.drop("n").join(known, "set_id").groupBy("bucket")
              .agg(F.max(F.struct("company", "set_id")).alias("best")).select("bucket", F.col("best.set_id").alias("b")))
    first_pairs = (member.join(centre, "bucket").select(F.col("set_id").alias("a"), "b").where("a <> b").distinct())
    first_pairs = (first_pairs.join(facts.alias("p"), F.col("a") == F.col("p.set_id"))
                   .join(facts.alias("q"), F.col("b") == F.col("q.set_id")).where(_may_link("p", "q")).select("a", "b"))
    links = confirm_links(first_pairs, sets, docs, n_words)
    components = connected_components(links)

    # What still shares a bucket with a set of another component.
    placed = (member.select("bucket", "set_id").join(components, "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("bucket"))
    left = keep(placed.join(mixed, "bucket").join(sets.drop("text_key"), "set_id"), "left")
    # Sets that share several buckets meet in one of them only.
    meet_here = F.array_min(F.array_intersect("p.bands", "q.bands")) == F.col("p.bucket")
    more = (left.alias("p").join(left.alias("q"), (F.col("p.bucket") == F.col("q.bucket"))
                                 & (F.col("p.set_id") < F.col("q.set_id"))
                                 & (F.col("p.component") != F.col("q.component")) & _may_link("p", "q") & meet_here)
            .select(F.col("p.set_id").alias("a"), F.col("q.set_id").alias("b")))
    late = confirm_links(more, sets, docs, n_words)
    if late.take(1):
        components = connected_components(links.unionByName(late))
    return (signed.select(*columns, "n_shingles", "set_id").join(components, "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")).drop("set_id"))


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every document by shingles of REPORT_WORDS words, named by its smallest document id."""
    labelled = keep(near_duplicate_components(read_corpus(spark, tables_dir), ["doc_id"], REPORT_WORDS), "components")
    smallest = (labelled.where("component IS NOT NULL").groupBy("component")
                .agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n_documents")))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.col("component_id").isNull()).alias("kept"),
        F.coalesce("n_documents", F.lit(1)).alias("n_documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every component: that with the smallest id, and of repeated ones the first."""
    whole = keep(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                             F.monotonically_increasing_id().alias("row")), "corpus")
    labelled = keep(near_duplicate_components(whole.select("row", "doc.doc_id", "doc.text"), ["doc_id", "row"]), "components")
    stay = (labelled.groupBy(F.coalesce("component", F.col("row").cast("string").cast("binary")).alias("group"))
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("best")).select("best.row"))
    # Rows that stay as bitmaps, a bit a row, so that whole documents need not be shuffled.
    stay = keep(stay, "stay")
    block, bit = F.floor(F.col("row") / BLOCK_BITS).cast("long"), F.pmod("row", F.lit(BLOCK_BITS))
    marks = keep(stay.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(bit).alias("bits"))
                 .select("block", bitmap_words(F.col("bits")).alias("bits")), "marks")
    if has_at_most(marks, MOST_BLOCKS):
        return (whole.withColumn("block", block).join(F.broadcast(marks), "block")
                .where(is_set(F.col("bits"), bit)).select("doc.*"))
    return whole.join(stay, "row", "left_semi").select("doc.*")
