"""Find benchmark items in training documents with a BM25 index searched by block-max WAND.

The index holds the benchmark items.  Every passage of every document is a
query, and all items whose score reaches the threshold are retrieved.  Scores
are BM25 scores divided by the score that the item itself would get, so 1
means that the passage holds all words of the item.  Passages are twice as
long as the longest item and start every item length, so each occurrence lies
whole in one of them.

Postings are kept in blocks of items that know each word's largest weight.  For
all passages of a document at once, the largest weights are added up by block;
only blocks whose sum reaches the threshold are scored item by item (the
weak-AND test on block maxima).

A retrieved item counts as leaked when enough of its three-word sequences
occur in the passage.  An item of one or two words is a single sequence.

Tasks build the index in parts of bounded size, each a file that executors fetch
for themselves.  A task holds one part at a time and searches many documents with
it before the next.  Word frequencies are those of the whole benchmark.  Executors
that join later fetch the files too, so they stay in the work folder for as long
as the session lasts.

Defined results: null or empty documents and items match nothing; repeated
documents are reported each, repeated items once per item id; items without an
id are reported each, with a null id; empty tables give an empty result.
"""

from __future__ import annotations

import math
import os
import pickle
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import keep, read_corpus, send_code
from tidemark.session import fresh_work_dir

send_code(__name__)

K1, B = 1.2, 0.75
LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.5
SEQUENCE_WORDS = 3
BLOCK_ITEMS = 2
# Words in a larger share of the blocks are common.
COMMON_SHARE = 0.08
# Characters of benchmark text in one part of the index.
PART_CHARACTERS = 4_000_000
# Bytes of documents searched with one part before the next is loaded.
SEARCHED_BYTES = 32_000_000
# Words of a long document looked up at once.
STRETCH_WORDS = 50_000

WORD = re.compile(r"\w+")
FOUND = "item_id long, score double, overlap double, first_word long"


def _sequences(words: list[str], length: int) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}


class BenchmarkIndex:
    """Postings of benchmark items by term, in blocks that know their largest weight."""

    def __init__(self, items: list[tuple[int | None, str]], holders: dict[str, int], n_items: int, mean_length: float):
        self.terms: dict[str, int] = {}  # words outside the index are term 0
        self.ids: list[int | None] = []
        self.sequences, self.weights = [], []
        self.stride = 1
        for item_id, text in sorted(items, key=lambda item: (item[0] is None, item[0] or 0, item[1])):
            words = WORD.findall(text.lower())
            if not words:
                continue
            self.ids.append(item_id)
            self.sequences.append(_sequences(words, min(SEQUENCE_WORDS, len(words))))
            self.stride = max(self.stride, len(words))
            weights = {}
            for word, n in Counter(words).items():
                rarity = math.log(1 + (n_items - holders.get(word, 1) + 0.5) / (holders.get(word, 1) + 0.5))
                weights[self.terms.setdefault(word, len(self.terms) + 1)] = (
                    rarity * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean_length)))
            whole = sum(weights.values())
            self.weights.append({term: weight / whole for term, weight in weights.items()})

        block_most: list[dict[int, float]] = [{} for _ in range(len(self.terms) + 1)]
        for number, weights in enumerate(self.weights):
            for term, weight in weights.items():
                most = block_most[term]
                most[number // BLOCK_ITEMS] = max(weight, most.get(number // BLOCK_ITEMS, 0.0))
        # A common word counts once for its blocks here, not again for each passage that holds it.
        self.common = np.zeros(len(self.ids) // BLOCK_ITEMS + 1)
        for term, most in enumerate(block_most):
            if len(most) > max(1, COMMON_SHARE * len(self.common)):
                for block, weight in most.items():
                    self.common[block] += weight
                block_most[term] = {}
        self.lengths = np.array([len(most) for most in block_most])
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.blocks = np.array([b for most in block_most for b in most], np.int64)
        self.most = np.array([w for most in block_most for w in most.values()])
        self.always = np.flatnonzero(self.common >= LEAST_SCORE)

    def hopeful_blocks(self, terms: np.ndarray, n_passages: int) -> list[tuple[int, int]]:
        """(passage, block) wherever the block's largest weights add up to the least score."""
        places = np.flatnonzero(self.lengths[terms])
        lengths = self.lengths[terms[places]]
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        posting = np.repeat(self.firsts[terms[places]], lengths) + within
        passage = np.repeat(places // self.stride, lengths)
        n = len(self.common)
        # A word stands in the passage that starts in its stretch and in the one before.
        keys = np.concatenate([passage * n + self.blocks[posting], (passage - 1) * n + self.blocks[posting]])
        keys, which = np.unique(keys, return_inverse=True)
        bound = np.bincount(which, np.tile(self.most[posting], 2), len(keys)) + self.common[keys % n]
        found = keys[(bound >= LEAST_SCORE) & (keys >= 0) & (keys < n_passages * n)]
        pairs = set(zip((found // n).tolist(), (found % n).tolist()))
        return sorted(pairs | {(p, b) for b in self.always.tolist() for p in range(n_passages)})

    def _hopeful_in_stretches(self, terms: np.ndarray) -> Iterator[tuple[int, int]]:
        """``hopeful_blocks`` of a whole document, whose memory does not grow with its length."""
        n_passages, step = -(-len(terms) // self.stride), max(1, STRETCH_WORDS // self.stride)
        for first in range(0, n_passages, step):
            # The last passage reaches into the next stretch.
            own = terms[first * self.stride:(first + step + 1) * self.stride]
            for passage, block in self.hopeful_blocks(own, min(step, n_passages - first)):
                yield first + passage, block

    def leaks(self, text: str | None) -> list[tuple[int | None, float, float, int]]:
        """Per leaked item its best passage: (item id, score, overlap, first word)."""
        words = WORD.findall((text or "").lower())
        if not words or not self.ids:
            return []
        known = self.terms.get
        terms = np.fromiter((known(w, 0) for w in words), np.int64, len(words))
        best: dict[tuple, tuple] = {}
        for passage, block in self._hopeful_in_stretches(terms):
            start, end = passage * self.stride, (passage + 2) * self.stride
            query = set(terms[start:end].tolist())
            for number in range(block * BLOCK_ITEMS, min(len(self.ids), (block + 1) * BLOCK_ITEMS)):
                score = sum(weight for term, weight in self.weights[number].items() if term in query)
                if score < LEAST_SCORE:
                    continue
                own = self.sequences[number]
                overlap = len(own & _sequences(words[start:end], len(next(iter(own))))) / len(own)
                if overlap >= LEAST_OVERLAP:
                    hit = (self.ids[number], score, overlap, start)
                    item = (hit[0], number if hit[0] is None else None)
                    best[item] = max(hit, best.get(item, hit), key=lambda h: (h[2], -h[3]))
        return list(best.values())


def build_index(benchmark: DataFrame) -> list[str]:
    """Index all items (item_id, text); returns the names of the parts' files on the executors."""
    spark = benchmark.sparkSession
    items = keep(benchmark.where("text IS NOT NULL").select("item_id", "text").distinct(), "items")
    words = F.regexp_extract_all(F.lower("text"), F.lit("(?U)\\w+"), F.lit(0))
    n_items, characters, n_words = items.agg(F.count("*"), F.sum(F.length("text")), F.sum(F.size(words))).first()
    parts = max(1, -(-(characters or 0) // PART_CHARACTERS))
    placed = items.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(parts)))
    held = placed.select(F.col("part").alias("holding_part"), F.explode(F.array_distinct(words)).alias("word"))
    holders = held.distinct().join(held.groupBy("word").count(), "word")

    def build(own: pa.Table, known: pa.Table) -> pa.Table:
        index = BenchmarkIndex([*zip(own["item_id"].to_pylist(), own["text"].to_pylist())],
                               dict(zip(known["word"].to_pylist(), known["count"].to_pylist())),
                               n_items, max(1.0, n_words / n_items))
        return pa.table({"index": pa.array([cloudpickle.dumps(index)], pa.binary())})

    path = fresh_work_dir(spark, "benchmark-index")
    (placed.groupBy("part").cogroup(holders.groupBy("holding_part")).applyInArrow(build, "index binary")
     .write.option("maxRecordsPerFile", 1).parquet(path))
    files = [f for f, in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()]
    for file in files:
        spark.sparkContext.addFile(file)
    return sorted(map(os.path.basename, files))


def search_index(batches: Iterator[pa.RecordBatch], parts: list[str]) -> Iterator[tuple[pa.RecordBatch, list[list[tuple]]]]:
    """Every batch with the leaks in each of its texts."""
    parts, loaded, index = list(parts), None, None

    def search(held: list[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[tuple]]]]:
        nonlocal loaded, index
        best: list[list[dict]] = [[{} for _ in range(len(batch))] for batch in held]
        for part in parts:
            if part != loaded:
                index = None  # frees the part before
                loaded, index = part, pickle.loads(pq.read_table(SparkFiles.get(part))["index"][0].as_py())
            for batch, found in zip(held, best):
                for text, own in zip(batch.column(batch.schema.get_field_index("text")), found):
                    for leak in index.leaks(text.as_py()):
                        item = (part, len(own)) if leak[0] is None else leak[0]
                        own[item] = max(leak, own.get(item, leak), key=lambda h: (h[2], -h[3]))
        parts.reverse()  # the next search begins with the part at hand
        for batch, found in zip(held, best):
            yield batch, [list(own.values()) for own in found]

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= SEARCHED_BYTES:
            yield from search(held)
            held, size = [], 0
    yield from search(held)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) and benchmark item that leaked into it."""
    parts = build_index(benchmark)
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()),
                        ("overlap", pa.float64()), ("first_word", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, leaks in search_index(batches, parts):
            rows = [(doc_id, *leak) for doc_id, own in zip(batch.column("doc_id").to_pylist(), leaks) for leak in own]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, " + FOUND)


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All benchmark items found in the documents."""
    return find_leaks(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in which no benchmark item was found."""
    parts = build_index(read_corpus(spark, tables_dir, "benchmark"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, leaks in search_index(batches, parts):
            yield batch.filter(pa.array([not own for own in leaks], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
