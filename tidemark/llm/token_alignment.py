"""Align two tokenizers' tokens of the same text and score links by how common they are.

Tokenizer A is a byte-level byte-pair encoding, B a piece model with byte
fallback.  Both encode a space and the text.  Bytes at which tokens of both end
cut the tokens into groups; tokens whose bytes overlap are linked.

How often each pair of ids is linked in the whole corpus is counted outside
memory:

1. Tasks collect documents.  Each time WORDS_IN_A_RUN have come together, their
   links are sorted by B id, then A id, cut by B id into RADIX parts and written
   as zstd-compressed runs.
2. For each part, runs are merged by a heap, at most RUNS_AT_ONCE at a time and
   in several steps if there are more.  A merge sees equal pairs together and so
   counts them, and all pairs of a B id together and so finds its highest count.
3. The runs are read again beside the counts of their part, and what each link
   is worth flows back to its document.

No step holds more than a bounded number of runs, so a pair found in every
document is no burden to a single task.

Neither tokenizer joins characters across the single space before a word, so
each distinct word of a run is encoded and aligned once.

Defined results: null and empty texts have no tokens, nor have texts of which a
tokenizer does not give back every byte; repeated rows count each on their own;
an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import keep, read_corpus, send_code

send_code(__name__)

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
RADIX = 16
WORDS_IN_A_RUN = 1_500_000
RUNS_AT_ONCE = 64
# Pieces of text that merges of the byte-level encoding never cross.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_START = re.compile(r" (?<=\S )(?=\S)")

# Rows of either documents or runs.
_ALIGNED = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("radix", pa.int32()), ("run", pa.int64()),
    ("pairs", pa.binary()), ("links", pa.binary())])
_ALIGNED_SQL = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                "radix int, run long, pairs binary, links binary")


def byte_level_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level tokens.

    Visible Latin-1 characters stand for themselves, the other bytes in order for characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def piece_bytes(piece: str) -> bytes:
    """The bytes of a piece: <0xHH> is one byte, U+2581 a space."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class AlignedWords(NamedTuple):
    """Whether B gives each word's bytes back; its A tokens, B tokens, groups and links; groups as text; all links."""

    whole: np.ndarray
    sizes: np.ndarray
    groups: list[str]
    links: np.ndarray  # B id * 2**32 + A id


class WordAligner:
    """Aligns the tokens of many words, each with the space before it, at once."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        characters = byte_level_characters()
        tokens = {bytes(map(characters.__getitem__, token)): i
                  for token, i in json.loads(byte_level)["model"]["vocab"].items()}
        # Ids follow the order of merges, and every byte has one, so no text loses any.
        self.encode_a = Encoding("byte-level", pat_str=PRETOKENS, mergeable_ranks=tokens, special_tokens={}).encode_ordinary
        self.encode_b = SentencePieceProcessor(model_proto=pieces)
        self.a_sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.a_sizes[list(tokens.values())] = list(map(len, tokens))
        self.b_bytes = [piece_bytes(self.encode_b.id_to_piece(i)) for i in range(self.encode_b.get_piece_size())]
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        # Every id as text, followed by each of the separators.
        self.n_ids = max(len(self.a_sizes), len(self.b_sizes))
        self.written = [f"{i}{separator}" for separator in ",|;\n" for i in range(self.n_ids)]

    def _encode_a(self, words: list[str]) -> np.ndarray:
        """Ids of all words in order; only white space at a word's edge could merge with its neighbour's."""
        ids: list[int] = []
        start = 0
        for n in [n for n, word in enumerate(words) if word != word.strip()]:
            if start < n:
                ids += self.encode_a(" " + " ".join(words[start:n]))
            ids += self.encode_a(" " + words[n])
            start = n + 1
        if start < len(words):
            ids += self.encode_a(" " + " ".join(words[start:]))
        return np.array(ids, np.int64)

    def align(self, words: list[str]) -> AlignedWords:
        encoded = self.encode_b.encode(words, num_threads=1)
        whole = np.array([b"".join(map(self.b_bytes.__getitem__, ids)) == b" " + word.encode()
                          for word, ids in zip(words, encoded)], bool)
        sizes, groups = np.zeros((len(words), 4), np.int64), np.full(len(words), "", object)
        if not whole.any():
            return AlignedWords(whole, sizes, groups.tolist(), np.zeros(0, np.int64))
        kept = [word for word, good in zip(words, whole) if good]
        a = self._encode_a(kept)
        b = np.fromiter(chain.from_iterable(compress(encoded, whole)), np.int64)
        # Between two neighbouring ends of tokens lies one link: the A token and the B token that share these bytes.
        ends = np.zeros(self.a_sizes[a].sum() + 1, np.uint8)
        ends[np.cumsum(self.a_sizes[a])] += 1
        ends[np.cumsum(self.b_sizes[b])] += 2
        places = np.flatnonzero(ends)
        a_after, b_after = np.cumsum(ends[places] & 1, dtype=np.int64), np.cumsum(ends[places] >> 1, dtype=np.int64)
        a_at, b_at = a_after - (ends[places] & 1), b_after - (ends[places] >> 1)
        shared = np.flatnonzero(ends[places] == 3)  # where a group ends
        last = np.searchsorted(places, np.cumsum([len(word.encode()) + 1 for word in kept]))  # link of each word
        sizes[whole] = np.diff(np.stack(
            [a_after[last], b_after[last], np.searchsorted(shared, last) + 1, last + 1], axis=1), axis=0, prepend=0)

        # Ids in the order in which they are written: each group's A tokens, then its B tokens.
        a_until, b_until = a_after[shared], b_after[shared]
        order = np.empty(len(a) + len(b), np.int64)
        a_place = np.arange(len(a)) + np.repeat(b_until - np.diff(b_until, prepend=0), np.diff(a_until, prepend=0))
        b_place = np.arange(len(b)) + np.repeat(a_until, np.diff(b_until, prepend=0))
        order[a_place], order[b_place] = a, b
        order[a_place[a_until - 1]] += self.n_ids
        order[b_place[b_until - 1]] += 2 * self.n_ids
        order[b_place[b_after[last] - 1]] += self.n_ids
        groups[whole] = "".join(map(self.written.__getitem__, order.tolist())).split("\n")[:-1]
        return AlignedWords(whole, sizes, groups.tolist(), b[b_at] << 32 | a[a_at])


def _packed(*columns: np.ndarray) -> bytes:
    import zstandard

    sizes = np.array([len(c) for c in columns], np.int64)
    return zstandard.compress(sizes.tobytes() + b"".join(c.astype(np.int64).tobytes() for c in columns), 1)


def _unpacked(blob: bytes, columns: int) -> list[np.ndarray]:
    import zstandard

    flat = np.frombuffer(zstandard.decompress(blob), np.int64)
    return np.split(flat[columns:], np.cumsum(flat[:columns])[:-1])


def _write_runs(codes: np.ndarray, rows: np.ndarray, numbers: np.ndarray, n_links: np.ndarray) -> pa.RecordBatch:
    """The sorted links of some documents: pairs with their totals, and for each pair its documents.

    ``numbers`` are places in ``codes``, ``n_links`` of them for each of ``rows``.
    """
    order = np.lexsort((codes, (codes >> 32) % RADIX))
    rank = np.empty(len(codes), np.uint64)
    rank[order] = np.arange(len(codes), dtype=np.uint64)
    keys = rank[numbers] << np.uint64(32)
    keys |= np.repeat(np.arange(len(rows), dtype=np.uint64), n_links)
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] + np.uint64(1)))
    times = np.diff(first, append=len(keys))
    pair, doc = (keys[first] >> np.uint64(32)).astype(np.int64), (keys[first] & np.uint64(2**32 - 1)).astype(np.int64)
    starts = np.flatnonzero(np.diff(pair, prepend=-1))  # of each pair's documents
    pairs = codes[order[pair[starts]]]
    totals, documents = np.add.reduceat(times, starts), np.diff(starts, append=len(pair))
    parts = np.searchsorted((pairs >> 32) % RADIX, np.arange(RADIX + 1))
    out: dict[str, list] = {"radix": [], "pairs": [], "links": []}
    for r, (i, j) in enumerate(zip(parts, parts[1:])):
        if i < j:
            k, m = starts[i], starts[j] if j < len(starts) else len(pair)
            out["radix"].append(r)
            out["pairs"].append(_packed(pairs[i:j], totals[i:j]))
            # Documents as steps from one to the next compress well.
            out["links"].append(_packed(rows, documents[i:j], np.diff(doc[k:m], prepend=0), times[k:m]))
    return _batch(len(out["radix"]), out | {"run": [int(rows[0])] * len(out["radix"])})


def _batch(length: int, columns: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(length, f.type) for f in _ALIGNED],
        schema=_ALIGNED)


def _align_held(aligner: WordAligner, held: list[tuple[int, int | None, np.ndarray]],
                words: list[str]) -> Iterator[pa.RecordBatch]:
    """Counts and groups of documents (row, doc_id, places of their words in ``words``), then their links as runs."""
    aligned = aligner.align(words)
    counts, digests = np.zeros((len(held), 4), np.int64), [""] * len(held)
    for n, (_, _, own) in enumerate(held):
        if len(own) and aligned.whole[own].all():
            counts[n] = aligned.sizes[own].sum(axis=0)
            digests[n] = hashlib.sha256(";".join(map(aligned.groups.__getitem__, own.tolist())).encode()).hexdigest()
    rows, doc_ids, _ = zip(*held)
    yield _batch(len(held), {"row": rows, "doc_id": doc_ids, "groups_sha256": digests}
                 | dict(zip(("n_a", "n_b", "n_groups", "n_links"), counts.T)))
    linked = np.flatnonzero(counts[:, 3])
    if len(linked):
        own = np.concatenate([held[n][2] for n in linked])
        lengths = aligned.sizes[own, 3]
        first = (np.cumsum(aligned.sizes[:, 3]) - aligned.sizes[:, 3])[own]
        places = np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)
        codes, numbers = np.unique(aligned.links, return_inverse=True)
        yield _write_runs(codes, np.array(rows)[linked], numbers[places], counts[linked, 3])


def align_documents(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Counts and groups of every document of (row, doc_id, text), and runs of their links."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = WordAligner(byte_level, pieces)
        held, size = [], 0
        places: defaultdict[str, int] = defaultdict()
        places.default_factory = places.__len__  # words are numbered as they come
        for batch in batches:
            for row, doc_id, text in zip(*(batch.column(c) for c in ("row", "doc_id", "text"))):
                words = WORD_START.split(text.as_py()) if text.as_py() else []
                held.append((row.as_py(), doc_id.as_py(), np.fromiter(map(places.__getitem__, words), np.int64, len(words))))
                size += len(words) + 1
                if size >= WORDS_IN_A_RUN:
                    yield from _align_held(aligner, held, list(places))
                    held, size = [], 0
                    places.clear()
        if held:
            yield from _align_held(aligner, held, list(places))

    return docs.mapInArrow(work, _ALIGNED_SQL)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """(sorted pairs, totals) of several such runs: a heap brings equal pairs together."""
    streams = [zip(pairs.tolist(), totals.tolist()) for pairs, totals in runs]
    merged = [(pair, sum(t for _, t in same)) for pair, same in groupby(heapq.merge(*streams), itemgetter(0))]
    pairs, totals = zip(*merged)
    return np.array(pairs, np.int64), np.array(totals, np.int64)


def _share(n: int) -> Column:
    return F.pmod(F.xxhash64("run"), F.lit(n)).cast("long")


def count_pairs(runs: DataFrame, n_runs: int) -> DataFrame:
    """(radix, counted): each part's pairs with their counts in all ``runs``."""
    def merge(table: pa.Table) -> pa.Table:
        merged = merge_runs([_unpacked(b, 2) for b in table["pairs"].to_pylist()])
        return pa.table([table["radix"][:1], table["run"][:1], pa.array([_packed(*merged)], pa.binary())],
                        ["radix", "run", "pairs"])

    runs = runs.select("radix", "run", "pairs")
    while n_runs > 1:
        n_runs = -(-n_runs // RUNS_AT_ONCE)
        runs = keep(runs.groupBy("radix", _share(n_runs).alias("share")).applyInArrow(
            merge, "radix int, run long, pairs binary"), "merged-runs")
    return runs.select("radix", F.col("pairs").alias("counted"))


def worth_of_links(runs: DataFrame, counted: DataFrame, n_runs: int) -> DataFrame:
    """(row, n_best, count_sum) from the ``runs`` of every document, several rows a document."""
    def work(counts: pa.Table, table: pa.Table) -> pa.Table:
        if not len(table):
            return schema.empty_table()
        pairs, totals = _unpacked(counts["counted"][0].as_py(), 2)
        sides = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))  # where the pairs of another B id begin
        highest = np.repeat(np.maximum.reduceat(totals, sides), np.diff(sides, append=len(pairs)))
        out = []
        for blob, own in zip(table["links"], table["pairs"]):
            rows, documents, steps, times = _unpacked(blob.as_py(), 4)
            at = np.repeat(np.searchsorted(pairs, _unpacked(own.as_py(), 2)[0]), documents)
            doc = np.cumsum(steps)
            worth = np.zeros((2, len(rows)), np.int64)
            np.add.at(worth[0], doc, times * (totals == highest)[at])
            np.add.at(worth[1], doc, times * totals[at])
            out.append((rows, *worth))
        return pa.table([np.concatenate(c) for c in zip(*out)], schema=schema)

    schema = pa.schema([("row", pa.int64()), ("n_best", pa.int64()), ("count_sum", pa.int64())])
    shares = -(-n_runs // RUNS_AT_ONCE)
    left = counted.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    right = runs.select("radix", "pairs", "links", _share(shares).alias("share"))
    return left.groupBy("radix", "share").cogroup(right.groupBy("radix", "share")).applyInArrow(
        work, "row long, n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token, group and link counts of every document, and how common its links are in all ``docs``.

    ``tokenizer_dir`` holds BYTE_LEVEL_FILE and PIECE_FILE and defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as f:
        byte_level = f.read()
    with open(os.path.join(folder, PIECE_FILE), "rb") as f:
        pieces = f.read()
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    aligned = keep(align_documents(numbered, byte_level, pieces), "aligned")
    runs = aligned.where("run IS NOT NULL")
    n_runs = runs.select("run").distinct().count()
    worth = (worth_of_links(runs, count_pairs(runs, n_runs), max(1, n_runs))
             .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (aligned.where("row IS NOT NULL").drop("radix", "run", "pairs", "links").join(worth, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenizer alignment of all documents."""
    return align_tokenizers(read_corpus(spark, tables_dir))
