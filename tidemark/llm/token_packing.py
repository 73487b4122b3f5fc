"""Turn texts into packed rows of token ids for training, without padding much.

Every document becomes token ids and an end-of-text id.  Documents longer
than a row are split without loss: full rows are written as they are, the
rest is packed.  Packing is best-fit decreasing: from the longest piece to the
shortest, each goes into the row with the least room that still holds it,
found by descending a tree over the room that rows have left.  Each task packs
its own documents in groups of a bounded number of tokens, so nothing is
shuffled and memory does not depend on the table.

Each output row is one row of an id matrix: ``token_ids`` (``row_length``
little-endian unsigned 16-bit or 32-bit ids, padded with the end-of-text id),
``segment_ends`` (cumulative lengths of its segments), ``position_resets``
(where positions start again at 0, the padding included), and for every
segment its ``doc_ids`` entry and ``doc_offsets``, the place of its first
token in that document.

Defined results: null and empty texts consist of the end-of-text id alone;
repeated documents are packed separately; a null id stays null; an empty table
gives no rows.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.tables import read_corpus, send_code

send_code(__name__)

ROW_LENGTH = 2048
GROUP_TOKENS = 4_000_000
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Pieces that the byte-pair merges never cross.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A single space between other characters always starts a new piece.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
RARE_SPACE = re.compile(r"[^\S \n]")
REMEMBERED_WORDS = 400_000

SCHEMA = ("token_ids binary, segment_ends array<int>, position_resets array<int>, "
          "doc_ids array<long>, doc_offsets array<long>")
_ARROW = pa.schema([("token_ids", pa.binary()), ("segment_ends", pa.list_(pa.int32())),
                    ("position_resets", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())),
                    ("doc_offsets", pa.list_(pa.int64()))])


def text_encoder(ranks_file: bytes) -> tuple[Callable[[str], np.ndarray], int, np.dtype]:
    """(encoder, end-of-text id, id type) of a byte-pair vocabulary; words are remembered."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    encoding = tiktoken.Encoding("corpus", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={})
    end = max(ranks.values()) + 1
    code = "H" if end < 2**16 else "I"
    kind = np.dtype(code)

    class Words(dict):
        def __missing__(self, word: str) -> bytes:
            ids = array(code, encoding.encode_ordinary(" " + word)).tobytes()
            if len(self) < REMEMBERED_WORDS:  # frequent words come early
                self[word] = ids
            return ids

    words = Words()
    stop = np.asarray([end], kind).tobytes()

    def encode(text: str) -> np.ndarray:
        if "  " in text or " \n" in text or "\n " in text or RARE_SPACE.search(text):
            first, *rest = WORD_START.split(text)
        else:
            first, *rest = text.split(" ")
        start = np.asarray(encoding.encode_ordinary(first), kind).tobytes()
        return np.frombuffer(start + b"".join(map(words.__getitem__, rest)) + stop, kind)

    return encode, end, kind


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of ``lengths`` by row; no row exceeds ``capacity``."""
    width = 1 << capacity.bit_length()
    tree = bytearray(2 * width)  # does any row have as much room as one of the leaves below?
    rows_with: list[list[int]] = [[] for _ in range(width)]
    rows: list[list[int]] = []

    def tightest(length: int) -> int:
        """The least room of at least ``length``, or 0."""
        node = length + width
        if tree[node]:
            return length
        while node > 1 and (node & 1 or not tree[node + 1]):
            node >>= 1
        if node <= 1:
            return 0
        node += 1
        while node < width:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - width

    def mark(room: int, there: int) -> None:
        node = room + width
        while node and tree[node] != there:
            tree[node] = there
            node >>= 1
            if not there and (tree[2 * node] or tree[2 * node + 1]):
                break

    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = tightest(lengths[i])
        if room:
            row = rows_with[room].pop()
            if not rows_with[room]:
                mark(room, 0)
        else:
            room, row = capacity, len(rows)
            rows.append([])
        rows[row].append(i)
        room -= lengths[i]
        if room:
            rows_with[room].append(row)
            mark(room, 1)
    return rows


def _pack(pieces: list[tuple], row_length: int, end: int, kind: np.dtype) -> pa.RecordBatch:
    out = []
    for row in best_fit_decreasing([len(p[0]) for p in pieces], row_length):
        ids = np.full(row_length, end, kind)
        ends = np.cumsum([len(pieces[i][0]) for i in row]).tolist()
        starts = [0, *ends[:-1]]
        for i, a, b in zip(row, starts, ends):
            ids[a:b] = pieces[i][0]
        out.append((ids.tobytes(), ends, starts + [ends[-1]] * (ends[-1] < row_length),
                    [pieces[i][1] for i in row], [pieces[i][2] for i in row]))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _ARROW)], schema=_ARROW)


def pack_tokens(docs: DataFrame, tokenizer_dir: str | None = None, row_length: int = ROW_LENGTH,
                vocabulary: str = VOCABULARY) -> DataFrame:
    """Packed rows of the ``text`` of ``docs``; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary), "rb") as f:
        ranks_file = f.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, kind = text_encoder(ranks_file)
        pieces, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "")
                for at in range(0, len(ids), row_length):
                    pieces.append((ids[at:at + row_length], doc_id, at))
                held += len(ids)
                if held >= GROUP_TOKENS:
                    yield _pack(pieces, row_length, end, kind)
                    pieces, held = [], 0
        if pieces:
            yield _pack(pieces, row_length, end, kind)

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return pack_tokens(read_corpus(spark, tables_dir))
