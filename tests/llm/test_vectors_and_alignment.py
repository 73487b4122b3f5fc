"""Vector search, whitening and tokenizer alignment against direct computations; all rows are made up for the tests."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tidemark.llm import token_alignment, top_scores, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def embeddings(spark):
    rng = np.random.default_rng(5)
    usual = [(i, rng.normal(size=6).round(2).tolist(), 1) for i in range(400)]
    equal = [(1000 + i, [1.0, 0.5] + [0.0] * 4, 1) for i in range(150)]  # ties across all blocks
    odd = [(2000, None, 1), (2020, [float("nan")] * 6, 1), (2040, [float("inf")] + [0.0] * 5, 1),
           (2060, [1.0, None] + [0.0] * 4, 1), (2080, [3.0, 1.0], 1), (2100, [], None), (None, [2.0] * 6, 1)]
    rows = usual + equal + odd
    return spark.createDataFrame(rows + [rows[20], rows[20]], SCHEMA).repartition(5)


def _whole(embeddings):
    rows = [(r["vec_id"], r["embedding"]) for r in embeddings.collect()
            if r["embedding"] is not None and all(e is not None and np.isfinite(e) for e in r["embedding"])]
    x = np.zeros((len(rows), 6), np.int64)
    for i, (_, e) in enumerate(rows):
        x[i, :len(e)] = np.floor(64 * np.array(e, float))
    return [i for i, _ in rows], x


@pytest.mark.parametrize("k", [1, 20, 5000])
def test_top_scores_equal_a_full_sort(spark, embeddings, monkeypatch, k):
    monkeypatch.setattr(top_scores, "RANGES", 16)  # several rounds
    ids, x = _whole(embeddings)
    expected = []
    for q, query_id in enumerate(ids):
        if query_id is not None and query_id % 20 == 0:
            best = sorted((-int(x[q] @ x[c]), i is None, i or 0) for c, i in enumerate(ids) if c != q)[:k]
            expected += [(query_id, rank, None if null else i, -s) for rank, (s, null, i) in enumerate(best, 1)]
    found = top_scores.top_scores(vectors.whole_vectors(embeddings), F.col("vec_id") % 20 == 0, k).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


@pytest.mark.parametrize("largest", [2**10, 2**40, 2**60])
def test_scores_are_exact_in_every_number_format(largest):
    import pyarrow as pa

    x = [[2**12, 3], [-2**11, 1]] if largest > 2**10 else [[20, 3], [-7, 1]]
    table = pa.table({"row": [1, 2], "x": pa.array(x, pa.list_(pa.int32()))})
    (_, scores), = top_scores._scores(table, table.set_column(0, "row", pa.array([8, 9])), largest)
    assert scores.astype(object).tolist() == [[sum(p * q for p, q in zip(a, b)) for b in x] for a in x]


def test_whitening_equals_a_direct_eigensolver(embeddings):
    ids, x = _whole(embeddings)
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = np.abs(centred @ directions[:, ::-1] / np.sqrt(values[::-1]))
    got = whitening.whiten(vectors.whole_vectors(embeddings)).toPandas()
    assert len(got) == n * 6 and set(got["n"]) == {n}
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    deviations = ((n * x - sums) ** 2).sum(axis=1)
    key = [(str(i), int(d), *np.round(w, 6)) for i, d, w in zip(ids, deviations, expected)]
    rows = got.assign(whitened=got["whitened"].abs(), vec_id=got["vec_id"].astype("Int64"))
    found = [("None" if rows["vec_id"][i] is None or rows["vec_id"].isna()[i] else str(rows["vec_id"][i]),
              int(rows["deviation"][i]), *np.round(rows["whitened"][i:i + 6], 6)) for i in range(0, len(rows), 6)]
    assert sorted(found) == sorted(key)
    shares = got[got["component"] == 1]["explained"].unique()
    assert np.allclose(shares, values[-1] / values.sum())


def test_eigenvalue_counts_and_intervals_on_repeated_eigenvalues():
    rng = np.random.default_rng(8)
    turn, _ = np.linalg.qr(rng.standard_normal((40, 40)))
    values = np.array([9.0] * 12 + [4.0, 4.0 + 1e-6] + [1.0] * 6 + list(rng.uniform(0, 1, 10)) + [0.0] * 10)
    matrix = turn @ np.diag(values) @ turn.T
    for at in (-1, 0.5, 2, 4.5, 8.99, 10):
        assert whitening.eigenvalues_above(matrix, at) == (values > at).sum()
    parts = whitening.intervals(matrix, 40)
    assert sum(n for *_, n in parts) == 30
    found = np.concatenate([whitening.eigenpairs_within(matrix, *p)[0] for p in parts])
    assert np.allclose(np.sort(found), np.sort(values)[10:])
    directions = np.hstack([whitening.eigenpairs_within(matrix, *p)[1] for p in parts])
    assert np.allclose(directions.T @ directions, np.eye(30), atol=1e-7)


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 0) for i in range(5)], SCHEMA)
    assert whitening.whiten(vectors.whole_vectors(same)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], 0) for i in range(5)], SCHEMA)
    assert {r["component"] for r in whitening.whiten(vectors.whole_vectors(line)).collect()} == {1}


def test_empty_and_unusable_vectors(spark):
    for rows in ([], [(20, None, 1)]):
        x = vectors.whole_vectors(spark.createDataFrame(rows, SCHEMA))
        assert whitening.whiten(x).count() == 0
        assert top_scores.top_scores(x, F.col("vec_id") % 20 == 0).count() == 0


def _aligned_directly(texts, folder):
    """Whole texts by both tokenizers, every overlapping pair listed."""
    a_side = tokenizers.Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_LEVEL_FILE))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))
    characters = token_alignment.byte_level_characters()
    found, counts = [], collections.Counter()
    for text in texts:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_side.encode(text or "")
        x = [bytes(characters[c] for c in a_side.id_to_token(i)) for i in a]
        y = [token_alignment.piece_bytes(b_side.id_to_piece(i)) for i in b]
        if not text or not b"".join(x) == b"".join(y) == (" " + text).encode():
            found.append(None)
            continue
        a_ends, b_ends = np.cumsum([*map(len, x)]), np.cumsum([*map(len, y)])
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                 if a_ends[i] - len(x[i]) < b_ends[j] and b_ends[j] - len(y[j]) < a_ends[i]]
        groups, i, j = [], 0, 0
        for end in sorted({*a_ends.tolist()} & {*b_ends.tolist()}):
            k, m = np.searchsorted(a_ends, end) + 1, np.searchsorted(b_ends, end) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        counts.update(links)
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = collections.Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (*f[:3], len(f[3]), sum(counts[p] == highest[p[1]] for p in f[3]), sum(counts[p] for p in f[3]), f[4])
            for f in found]


def test_alignment_equals_a_search_of_all_token_pairs(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "WORDS_IN_A_RUN", 50)
    monkeypatch.setattr(token_alignment, "RUNS_AT_ONCE", 3)  # several merges on top of each other
    rng = random.Random(2)
    parts = ["the", "naïve", "don't", "x=1;", "日本語", "😀", "\n\n", "  ", "\tTab", "<s>", "<|endoftext|>", "encyclopaedia", "…"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    texts += [None, "", " ", "\n", "▁ is lost", "a\x00b", "the " * 400, "y" * 3000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, run long")
    got = token_alignment.align_tokenizers(docs.repartition(3)).orderBy("doc_id").collect()
    expected = _aligned_directly(texts, os.environ["TOKENIZER_DIR"])
    assert [tuple(r) for r in got] == [(i, *e) for i, e in enumerate(expected)]


def test_alignment_of_no_tokens(spark):
    for rows in ([], [(1, None), (None, "")]):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        assert token_alignment.align_tokenizers(docs).where("n_links = 0 AND groups_sha256 = ''").count() == len(rows)
