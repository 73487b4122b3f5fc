"""Find personal data in texts: fixed patterns, and a semi-Markov conditional random field.

The patterns find e-mail and network addresses, card numbers and international
phone numbers.  The random field adds what they miss, such as phone numbers in
national notation.  It reads each stretch of text that holds digits or ``@``,
scores whole spans by features of the entire span (digits and their grouping,
check digit, signs, neighbours) and picks boundaries and kinds together: the
best division of the stretch into spans of at most MAX_TOKENS tokens and single
tokens outside any span.  Its weights are fitted by maximum conditional
likelihood on TRAINING_LINES lines that are made up by rule, so results do not
depend on the corpus.

Defined results: null and empty text holds nothing; spans of the random field
that touch one of the patterns' are left out; repeated documents get equal
rows; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.tables import read_corpus, send_code

send_code(__name__)

KINDS = ["email", "ip", "card", "phone"]
MAX_TOKENS = 14
TRAINING_LINES = 500

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Words with a digit or @ that follow each other.
STRETCH = re.compile(r"[0-9@+(]\S*+(?: [0-9(+]\S*+)*+")
TOKEN = re.compile(r"[0-9]+|[A-Za-z]+|.", re.S)


def passes_check_digit(digits: str) -> bool:
    """The check sum of card numbers (Luhn)."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")  # nothing before ``free`` can belong to a further address
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything the fixed patterns find, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m.groups()):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and passes_check_digit(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def span_features(span: str, after: str = "") -> list[str]:
    """What the random field knows of a span and the two characters after it: features that are on."""
    digits = _digits(span)
    groups = re.findall("[0-9]+", span)
    signs = "".join(sorted(set(re.sub("[0-9A-Za-z]", "", span))))
    features = ["any", f"digits {min(len(digits), 20)}", f"signs {signs}",
                "groups " + " ".join(str(len(g)) for g in groups[:6]), f"first {span[0] if span[0] in '+(' else 'x'}",
                "letters" if re.search("[A-Za-z]", span) else "no letters"]
    if re.match("[.@_-][0-9A-Za-z]", after):
        features.append("goes on")
    if "@" in span:
        features.append("address" if re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+", span) else "stray @")
    if re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", span):
        features.append("four bytes" if all(int(g) < 256 for g in groups) else "four numbers")
    if 13 <= len(digits) <= 19:
        features.append("check digit" if passes_check_digit(digits) else "no check digit")
    return features


def _candidates(stretch: str) -> tuple[int, list[tuple[int, int]], list[tuple[str, str]], list[int]]:
    """Token count, spans as token ranges, their texts with the next two characters, and where each token starts."""
    tokens = TOKEN.findall(stretch)
    starts = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(int).tolist()
    ranges, spans = [], []
    for i, token in enumerate(tokens):
        if not (token[0].isalnum() or token in "+(") or (i and tokens[i - 1][-1].isalnum()):
            continue
        for j in range(i + 1, min(len(tokens), i + MAX_TOKENS) + 1):
            if not tokens[j - 1][0].isalnum() or (j < len(tokens) and tokens[j][0].isalnum()):
                continue
            span = stretch[starts[i]:starts[j]]
            if "@" in span or len(_digits(span)) >= 4:
                ranges.append((i, j))
                spans.append((span, stretch[starts[j]:starts[j] + 2]))
    return len(tokens), ranges, spans, starts


def made_up_line(rng: random.Random) -> tuple[str, list[tuple[int, int, int]]]:
    """An invented line and its personal data, for fitting and testing; nothing in it is real."""
    n = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    word = lambda: "".join(rng.choice("abcdefghijklmnoprstuvwz") for _ in range(rng.randint(2, 8)))

    def card() -> str:
        body = rng.choice("3456") + n(14)
        digits = next(body + d for d in "0123456789" if passes_check_digit(body + d))
        return rng.choice(["", " ", "-"]).join(digits[i:i + 4] for i in range(0, 16, 4))

    def not_a_card() -> str:
        digits = n(16)
        return n(16) if passes_check_digit(digits) else digits

    kind = rng.choice([0, 1, 2, 3, 3, None, None, None])
    text = {
        0: lambda: f"{word()}{rng.choice(['.', '_', ''])}{n(2)}@{word()}.{rng.choice(['com', 'example.org', 'net'])}",
        1: lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        2: card,
        3: lambda: rng.choice([f"+{n(1)} ({n(3)}) {n(3)}-{n(4)}", f"({n(3)}) {n(3)}-{n(4)}", f"{n(3)}-{n(3)}-{n(4)}",
                               f"{n(3)}.{n(3)}.{n(4)}", f"+{n(2)} {n(2)} {n(4)} {n(4)}", f"0{n(2)} {n(4)} {n(4)}"]),
        None: lambda: rng.choice([f"20{n(2)}-0{n(1)}-1{n(1)}", f"{n(2)}/{n(2)}/19{n(2)}", f"{n(1)},{n(3)}.{n(2)}", n(4),
                                  f"{n(1)}.{n(1)}.{n(2)}", f"{n(10)}", f"{n(3)}-{n(3)}", f"{word()}@{word()}", n(8),
                                  f"{word()}={hashlib.md5(n(5).encode()).hexdigest()}", f"{n(3)} {n(3)} {n(3)}",
                                  f"978-{n(1)}-{n(2)}-{n(6)}-{n(1)}", f"{300 + int(n(2))}.{n(2)}.{n(3)}.{n(1)}",
                                  not_a_card(), f"{n(4)} {n(4)}", f"{n(2)}:{n(2)}:{n(2)}", f"{n(1)}.{n(1)}.{n(1)}.{n(1)}.{n(1)}"]),
    }[kind]()
    before, after = rng.choice(["", f"{n(2)} ", ""]), rng.choice(["", ".", ",", f" {n(1)}"])
    if kind in (2, 3):  # a number next to it would belong to it
        before, after = "", rng.choice(["", ".", ","])
    return before + text + after, [] if kind is None else [(len(before), kind, len(before) + len(text))]


@functools.cache
def fitted_weights(lines: int = TRAINING_LINES, rounds: int = 60, rate: float = 0.5, shrink: float = 0.01) -> dict[str, np.ndarray]:
    """Weight of each feature for each kind, by gradient ascent on the conditional likelihood."""
    rng = random.Random(7)
    names: dict[str, int] = {}
    examples = []
    for _ in range(lines):
        text, gold = made_up_line(rng)
        n, ranges, spans, starts = _candidates(text)
        rows = [[names.setdefault(f, len(names)) for f in span_features(*s)] for s in spans]
        truth = np.zeros((len(ranges), len(KINDS)))
        for start, kind, end in gold:
            for k, (i, j) in enumerate(ranges):
                truth[k, kind] += (starts[i], starts[j]) == (start, end)
        if ranges:
            examples.append((n, ranges, rows, truth))
    on = [np.zeros((len(rows), len(names))) for *_, rows, _ in examples]
    for matrix, (*_, rows, _) in zip(on, examples):
        for k, row in enumerate(rows):
            matrix[k, row] = 1
    weights = np.zeros((len(names), len(KINDS)))
    for _ in range(rounds):
        slope = -shrink * len(examples) * weights / 10
        for matrix, (n, ranges, _, truth) in zip(on, examples):
            scores = matrix @ weights
            slope += matrix.T @ (truth - _span_chances(n, ranges, scores))
        weights += rate * slope / len(examples) * 10
    return {f: weights[i] for f, i in names.items()}


def _span_chances(n: int, ranges: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Probability of every span and kind, summed over all divisions of ``n`` tokens."""
    whole = np.exp(scores).sum(axis=1)
    left, right = np.zeros(n + 1), np.zeros(n + 1)
    left[0] = right[n] = 1
    ending: dict[int, list[int]] = {}
    starting: dict[int, list[int]] = {}
    for k, (i, j) in enumerate(ranges):
        ending.setdefault(j, []).append(k)
        starting.setdefault(i, []).append(k)
    for j in range(1, n + 1):
        left[j] = left[j - 1] + sum(left[ranges[k][0]] * whole[k] for k in ending.get(j, ()))
    for i in range(n - 1, -1, -1):
        right[i] = right[i + 1] + sum(right[ranges[k][1]] * whole[k] for k in starting.get(i, ()))
    around = np.array([left[i] * right[j] for i, j in ranges]) / left[n]
    return around[:, None] * np.exp(scores)


def best_division(stretch: str, weights: dict[str, np.ndarray]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the spans in the most likely division of ``stretch``."""
    n, ranges, spans, starts = _candidates(stretch)
    ending: dict[int, list[tuple[float, int, int]]] = {}
    for (i, j), span in zip(ranges, spans):
        scores = sum((weights[f] for f in span_features(*span) if f in weights), np.zeros(len(KINDS)))
        kind = int(scores.argmax())
        if scores[kind] > 0:
            ending.setdefault(j, []).append((float(scores[kind]), i, kind))
    best, came = [0.0] * (n + 1), [None] * (n + 1)
    for j in range(1, n + 1):
        best[j] = best[j - 1]
        for score, i, kind in ending.get(j, ()):
            if best[i] + score > best[j]:
                best[j], came[j] = best[i] + score, (i, kind)
    found, j = [], n
    while j:
        if came[j]:
            i, kind = came[j]
            found.append((starts[i], kind, starts[j]))
            j = i
        else:
            j -= 1
    return found[::-1]


def personal_spans(text: str | None, weights: dict[str, np.ndarray]) -> tuple[list, list]:
    """Spans of the patterns, and all spans, of one text."""
    text = text or ""
    base = pattern_spans(text)
    added, free = [], 0
    for m in STRETCH.finditer(text):
        start = m.start()
        while start > free and not text[start - 1].isspace():  # back to the start of the word
            start -= 1
        stretch = text[start:m.end()]
        free = m.end()
        if sum(c.isdigit() for c in stretch) >= 4 or "@" in stretch:
            added += [(start + a, kind, start + b) for a, kind, b in best_division(stretch, weights)]
    taken = np.array([(s, e) for s, _, e in base]).reshape(-1, 2)
    added = [x for x in added if not ((taken[:, 0] < x[2]) & (taken[:, 1] > x[0])).any()]
    return base, sorted(base + added)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Numbers and places of personal data in each row of ``docs`` (doc_id, text)."""
    weights = fitted_weights()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                base, spans = personal_spans(text.as_py(), weights)
                rows.append((*[sum(k == kind for _, k, _ in base) for kind in range(len(KINDS))],
                             hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
            columns = list(zip(*rows)) or [()] * (len(KINDS) + 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:-2]],
                 *[pa.array(c, pa.string()) for c in columns[-2:]]],
                ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document."""
    return find_personal_data(read_corpus(spark, tables_dir))
