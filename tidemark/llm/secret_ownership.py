"""Find credentials in texts and tell live-looking ones from widely copied examples.

Candidates are assignments (``password=...``), cloud access keys, long
hexadecimal strings and tokens with the prefix of a known issuer.  Only a
SHA-256 of each value leaves its document.  For every hash the corpus is asked
how many different repositories and owners hold it: a value that several
owners share is an example copied from documentation; one that a single owner
holds looks live.  The first three kinds are always reported; issued tokens
only when they look live.

Defined results: null and empty text holds nothing; a null owner or
repository counts as one of its own; repeated documents get equal rows and
count once; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import keep, once, read_corpus

ASSIGNMENT = ("(?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?"
              "([A-Za-z0-9+/_.=-]+)")
# Kind: (pattern, pattern whose first group is the secret, its least length).  The order is
# that of spans with an equal start.
KINDS = {
    "assign": (ASSIGNMENT, ASSIGNMENT, 6),
    "access": ("AKIA[A-Z0-9]{16,}", "(.*)", 20),
    "hex": ("[0-9a-f]{24,}", "(.*)", 24),
    "issued": ("(?:gh[opsu]_|github_pat_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{16,}", "(.*)", 20),
}
ALWAYS = ["assign", "access", "hex"]
MAX_LIVE_OWNERS = 1

# Matches whose places are added up together; a longer text is worked off in several such steps.
STEP_MATCHES = 128

_SPAN = "struct<start:int,kind:int,stop:int,hash:binary>"


def _spans(body: Column, number: int, pattern: str, secret: str, shortest: int) -> Column:
    """Matches of ``pattern`` from left to right with their places in code points.

    The text between matches comes from a split by the same pattern; adding
    up lengths gives the places.  Appending to an array copies it, so spans are
    gathered in short arrays that are joined at the end: the time stays in
    proportion to the number of matches.
    """
    none = F.array().cast(f"array<{_SPAN}>")

    def placed(matches: Column) -> Column:
        steps = F.arrays_zip(F.slice(F.split(body, pattern, -1), F.lit(1), F.size(matches)).alias("gap"),
                             matches.alias("match"))

        def add(acc: Column, x: Column) -> Column:
            start = acc["at"] + F.length(x["gap"])
            stop = start + F.length(x["match"])
            value = F.regexp_extract(x["match"], secret, 1)
            span = F.struct(start.alias("start"), F.lit(number).alias("kind"), stop.alias("stop"),
                            F.unhex(F.sha2(value, 256)).alias("hash"))
            return F.struct(stop.alias("at"), F.when(
                F.length(value) >= shortest, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

        def add_step(acc: Column, step: Column) -> Column:
            placed_step = F.aggregate(step, F.struct(acc["at"].alias("at"), none.alias("spans")), add)
            return once(placed_step, lambda p: F.struct(
                p["at"].alias("at"), F.concat(acc["parts"], F.array(p["spans"])).alias("parts")))

        first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("parts"))
        return once(steps, lambda s: F.aggregate(
            F.transform(F.sequence(F.lit(1), F.size(s), F.lit(STEP_MATCHES)), lambda i: F.slice(s, i, STEP_MATCHES)),
            first, add_step, lambda acc: F.flatten(acc["parts"])))

    return once(F.regexp_extract_all(body, F.lit(pattern), F.lit(0)),
                lambda m: F.when(F.size(m) == 0, none).otherwise(placed(m)))


def find_candidates(text: Column) -> Column:
    """All candidates of a text, in order of start, then kind."""
    body = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans(body, i, *KINDS[k]) for i, k in enumerate(KINDS)]))


def secret_owners(candidates: DataFrame) -> DataFrame:
    """Per hash the number of distinct repositories and owners that hold it.

    ``candidates`` has ``spans``, ``repository`` and ``owner``.  Equal
    (hash, repository, owner) rows are combined before any shuffle, so a
    value copied everywhere arrives as one row per repository and task.
    """
    held = candidates.select(F.explode("spans.hash").alias("hash"), "repository", "owner").distinct()
    name = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit(""))
    return held.groupBy("hash").agg(F.count_distinct(name("repository")).alias("n_repositories"),
                                    F.count_distinct(name("owner")).alias("n_owners"))


def judge_secrets(candidates: DataFrame, max_live_owners: int = MAX_LIVE_OWNERS) -> DataFrame:
    """``candidates`` with ``judged``: its spans with n_repositories, n_owners and ``live``.

    ``row`` must identify the rows of ``candidates``.
    """
    judged = (candidates.select("row", F.explode("spans").alias("span"))
              .withColumn("hash", F.col("span.hash")).join(secret_owners(candidates), "hash")
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  "span.start", "span.kind", "span.stop", "n_repositories", "n_owners",
                  (F.col("n_owners") <= max_live_owners).alias("live")))).alias("judged")))
    return candidates.join(judged, "row", "left")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["stop"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials of every document; a source is an owner, its part in one language a repository."""
    docs = read_corpus(spark, tables_dir)
    candidates = keep(docs.select(
        "doc_id", find_candidates(F.col("text")).alias("spans"), F.col("source").alias("owner"),
        F.concat_ws("/", "source", "lang").alias("repository"),
        F.monotonically_increasing_id().alias("row")), "secrets")
    found = judge_secrets(candidates)
    number = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == list(KINDS).index(kind))).cast("long")
    base = F.filter("spans", lambda x: x["kind"] < len(ALWAYS))
    reported = F.filter(F.coalesce("judged", F.array()), lambda x: (x["kind"] < len(ALWAYS)) | x["live"])
    return found.select(
        "doc_id", *[number(k).alias(f"n_{k}") for k in ALWAYS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(reported).alias("spans"),
        F.size(F.filter(reported, lambda x: x["live"])).cast("long").alias("n_live"),
        F.size(F.filter(reported, lambda x: ~x["live"])).cast("long").alias("n_copied_examples"))
