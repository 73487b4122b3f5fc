"""Quality rules whose cutoffs come with a guarantee on wrongly rejected documents.

Each text is measured (symbols, exclamations, repeated passages, repeated lines)
and placed on a ladder from clean (0) to plainly junk.  How far down the
ladder a document may be before it is rejected is decided per stratum (by
default per language) from labelled documents: a cutoff is used only if the
exact binomial test shows, at the chosen confidence, that it rejects at most
``max_false_rejection`` of good documents.  Cutoffs are tested from the most
lenient to the strictest and testing stops at the first failure, which needs
no correction within a stratum; across strata the confidence is divided by
their number (Bonferroni), so all guarantees hold together.  They cover good
documents that pass the base rule (enough words, not mostly repeated), which
rejects on its own.

Defined results: null or empty text has no words and fails the base rule;
documents of a stratum without enough labelled documents are kept unless
they fail the base rule; a null stratum is a stratum of its own; labels that
are null are ignored, repeated labels of a document count once and as good if
any of them is; repeated documents are judged alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import free_name, keep, once, read_corpus, words_of
from tidemark.operators.joins import broadcast_if_bounded

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Rising cutoffs of each measure; a document stands on the step of its worst measure.
LADDER = {
    "symbols_per_word": [0.05, 0.1, 0.2, 0.3, 0.5, 0.8],
    "exclamations_per_word": [0.1, 0.2, 0.3, 0.5, 0.8, 1.2],
    "repeated_word_share": [0.1, 0.15, 0.2, 0.3, 0.4, 0.45],
    "repeated_line_share": [0.1, 0.2, 0.3, 0.4, 0.5, 0.6],
}
STEPS = 6
MAX_FALSE_REJECTION = 0.005
CONFIDENCE = 0.95
STRATA_BROADCAST_ROWS = 100_000

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of three words that occur twice or more in the same text."""
    def positions(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return once(placed, lambda p: F.filter(
            p, lambda x, j: F.coalesce(F.get(p, j - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(p, j + 1)["h"] == x["h"], F.lit(False))))

    def covered(hashes: Column) -> Column:
        windows = F.transform(positions(hashes), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            F.size(F.array_distinct(F.flatten(windows))))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                         lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    return F.when(F.size(words) < 4, 0).otherwise(once(hashes, covered))


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with MEASURES, ``base_failed`` and ``junk_step`` (0 clean .. STEPS junk)."""
    body = F.coalesce(F.col(text), F.lit(""))
    counted, lined = free_name(docs, "_counted"), free_name(docs, "_lined")
    lines = F.filter(F.split(body, "\n", -1), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    df = docs.withColumns({
        counted: once(words_of(F.col(text)), lambda w: F.struct(
            F.size(w).alias("words"), F.length(F.array_join(w, "")).alias("characters"),
            _repeated_words(w).alias("repeated"))),
        lined: once(lines, lambda x: F.struct(
            F.size(x).alias("lines"), F.size(F.array_distinct(x)).alias("different"))),
    })
    n_lines = F.col(lined)["lines"]

    def number_of(characters: str) -> Column:
        rest = body
        for c in characters:  # plain byte searches, far cheaper than translate() or a pattern
            rest = F.replace(rest, F.lit(c), F.lit(""))
        return F.octet_length(body) - F.octet_length(rest)

    df = df.withColumns({
        "n_words": F.col(counted)["words"].cast("long"),
        "word_chars": F.col(counted)["characters"].cast("long"),
        "n_symbols": number_of(SYMBOLS).cast("long"),
        "n_dup_lines": (n_lines - F.col(lined)["different"]).cast("long"),
        "n_repeat_words": F.col(counted)["repeated"].cast("long"),
    })
    measured = {
        "symbols_per_word": F.col("n_symbols") / F.greatest(F.col("n_words"), F.lit(1)),
        "exclamations_per_word": number_of("!") / F.greatest(F.col("n_words"), F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / F.greatest(F.col("n_words"), F.lit(1)),
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(n_lines, F.lit(1)),
    }
    values = free_name(docs, "_values")
    df = df.withColumn(values, F.struct(*[v.alias(name) for name, v in measured.items()]))
    steps = [sum((F.col(values)[name] > c).cast("int") for c in LADDER[name]) for name in measured]
    return df.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "junk_step": F.greatest(*steps),
    }).drop(counted, lined, values)


def _log_factorial(x: Column) -> Column:
    """log(x!) by Stirling's series at x + 8, brought back by seven exact factors."""
    z = x.cast("double") + 8
    series = ((z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi)
              + 1 / (12 * z) - 1 / (360 * F.pow(z, 3)) + 1 / (1260 * F.pow(z, 5)))
    return series - sum(F.log(x + i) for i in range(1, 8))


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), exact to rounding; 1 where k is at or above the mean.

    Terms are summed downwards from k.  They shrink so fast that those more
    than twelve standard deviations away are below double precision.
    """
    log_term = (_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                + k * math.log(p) + (n - k) * math.log1p(-p))
    reach = F.least(k, F.ceil(12 * F.sqrt(n * p * (1 - p))) + 60).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(acc: Column, d: Column) -> Column:
        term = acc["term"] * (k - d + 1) / (n - k + d) * ((1 - p) / p)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    below = F.when(reach < 1, F.lit(1.0)).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.greatest(reach, F.lit(1))), start, add,
                    lambda acc: acc["total"]))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.exp(log_term) * below)


def rejection_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang",
                      key: str = "doc_id", max_false_rejection: float = MAX_FALSE_REJECTION,
                      confidence: float = CONFIDENCE) -> DataFrame:
    """Per stratum the lowest junk step that may be rejected: (stratum, cutoff, n_good, n_rejected).

    ``labels`` has ``key`` and ``quality`` (1 good, 0 bad).  Strata in which
    no cutoff passes the test are absent.
    """
    good = (labels.where(F.col("quality").isNotNull() & F.col(key).isNotNull())
            .groupBy(key).agg(F.max("quality").alias("quality")).where("quality = 1").select(key))
    judged = (measured.where(~F.col("base_failed"))
              .select(key, F.col(stratum).alias("stratum"), "junk_step").join(good, key, "left_semi"))
    counts = judged.groupBy("stratum").agg(
        F.count("*").alias("n_good"),
        F.array(*[F.sum((F.col("junk_step") >= t).cast("long")) for t in range(1, STEPS + 1)])
        .alias("rejected"))
    all_strata = Window.partitionBy(F.lit(1))
    tested = (counts.withColumn("n_strata", F.count("*").over(all_strata))
              .select("stratum", "n_good", "n_strata", F.posexplode("rejected").alias("pos", "n_rejected"))
              .withColumn("cutoff", F.col("pos") + 1)
              .withColumn("passed", binomial_cdf(F.col("n_rejected"), F.col("n_good"), max_false_rejection)
                          <= (1 - confidence) / F.col("n_strata")))
    lenient_first = Window.partitionBy("stratum").orderBy(F.desc("cutoff"))
    return (tested.withColumn("all_passed", F.min("passed").over(lenient_first)).where("all_passed")
            .groupBy("stratum").agg(F.min_by(F.struct("cutoff", "n_good", "n_rejected"), "cutoff").alias("best"))
            .select("stratum", "best.*"))


def judge_documents(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measured`` with ``kept``: passed the base rule and stands above its stratum's cutoff."""
    limits = broadcast_if_bounded(
        cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoff").alias("_cutoff")),
        STRATA_BROADCAST_ROWS)
    return (measured.join(limits, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
            .withColumn("kept", ~F.col("base_failed")
                        & (F.col("_cutoff").isNull() | (F.col("junk_step") < F.col("_cutoff"))))
            .drop("_stratum", "_cutoff"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, without its text."""
    docs = read_corpus(spark, tables_dir).select("doc_id", "lang", "text")
    measured = keep(measure_texts(docs).drop("text"), "quality")
    cutoffs = keep(rejection_cutoffs(measured, read_corpus(spark, tables_dir, "labels")), "cutoffs")
    return judge_documents(measured, cutoffs).select(
        "doc_id", *MEASURES, "base_failed", "kept", "junk_step")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules, unchanged."""
    columns = docs.columns
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
                      "doc_id", "lang", "text")
    measured = keep(measure_texts(own).drop("text"), "quality")
    cutoffs = keep(rejection_cutoffs(measured, read_corpus(spark, tables_dir, "labels")), "cutoffs")
    return judge_documents(measured, cutoffs).where("kept").select("row.*")
