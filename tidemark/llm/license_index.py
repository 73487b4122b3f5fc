"""Find licence notices in texts with a positional index of rare licence words.

The index holds, for every word of the notices below that is not everyday
English, the licence and the word's position.  Documents with the mandatory
phrase of a notice look up all their indexed words; a word weighs more the
fewer documents of the corpus hold it.  Index entries that put the notice's
phrase at the same place of the document support each other; a licence is
named when they carry enough of its notice's weight.  Where a notice's phrase
stands, the words around it tell the licence's version or variant; a family
such as "gpl" is named alone only in documents that name no version of it.
Fixed phrases that name a licence by themselves are found besides.

Defined results: null and empty text has no words, no labels and score 0;
repeated documents get equal rows; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import keep, once, read_corpus

# Everything in ASCII but digits and letters separates words.
NOT_A_WORD = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"

# A place where these words follow each other names the licence.
NAMING_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# (Licence family, words of its customary notice, phrase that must occur.)
NOTICES = [
    ("agpl", "licensed under the gnu affero general public license version 3", "gnu affero general public license"),
    ("apache", "licensed under the apache license version 2 0 you may not use this file except "
               "in compliance with the license", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met", "redistribution and use in source"),
    *[("cc", f"this work is licensed under a creative commons attribution {variant}4 0 international license",
       "creative commons attribution")
      for variant in ("", "noncommercial ", "sharealike ", "noderivatives ", "noncommercial sharealike ",
                      "noncommercial noderivatives ")],
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or "
            "without fee is hereby granted", "permission to use copy modify"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files", "permission is hereby granted free of charge"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0",
            "mozilla public license"),
    ("mpl", "the contents of this file are subject to the mozilla public license version 1 1", "mozilla public license"),
    *[(family, f"redistribute it and or modify it under the terms of the {name} as published by the free software "
               "foundation either version 2 of the license", name)
      for family, name in (("agpl", "gnu affero general public license"), ("gpl", "gnu general public license"),
                           ("lgpl", "gnu lesser general public license"))],
]
# Families whose versions are different licences, and how the version stands around the phrase, here "|".
VERSIONED = ("agpl", "apache", "gpl", "mpl")
VERSION = ("version ([1-9])( [0-9]+)? of the [|]|[|] (?:a?gpl ?)?(?:as published by the free software foundation )?"
           "(?:either )?(?:version |v ?)?([1-9])\\b")
# What follows "creative commons attribution" in its variants.
VARIANTS = {"nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv[a-z]*"}
# Words of the notices that ordinary prose is full of; they are not indexed.
EVERYDAY = set("a and any are for in is it may met not of on or that the this to use with without you "
               "work person version following free purpose source copy file form terms 0 1 2 3 4 v by either".split())

MIN_SUPPORT = 0.6


def _index() -> list[tuple[str, int, int]]:
    """(word, number of the notice, position from its phrase) for the indexed words of all notices."""
    return [(word, number, at - len(notice.split(phrase)[0].split())) for number, (_, notice, phrase) in enumerate(NOTICES)
            for at, word in enumerate(notice.split()) if word not in EVERYDAY]


def _starts(words: Column, phrase: str, label: str) -> Column:
    """Positions at which the words of ``phrase`` follow each other, with ``label``."""
    wanted = phrase.split()
    all_words = F.array(*[F.lit(w) for w in wanted])
    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: (words[i] == wanted[0])
                      & (F.slice(words, i + 1, len(wanted)) == all_words))
    return F.transform(places, lambda i: F.struct(F.lit(label).alias("label"), i.alias("at")))


def _keyed(words: Column, family: str, phrase: str) -> Column:
    """Where ``phrase`` stands, and the licence that the words around it tell."""
    length = len(phrase.split())

    def name(around: Column) -> Column:
        if family in VERSIONED:
            version = F.concat(F.regexp_extract(around, VERSION, 1), F.regexp_extract(around, VERSION, 3))
            return F.concat_ws("-", F.lit(family), F.nullif(version, F.lit("")))
        if family == "cc":
            others = "|".join(VARIANTS.values())
            return F.concat_ws("-", F.lit("cc-by"), *[
                F.when(around.rlike(f"[|] (({others}) )*{variant}\\b"), short) for short, variant in VARIANTS.items()])
        return F.lit(family)

    def place(at: Column) -> Column:
        first = F.greatest(at - 4, F.lit(1))
        around = F.concat_ws(" ", F.slice(words, first, at + 1 - first), F.lit("|"), F.slice(words, at + 1 + length, 12))
        return F.struct(F.lit(family).alias("family"), at.alias("at"), name(around).alias("label"))

    return F.transform(_starts(words, phrase, family), lambda x: place(x["at"]))


def look_up_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``found``: word count, naming phrases, key phrases and indexed words with positions."""
    keys = {phrase: family for family, _, phrase in NOTICES}
    indexed = F.array(*[F.lit(w) for w in sorted({w for w, *_ in _index()})])
    none_placed = F.array().cast("array<struct<label:string,at:int>>")
    none_keyed = F.array().cast("array<struct<family:string,at:int,label:string>>")
    none_worded = F.array().cast("array<struct<word:string,at:int>>")

    def describe(words: Column) -> Column:
        return once(F.array_intersect(words, indexed), lambda own: F.struct(
            F.size(words).cast("long").alias("n_words"),
            once(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")), lambda line: F.struct(
                F.concat(*[F.when(line.contains(f" {phrase} "), _starts(words, phrase, label))
                           .otherwise(none_placed) for phrase, label in NAMING_PHRASES.items()]).alias("named"),
                F.when(F.size(own) > 0, F.concat(*[
                    F.when(line.contains(f" {phrase} "), _keyed(words, family, phrase)).otherwise(none_keyed)
                    for phrase, family in keys.items()])).otherwise(none_keyed).alias("keyed"))).alias("line"),
            F.when(F.size(own) > 0, F.filter(
                F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                lambda x: F.array_contains(own, x["word"]))).otherwise(none_worded).alias("indexed")))

    # Lower-casing other letters than A-Z changes neither the word bounds nor any phrase above.
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), NOT_A_WORD, -1), "")
    return docs.withColumn("found", once(words, describe))


def supported_labels(looked_up: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Per ``row`` the licences whose notice its words support: (row, notices, support)."""
    spark = looked_up.sparkSession
    n_docs = looked_up.count()
    # One row per word of the notices.
    holders = dict(looked_up.select(F.explode(F.array_distinct(F.col("found.indexed.word"))).alias("word"))
                   .groupBy("word").count().collect())
    idf = {word: math.log((n_docs + 2) / (holders.get(word, 0) + 1)) for word, *_ in _index()}
    full = [sum(idf[w] for w, other, _ in _index() if other == number) for number in range(len(NOTICES))]
    index = F.broadcast(spark.createDataFrame(
        [(w, number, NOTICES[number][0], at, idf[w] / full[number]) for w, number, at in _index()],
        "word string, notice int, family string, position int, share double"))
    keyed = looked_up.where(F.size("found.line.keyed") > 0)
    placed = (keyed.select("row", F.array_distinct("found.line.keyed.family").alias("families"),
                           F.explode("found.indexed").alias("hit"))
              .select("row", "families", "hit.word", "hit.at"))
    supported = (placed.join(index, "word").where(F.array_contains("families", F.col("family")))
                 .groupBy("row", "family", "notice", (F.col("at") - F.col("position")).alias("at"))
                 .agg(F.sum("share").alias("support"))
                 .where(F.col("support") >= min_support))
    told = keyed.select("row", F.inline("found.line.keyed"))
    return (supported.join(told, ["row", "family", "at"], "left")
            .groupBy("row").agg(F.collect_set(F.coalesce("label", "family")).alias("notices"),
                                F.max("support").alias("support")))


def _without_told_families(labels: Column) -> Column:
    """``labels`` without families of which a version or variant is among them."""
    families = F.array(*[F.lit(f) for f in sorted({family for family, *_ in NOTICES})])
    return F.filter(labels, lambda x: ~(F.array_contains(families, x) & F.exists(
        labels, lambda other: other.startswith(F.concat(x, F.lit("-"))))))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document and how surely."""
    docs = read_corpus(spark, tables_dir).select("doc_id", "text")
    looked_up = keep(look_up_words(docs).select(
        "doc_id", "found", F.monotonically_increasing_id().alias("row")), "licenses")
    named = F.col("found.line.named")
    joined = looked_up.join(supported_labels(looked_up), "row", "left")
    labels = F.concat(named["label"], F.coalesce(F.col("notices"), F.array().cast("array<string>")))
    return joined.select(
        "doc_id", F.col("found.n_words").alias("n_words"), F.size(named).cast("long").alias("n_base"),
        F.array_min(named["at"]).cast("long").alias("first_word"),
        F.array_max(named["at"]).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named["label"])), ",").alias("base_labels"),
        F.array_join(F.array_sort(_without_told_families(F.array_distinct(labels))), ",").alias("labels"),
        F.when(F.size(named) > 0, 1.0).otherwise(F.least(F.lit(1.0), F.coalesce("support", F.lit(0.0)))).alias("score"))
