"""Embeddings as whole numbers, so that sums and products of them are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import keep

STEPS = 64
# Entries beyond this are held there: products summed over 2,048 dimensions still fit 64 bits.
LARGEST = 2**26


def whole_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """A written table of row (unique), vec_id and ``x``: each entry times 64, rounded down.

    Vectors that are null or hold a null, infinite or undefined entry are left
    out.  Shorter vectors are filled up with zeros to the longest one's length.
    """
    usable = embeddings.select("vec_id", F.col(column).alias("e")).where(
        F.forall("e", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    length = usable.agg(F.max(F.size("e"))).first()[0] or 0
    steps = F.transform("e", lambda c: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(
        F.lit(float(LARGEST)), c.cast("double") * STEPS))).cast("int"))
    filled = F.slice(F.concat(steps, F.array_repeat(F.lit(0), F.lit(length))), 1, length)
    return keep(usable.select(F.monotonically_increasing_id().alias("row"), "vec_id", filled.alias("x")), "vectors")
