"""Emit a row a counted number of times without building one huge array.

A row that must appear ``n`` times is first split into chunks of at most
``chunk_rows`` copies and each chunk is then exploded, so a row with a very
large multiplicity never materialises more than one chunk at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 65_536


def replicate_rows(df: DataFrame, count_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each row of ``df`` repeated ``count_col`` times (rows with a count <= 0 vanish).

    ``count_col`` is dropped from the output.
    """
    keep = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    chunks = F.sequence(F.lit(0), F.ceil(n / F.lit(chunk_rows)).cast("long") - 1)
    split = (df.where(n > 0)
             .select(*keep, n.alias("_n"), F.explode(chunks).alias("_chunk")))
    size = F.least(F.lit(chunk_rows).cast("long"),
                   F.col("_n") - F.col("_chunk") * F.lit(chunk_rows))
    copies = F.array_repeat(F.lit(True), size.cast("int"))
    return split.select(*keep, F.explode(copies).alias("_copy")).drop("_copy")
