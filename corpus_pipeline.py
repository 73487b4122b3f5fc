"""From raw documents to balanced shards of training text.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps.
Its result must be written before the next stage begins, which then deletes the
working tables of the stage before: disk is needed for one stage at a time.
``run`` writes every stage's result to the shared work folder and starts the
next one from there, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.fair_mixture import mix_documents
from tidemark.llm.kd_shards import shard_documents
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.quality_thresholds import keep_good_documents
from tidemark.llm.tables import collect_kept, keep, read_corpus, remove_kept

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Folders of the working tables of the stage that ran last.
_working: list[str] = []


def _after_cleaning(stage: Stage) -> Stage:
    """``stage``, first deleting what the stage before it has left."""
    @wraps(stage)
    def clean_and_run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        remove_kept(spark, _working)
        with collect_kept() as made:
            kept = stage(spark, docs, tables_dir)
        _working.extend(made)
        return kept

    return clean_and_run


STAGES = [
    ("quality rules", _after_cleaning(keep_good_documents)),
    ("near duplicates", _after_cleaning(drop_near_duplicates)),
    ("benchmark decontamination", _after_cleaning(drop_contaminated)),
    ("source mixture", _after_cleaning(mix_documents)),
    ("shards", _after_cleaning(shard_documents)),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``tables_dir``."""
    docs = read_corpus(spark, tables_dir)
    read: list[str] = []
    for name, stage in STAGES:
        with collect_kept() as made:
            docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        remove_kept(spark, read)  # the result that this stage has read
        read = made
    remove_kept(spark, _working)
    return docs
