"""Clean a corpus of documents and mix its sources, stage by stage.

Each stage takes the documents that the one before it kept, read back from Parquet, and every decision takes
effect at once: rejected documents are gone and removed passages are cut out of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from llm import common, decontamination, near_duplicates, passage_dedup, quality_rules, source_mix

STAGES = [
    ("quality rules", quality_rules.keep_sound),
    ("near duplicates", near_duplicates.one_of_each),
    ("repeated passages", passage_dedup.without_passages),
    ("benchmark decontamination", decontamination.without_leaks),
    ("source mix", source_mix.mixed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns what the mix takes, with its ``copies``."""
    docs = common.read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = common.stored(stage(spark, docs, data_dir))
    return docs
