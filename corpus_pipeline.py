"""From raw documents to training sequences.

Toxic documents go, then thin, repetitive and boilerplate ones. What is left
loses the lines that its source repeats, keeps one document of each group of
near copies, and is packed into sequences. Each stage is written as Parquet and
read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm import lines, packing, quality, simhash, toxicity
from gleaner.llm.common import read
from gleaner.llm.tokenizer_files import tokenizer_file
from gleaner.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.without_toxic(docs, read(spark, folder, "labels"))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.passing(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    cleaned = lines.without_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.one_of_each(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.packed(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
