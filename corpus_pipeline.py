"""From raw documents to training tokens.

Documents of poor quality go first, then exact and near copies; the rest is
mixed to target shares of its sources and encoded.  Each stage is written as
Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import byte_bpe, exact_dedup, mixing, near_dedup, quality
from tessera.llm.jobs import tokenizer_file
from tessera.session import read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs, quality.fit(docs, read_table(spark, folder, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_repeats(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """In training order; a document that the mix repeats has several rows."""
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return byte_bpe.encode_and_decode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), with_ids=True)


STAGES = [
    ("quality", good_documents),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("mix", mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
