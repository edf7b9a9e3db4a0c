"""Corpus jobs over a folder of tables: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import (byte_bpe, exact_dedup, html_text, licenses, mixing, near_dedup, neighbours, quality, substring_dedup,
                         token_counts, whitening, winnowing)
from tessera.session import read_table


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document with a model trained on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return quality.score(docs, quality.fit(docs, read_table(spark, folder, "labels")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents that share at least 85 % of their word shingles."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), percent=85)


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints every document and an edited version of it."""
    return winnowing.edit_fingerprints(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract(read_table(spark, folder, "pages"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of earlier ones."""
    return substring_dedup.remove_repeats(read_table(spark, folder, "documents"), with_text=False)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document announces."""
    return licenses.license_scan(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mixes the documents for training: the words taken of each, and where in the run."""
    return mixing.mixed_words(read_table(spark, folder, "documents").select("doc_id", "text", "source"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents whose texts are equal up to white space."""
    return exact_dedup.exact_groups(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.search(vectors, vectors.vec_id % 20 == 0, k=20)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in 32 uncorrelated components of unit variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document and decodes its ids, with digests of both."""
    return byte_bpe.encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
