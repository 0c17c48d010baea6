"""From raw documents to training ids, in stages that each work on what the last kept.

``STAGES`` names them in order. Each takes the session, the documents so far and
the folder of the raw tables. Results are written as Parquet between stages, so a
lost executor costs one stage's work at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopfloor.llm.byte_bpe import encode_documents
from shopfloor.llm.documents import read_documents
from shopfloor.llm.exact_dedup import drop_exact_copies
from shopfloor.llm.language_id import keep_identified
from shopfloor.llm.mixing import mixed_documents
from shopfloor.llm.simhash import drop_near_duplicates
from shopfloor.sources.sinks import workspace_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in."""
    return keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, by 3-word shingles and 2 bits."""
    return drop_near_duplicates(docs, shingle=3, k=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table. Each call writes its own new folder."""
    docs, folder = read_documents(spark, sf_dir), workspace_dir(spark, "pipeline", uuid.uuid4().hex)
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
