"""Prepares a text corpus for training: drops poor documents, near duplicates and leaked test items, masks personal data, and mixes the sources.

Each stage takes the session, the documents that its predecessor kept and the folder with the other
tables. ``run`` applies all of them to the folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.near_duplicates import keep_one
from tidemark.llm.personal_data import mask_personal_data
from tidemark.llm.quality_classifier import keep_good
from tidemark.llm.source_mixing import mix_sources
from tidemark.session import run_folder


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the co-trained quality classifier rejects."""
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: shingles of three words, at most three differing bits."""
    return keep_one(docs, shingle=3, bits=3)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that give away items of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data inside the texts."""
    return mask_personal_data(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that all sources weigh the same, in random order."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", quality),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is stored below the checkpoint folder, so a lost executor costs one stage at most."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        place = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(place)
        docs = spark.read.parquet(place)
    return docs
