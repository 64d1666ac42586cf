"""Ready-made text jobs over a folder of Parquet tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontamination,
    fill_in_middle,
    language_id,
    near_duplicates,
    personal_data,
    quality_classifier,
    quality_rules,
    source_mixing,
    token_counts,
    toxicity,
    url_filter,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every document in bytes and tokens of the 50k byte-level vocabulary below TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.token_counts(table(spark, folder, "documents"), tokenizer)


def documents_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Form counts and the keep-or-drop verdict for every document; documents labelled as good are the trusted ones."""
    trusted = table(spark, folder, "labels").where("quality = 1")
    return quality_rules.quality_rules(table(spark, folder, "documents"), trusted)


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones outside the held-out fold."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def documents_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language and language spans of every document, learned from the labels outside the held-out fold."""
    return language_id.language_predictions(table(spark, folder, "documents"))


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from two co-trained classifiers."""
    return quality_classifier.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def documents_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated or left out so that every source has the same share of the characters, in random order."""
    return source_mixing.mix_sources(table(spark, folder, "documents"))


def pages_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL, learned from the library's labelled addresses."""
    return url_filter.url_verdicts(table(spark, folder, "pages"), labelled=url_filter.labelled_table(spark))


def documents_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that give away test items of the benchmark, one row a document and item."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.personal_data(table(spark, folder, "documents"))


def documents_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of every document, as digests of the rearranged text and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(table(spark, folder, "documents"))
    rebuilt = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256")
    )
