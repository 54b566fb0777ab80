"""The corpus pipeline: from raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. `folder`
holds the tables, of which the first two stages read the quality labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.llm import decision_list, packing, quality_model, simhash, substring
from skysift.llm.queries import tokenizer_file
from skysift.llm.text import documents, quality_labels, small_batches, stored_statistics, with_statistics
from skysift.plans.common import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the base limits or match a learned rule."""
    small_batches(spark)
    rules = decision_list.fit_rules(*stored_statistics(docs), quality_labels(spark, folder))
    measured, name = with_statistics(docs)

    def count(column: str):
        return F.col(f"{name}.{column}")

    rejected = decision_list.base_failed(count) | decision_list.rejecting_rule(rules, count).isNotNull()
    return measured.filter(~rejected).select(*docs.columns)


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the classifier scores below one half."""
    small_batches(spark)
    model = quality_model.fit_quality_model(*stored_statistics(docs), quality_labels(spark, folder))
    measured, name = with_statistics(docs)
    return measured.filter(quality_model.quality_score(model, name) >= 0.5).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints link at two bits or fewer."""
    small_batches(spark)
    return simhash.keep_first_of_each(docs, shingle=3, distance=2)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts out passages of 50 or more words that an earlier document has; `n_chars` follows the text."""
    small_batches(spark)
    cut = substring.remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into sequences of 2048 tokens."""
    small_batches(spark)
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of `folder` and returns the packed pieces."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
