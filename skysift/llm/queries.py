"""Corpus jobs over a folder of tables: each takes a session and the folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.llm import (byte_bpe, decision_list, jaccard, katz, language, packing, phrases, quality_model, sharding, simhash,
                         substring, winnowing)
from skysift.llm.text import documents, fold, quality_labels, stored_statistics


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "sequence_length")


def winnowed_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each, with their likeness."""
    return winnowing.compare_with_edits(documents(spark, folder))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids of every document and of the bytes that they decode to."""
    decoded = byte_bpe.encode_documents(documents(spark, folder), tokenizer_file("byte_bpe_multi_50k.tiktoken"), decoded=True)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint over three-word shingles and its near-duplicate group (2 bits)."""
    groups = simhash.near_duplicates(documents(spark, folder), shingle=3, distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight contiguous shards of near-equal bytes."""
    return sharding.shard_by_size(documents(spark, folder), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document; a third of the documents is held out from learning."""
    measured, name = stored_statistics(documents(spark, folder))
    model = quality_model.fit_quality_model(measured.filter(fold(3) != 1), name, quality_labels(spark, folder))
    scored = measured.select("doc_id", (fold(3) == 1).alias("held_out"), quality_model.quality_score(model, name).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts for every document, and whether the base limits and the learned rules keep it."""
    measured, name = stored_statistics(documents(spark, folder))
    rules = decision_list.fit_rules(measured, name, quality_labels(spark, folder))
    counts = measured.select("doc_id", f"{name}.*")
    rule = decision_list.rejecting_rule(rules)
    return counts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         decision_list.base_failed().alias("base_failed"),
                         (~decision_list.base_failed() & rule.isNull()).alias("kept"), rule.alias("rule"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    docs = documents(spark, folder)
    model = language.learn_languages(docs.filter(fold(4) != 2))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "found.lang_pred", "found.score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 or more words that repeats one of an earlier document."""
    return substring.repeated_passages(documents(spark, folder))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every text under a backoff model; a fifth of the documents is held out from learning."""
    scored = katz.score_documents(documents(spark, folder), fold(5) != 1)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by nine tenths or more."""
    return jaccard.similar_sets(documents(spark, folder), shingle=3, percent=90)


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most, of those that occur 100 times or more."""
    return phrases.collocations(documents(spark, folder), least=100, top=2000, share=100)
