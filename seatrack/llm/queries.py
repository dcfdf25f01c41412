"""The corpus operators applied to the tables of a folder, with production parameters.

Each function takes a session and a folder of Parquet tables and returns its whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.llm import byte_bpe
from seatrack.llm.decontaminate import find_items
from seatrack.llm.fill_middle import fill_in_middle, original_text
from seatrack.llm.hard_negatives import mine_negatives
from seatrack.llm.language_id import identify_languages
from seatrack.llm.line_dedup import drop_repeated_lines
from seatrack.llm.loss_difference import score_documents
from seatrack.llm.packing import pack, tokenize
from seatrack.llm.quality_rules import quality_verdicts
from seatrack.llm.rule_ensemble import score_quality
from seatrack.llm.simhash import simhash_groups
from seatrack.llm.url_filter import filter_urls
from seatrack.llm.window_dedup import drop_repeated_windows

#: Host, path and action of the URL rules.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
#: The tokenizer's file in the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 1
#: The file of byte-level ranks in the same folder.
RANKS = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the longest rule that fits its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return filter_urls(table(spark, folder, "pages"), rules)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(table(spark, folder, "documents"))


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many an earlier one has, and a digest of the rest."""
    result = drop_repeated_lines(table(spark, folder, "documents"))
    return result.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, also slightly edited."""
    return find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by rules learned from four fifths of the labelled ones."""
    held_out = _fold(5) == 0
    result = score_quality(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out))
    return result.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    held_out = _fold(4) == 2
    result = identify_languages(table(spark, folder, "documents"), ~held_out)
    return result.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every piece of every tokenized document in sequences of 4096 tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = tokenize(table(spark, folder, "documents"), path, END_ID)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(digests.checkpoint())


def quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    result = quality_verdicts(table(spark, folder, "documents"), table(spark, folder, "labels"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return result.select("doc_id", *names)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many lie in passages of earlier ones, and a digest of the rest."""
    result = drop_repeated_windows(table(spark, folder, "documents"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much better a model of good, harmless documents predicts each document than one of all."""
    good = table(spark, folder, "labels").where("quality = 1 AND toxic = 0")
    return score_documents(table(spark, folder, "documents"), good)


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding. The labels of every seventh are moved on by one, as
    wrong labels would be."""
    rows = table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(rows.withColumn("label", label), F.col("vec_id") % 50 == 0)


def fill_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's text for filling in the middle, and of the text rebuilt from it."""
    result = fill_in_middle(table(spark, folder, "documents"))
    restored = original_text(F.col("output"), F.col("form"))
    return result.select(
        "doc_id",
        "n",
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def byte_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids, and of the text decoded from them."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)
    result = byte_bpe.encode(table(spark, folder, "documents"), ranks, decoded="decoded")
    return result.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
