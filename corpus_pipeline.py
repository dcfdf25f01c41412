"""From crawled documents to packed training sequences.

Each stage reads what the one before it kept. All but the last return the columns of the
documents table; the last one returns the token ids of every piece and its place in the training
sequences.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.llm import quality_rules
from seatrack.llm.decontaminate import drop_contaminated
from seatrack.llm.line_dedup import drop_repeated_lines
from seatrack.llm.packing import pack, tokenize
from seatrack.llm.queries import END_ID, TOKENIZER, table
from seatrack.llm.simhash import simhash_groups
from seatrack.session import new_work_dir

#: Column that tells all rows of a stage's input apart: ids may be null or repeated.
ROW = "__row"
#: Up to so many rows that a stage drops are sent to every task; more are joined by a shuffle.
SENT_ROWS = 2_000_000


def with_row_key(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with each row's file and place in it. What doesn't come straight from files is stored first."""
    key = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    try:
        return docs.withColumn(ROW, key)
    except AnalysisException:
        path = new_work_dir(spark, "rows")
        docs.write.parquet(path)
        return spark.read.parquet(path).withColumn(ROW, key)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. A null text fails them; repeated rows share a verdict, and
    an empty table stays empty."""
    return quality_rules.keep_good(docs, table(spark, sf_dir, "labels"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines of earlier ones; ``n_chars`` follows the text.

    Documents without an id keep all lines, those that share an id count as one, a null text
    becomes an empty one, and an empty table stays empty.
    """
    result = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; one without an id stays only
    where no other has one. One of several equal rows stays, texts without words are copies of
    each other, and an empty table stays empty."""
    rows = with_row_key(spark, docs)
    numbered = rows.select("text", F.struct("doc_id", ROW).alias("who"), F.monotonically_increasing_id().alias("number"))
    groups = simhash_groups(numbered, doc_id="number", carried=["who"]).select("component_id", "who").checkpoint()
    order = F.struct(F.col("who.doc_id").isNull(), "who")
    first = groups.groupBy("component_id").agg(F.min(order).alias("first")).select("component_id", "first.who")
    dropped = groups.select("component_id", "who").join(first.withColumnRenamed("who", "first"), "component_id")
    dropped = dropped.where("who != first AND who IS NOT NULL").select(f"who.{ROW}").checkpoint()
    if dropped.count() <= SENT_ROWS:
        dropped = F.broadcast(dropped)
    return rows.join(dropped, ROW, "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, whatever their ids. Null texts hold none, repeated rows
    are all kept or dropped, and an empty table stays empty."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece and its place in sequences of 4096 tokens. A null text is the id that
    ends a document alone, repeated rows are packed one by one, and an empty table gives no pieces."""
    path = new_work_dir(spark, "tokens")
    pieces = tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    pieces.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    pieces = spark.read.parquet(path)
    return pack(pieces.drop("ids")).join(pieces.select(ROW, "ids"), ROW).drop(ROW)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each result is written as Parquet and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
