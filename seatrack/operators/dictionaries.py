"""Name dictionaries: ship types, types of mobile and navigational statuses.

Each dictionary maps a name to a numeric id. Stored rows never change; a load adds one row per
name it has not stored yet. Names compare exactly (case and blanks count) and NULL is no name.
New ids exceed every stored id and follow the order in which names first appear: by first
batch, then by name. Loading batches one by one or all together gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrack.schema import DICTIONARIES


def first_batches(cleaned: DataFrame) -> DataFrame:
    """Each (dictionary, name) with the earliest batch whose cleaned rows carry it.

    The three name columns are stacked with one ``explode``, so one aggregation serves all dictionaries.
    The first chunk of each file is a plain number, which Spark finds by hashing: a task holds one
    row a name and file, not its reports. Only those few rows are sorted for the first file.
    """
    names = [F.struct(F.lit(d).alias("dictionary"), F.col(c).alias("name")) for d, c in DICTIONARIES.items()]
    stacked = cleaned.select("file_name", "chunk", F.explode(F.array(*names)).alias("entry"))
    by_file = (
        stacked.select("entry.dictionary", "entry.name", "file_name", "chunk")
        .where(F.col("name").isNotNull())
        .groupBy("dictionary", "name", "file_name")
        .agg(F.min("chunk").alias("chunk"))
    )
    first = F.min(F.struct("file_name", "chunk")).alias("first")
    return by_file.groupBy("dictionary", "name").agg(first).select("dictionary", "name", "first.file_name", "first.chunk")


def dictionary_additions(cleaned: DataFrame, stored: DataFrame) -> DataFrame:
    """Names a load adds: dictionary, name, file_name, chunk of their first batch.

    ``stored`` holds (dictionary, id, name) rows of all three dictionaries.
    """
    known = stored.where(F.col("name").isNotNull()).select("dictionary", "name")
    return first_batches(cleaned).join(known, ["dictionary", "name"], "left_anti")


def assign_ids(additions: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids for new names: after the dictionary's stored maximum, by first batch, then name.

    Ranks are taken per (dictionary, batch) and offset by the number of new names in earlier
    batches, so no window ever spans the whole dictionary; only the per-batch counts (one row
    per batch) are ordered together.
    """
    base = stored.groupBy("dictionary").agg(F.max("id").alias("base"))
    counts = additions.groupBy("dictionary", "file_name", "chunk").agg(F.count(F.lit(1)).alias("n"))
    before = (
        Window.partitionBy("dictionary")
        .orderBy("file_name", "chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = (
        counts.join(base, "dictionary", "left")
        .withColumn(
            "start",
            F.coalesce(F.col("base"), F.lit(0)) + F.coalesce(F.sum("n").over(before), F.lit(0)),
        )
        .select("dictionary", "file_name", "chunk", "start")
    )
    rank = F.row_number().over(
        Window.partitionBy("dictionary", "file_name", "chunk").orderBy("name")
    )
    return (
        additions.withColumn("rank", rank)
        .join(starts, ["dictionary", "file_name", "chunk"])
        .select(
            "dictionary",
            (F.col("start") + F.col("rank")).cast("long").alias("id"),
            "name",
            "file_name",
            "chunk",
        )
    )


def new_entries(cleaned: DataFrame, stored: DataFrame) -> DataFrame:
    """dictionary, id, name, file_name, chunk of every name the load adds, with its new id."""
    return assign_ids(dictionary_additions(cleaned, stored), stored)


def dictionary_table(stored: DataFrame, entries: DataFrame, dictionary: str) -> DataFrame:
    """One dictionary after the load: its stored rows unchanged plus its new entries."""
    old = stored.where(F.col("dictionary") == dictionary).select("id", "name")
    new = entries.where(F.col("dictionary") == dictionary).select("id", "name")
    return old.unionByName(new)


def all_dictionaries(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """dictionary, id, name of all three dictionaries after the load."""
    return stored.select("dictionary", "id", "name").unionByName(
        entries.select("dictionary", "id", "name")
    )


def encode(
    df: DataFrame, name_col: str, dictionaries: DataFrame, dictionary: str, id_col: str
) -> DataFrame:
    """Adds ``id_col``, the id the dictionary gives ``name_col``; NULL for NULL or unknown."""
    ids = dictionaries.where(
        (F.col("dictionary") == dictionary) & F.col("name").isNotNull()
    ).select(F.col("name").alias(f"_{id_col}_name"), F.col("id").alias(id_col))
    return df.join(ids, df[name_col] == ids[f"_{id_col}_name"], "left").drop(f"_{id_col}_name")
