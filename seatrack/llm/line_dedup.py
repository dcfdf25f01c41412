"""Drop lines that an earlier document already has, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatrack.session import new_work_dir

SPACES = " \t\n\x0b\f\r"
#: A line that makes up this share of all lines is handled apart, so there are at most 1,000.
HOT_SHARE = 0.001
#: Rows of the sample that finds them; a missed one costs time, not a result.
SAMPLED_ROWS = 1_000_000


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(SPACES)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def repeated_lines(
    docs: DataFrame, min_chars: int = 10, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Bitmaps of the lines to drop: ``doc_id``, ``dropped`` (map of word number to 64 bits).

    A line whose key has at least ``min_chars`` code points is dropped unless no document with
    a smaller id has the key. Bit ``n % 64`` of word ``n // 64`` stands for line n; words
    without a dropped line and documents that keep all lines are left out, so the result stays
    small. Null texts are one empty line. Lines of documents without an id are never dropped
    and drop no others. Rows that share an id count as one document and share a bitmap.

    The texts are read once, into a table of 128-bit key hashes. These are range-partitioned
    and sorted by document and position, and one pass over each partition knows a key's first
    document. A very frequent key is not sorted: its first document is an aggregate, which is
    broadcast to its lines.
    """
    line = F.posexplode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("position", "line")
    keys = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), line)
    keys = keys.select("doc_id", "position", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    path = new_work_dir(docs.sparkSession, "line-keys")
    keys.select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "position"
    ).write.parquet(path)
    lines = docs.sparkSession.read.parquet(path)

    total = lines.count()
    share = min(1.0, SAMPLED_ROWS / max(total, 1))
    hot = (
        lines.sample(share, seed=7)
        .groupBy("h1")
        .count()
        .where(F.col("count") > max(100, HOT_SHARE * share * total))
        .select("h1")
    )
    hot = [row.h1 for row in hot.collect()]

    ordered = (
        lines.where(~F.col("h1").isin(hot)).repartitionByRange("h1", "h2").sortWithinPartitions("h1", "h2", "doc_id", "position")
    )
    so_far = Window.partitionBy("h1", "h2").orderBy("doc_id", "position").rowsBetween(Window.unboundedPreceding, 0)
    dropped = ordered.withColumn("first_doc", F.first("doc_id").over(so_far))
    if hot:
        frequent = lines.where(F.col("h1").isin(hot))
        first = frequent.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_doc"))
        dropped = dropped.unionByName(frequent.join(F.broadcast(first), ["h1", "h2"]))
    word = F.floor(F.col("position") / 64).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("position") % 64)
    return (
        dropped.where("doc_id != first_doc")
        .groupBy("doc_id", word.alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 10, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` without lines that a document with a smaller id has (see :func:`repeated_lines`).

    Returns the columns of ``docs``, the text joined from its kept lines, and ``n_lines`` and
    ``n_dropped``. A null text becomes an empty one; columns of ``docs`` with these names are
    replaced.
    """
    bitmaps = repeated_lines(docs, min_chars, doc_id, text).select(
        F.col("doc_id").alias("__bitmap_doc"), F.col("dropped").alias("__dropped")
    )
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = docs.join(bitmaps, docs[doc_id] == bitmaps["__bitmap_doc"], "left")
    lines = F.split(F.coalesce(docs[text], F.lit("")), "\n")

    def kept(_: Column, position: Column) -> Column:
        word = F.element_at("__dropped", F.floor(position / 64).cast("int"))
        return F.coalesce(F.call_function("getbit", word, position % 64) == 0, F.lit(True))

    lost = F.expr("aggregate(map_values(__dropped), 0L, (n, bits) -> n + bit_count(bits))")
    value = F.when(F.col("__dropped").isNull(), F.coalesce(docs[text], F.lit(""))).otherwise(
        F.array_join(F.filter(lines, kept), "\n")
    )
    return joined.select(
        *[value.alias(c) if c == text else docs[c] for c in columns],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(lost, F.lit(0)).cast("long").alias("n_dropped"),
    )
