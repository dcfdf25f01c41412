"""Quality rules whose cutoffs bound how many good documents they reject.

Everything runs as DataFrame functions; only counts per stratum reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

#: Shares above which the rules may reject a document, from lenient to strict. They are fixed
#: beforehand and the same for all rules, so the labelled documents only test them.
CUTOFFS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01)

#: :func:`keep_good` sends the ids of up to so many labelled good documents to every task; more are joined
#: by a shuffle.
LABELLED = 1_000_000

#: The rules: a share of each document by the statistics of :func:`text_statistics`.
RULES = {
    "symbols": "n_symbols / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "capitals": "n_capitals / word_chars",
    "exclamations": "n_exclamations / n_words",
}


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts of a whole text by name, each 0 for a null text.

    ``n_repeat_words`` counts the words in three-word windows that occur at least twice in the
    text. The windows' hashes are sorted with their positions, so its cost stays near-linear
    in very long texts.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": (F.length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _let(words, _repeat_words).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
        "n_exclamations": F.regexp_count(text, F.lit("!")).cast("long"),
    }


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, although ``use`` names it often."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeat_words(words: Column) -> Column:
    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(3))).alias("hash"), i.alias("at"))

    def repeated(windows: Column) -> Column:
        def beside(x: Column, k: Column) -> Column:
            return F.coalesce(
                (x["hash"] == F.get(windows, k - 1)["hash"]) | (x["hash"] == F.get(windows, k + 1)["hash"]),
                x["hash"] == F.get(windows, k - 1)["hash"],
                x["hash"] == F.get(windows, k + 1)["hash"],
                F.lit(False),
            )

        return F.array_sort(F.transform(F.filter(windows, beside), lambda x: x["at"]))

    windows = F.when(
        F.size(words) > 3, F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window))
    )
    # A window adds the words that the repeated one before it doesn't cover.
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    covered = F.aggregate(
        _let(windows, repeated),
        start,
        lambda sum_, at: F.struct((sum_["n"] + F.least(F.lit(3), at - sum_["last"])).alias("n"), at.alias("last")),
        lambda sum_: sum_["n"],
    )
    return F.coalesce(covered, F.lit(0))


def base_failed() -> Column:
    """Too short, or over half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def share(rule: str) -> Column:
    """A rule's share of a document; 0 where there is nothing to take a share of."""
    top, bottom = RULES[rule].split(" / ")
    return F.when(F.col(bottom) > 0, F.col(top) / F.col(bottom)).otherwise(0.0)


def tail(successes: int, trials: int, rate: float) -> float:
    """Probability of at most ``successes`` in ``trials`` of a binomial with ``rate``."""
    failures = trials - successes
    choices = math.lgamma(trials + 1) - math.lgamma(successes + 1) - math.lgamma(failures + 1)
    term, total = math.exp(choices + successes * math.log(rate) + failures * math.log1p(-rate)), 0.0
    for k in range(successes, -1, -1):
        total += term
        term *= k * (1 - rate) / ((trials - k + 1) * rate)
        if term < total * 1e-17:
            break
    return total


@dataclass
class Cutoffs:
    """The share above which any rule rejects a document: of each stratum with a test of its own,
    and of all other documents. None rejects nothing."""

    own: dict[str, float | None]
    others: float | None


def safe_cutoffs(labelled: DataFrame, stratum: str, max_rejected: float = 0.01, error: float = 0.05) -> Cutoffs:
    """For each stratum, the strictest cutoff that is proven safe.

    ``labelled`` has the statistics of good documents and their ``stratum``. A cutoff is safe if
    the hypothesis that the rules together reject over ``max_rejected`` of a stratum's good
    documents fails an exact binomial test. The tests of a stratum go from lenient to strict and
    end at the first that doesn't succeed; between strata the error is divided by their number.
    All statements hold together with probability 1 - ``error``. Strata with too few good
    documents to prove anything, and those without a name, are tested as one, whose cutoff also
    holds for strata without labels. It rejects nothing if they are too few even together.
    """
    over = [
        F.count_if(F.greatest(*map(share, RULES)) > cutoff).alias(f"over {k}") for k, cutoff in enumerate(CUTOFFS)
    ]
    counted = labelled.groupBy(stratum).agg(F.count("*").alias("good"), *over).collect()
    allowed = error / max(1, len(counted))

    def strictest(rows: list[Row]) -> float | None:
        good, safe = sum(row["good"] for row in rows), None
        for k, cutoff in enumerate(CUTOFFS):
            if tail(sum(row[f"over {k}"] for row in rows), good, max_rejected) > allowed:
                break
            safe = cutoff
        return safe

    large = [row for row in counted if row[stratum] is not None and tail(0, row["good"], max_rejected) <= allowed]
    others = [row for row in counted if row not in large]
    return Cutoffs({row[stratum]: strictest([row]) for row in large}, strictest(others))


def judge(statistics: DataFrame, cutoffs: Cutoffs, stratum: str) -> DataFrame:
    """``statistics`` with ``base_failed`` and ``kept``: no rule's share is above the cutoff."""
    highest, other, rejected = F.greatest(*map(share, RULES)), F.lit(True), F.lit(False)
    for value, cutoff in cutoffs.own.items():
        here = F.col(stratum).eqNullSafe(F.lit(value))
        other &= ~here
        if cutoff is not None:
            rejected |= here & (highest > cutoff)
    if cutoffs.others is not None:
        rejected |= other & (highest > cutoffs.others)
    return statistics.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected)


def quality_verdicts(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_rejected: float = 0.01,
    doc_id: str = "doc_id",
    text: str = "text",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Statistics and verdict of every document: ``doc_id``, the ``carried`` columns, the stratum,
    the counts of :func:`text_statistics`, ``base_failed`` and ``kept``.

    ``labels`` (``doc_id``, ``quality``) marks good documents with 1; they set the cutoffs for
    each value of ``docs``' column ``stratum``; small strata and null share one. A null text has
    no words and fails, repeated rows are judged alike, and without labels only the base rules
    decide. The texts are read once, into a checkpoint of their statistics.
    """
    counts = text_statistics(F.col(text))
    statistics = docs.select(
        F.col(doc_id).alias("doc_id"), *carried, F.col(stratum).alias("stratum"), *(c.alias(n) for n, c in counts.items())
    ).checkpoint()
    good = labels.where("quality = 1").select("doc_id").distinct()
    holdout = statistics.where(~base_failed()).join(good, "doc_id", "left_semi")
    cutoffs = safe_cutoffs(holdout, "stratum", max_rejected)
    return judge(statistics, cutoffs, "stratum").withColumnRenamed("stratum", stratum)


def keep_good(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_rejected: float = 0.01,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` without the rows that :func:`quality_verdicts` would reject.

    The cutoffs come from all labelled documents. Then each row is judged where it is read, so whole texts
    are neither stored nor shuffled.
    """
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select(F.col("doc_id").alias("__good")).distinct()
    counts = [c.alias(n) for n, c in text_statistics(F.col(text)).items()]
    # A filter that also asks for a row number stays after the counting. Otherwise Spark would move it
    # below, and count anew for every rule.
    counts.append(F.monotonically_increasing_id().alias("row"))
    counted_once = F.col("row") >= 0
    statistics = [F.col(doc_id).alias("__id"), F.col(stratum).alias("stratum"), *counts]
    if good.count() <= LABELLED:
        labelled = docs.join(F.broadcast(good), docs[doc_id] == good["__good"], "left_semi").select(*statistics)
    else:
        # Only counts are shuffled, never texts.
        labelled = docs.select(*statistics).join(good, F.col("__id") == F.col("__good"), "left_semi")
    holdout = labelled.where(~base_failed() & counted_once)
    cutoffs = safe_cutoffs(holdout, "stratum", max_rejected)
    counted = docs.select(F.struct("*").alias("document"), F.col(stratum).alias("stratum"), *counts)
    return judge(counted, cutoffs, "stratum").where(F.col("kept") & counted_once).select("document.*")
