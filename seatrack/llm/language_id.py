"""Language of each word and document by a linear-chain conditional random field.

A word's features are its affixes, letter n-grams and the word itself, hashed into one table of
weights; learned transitions between neighbouring words keep a label over words that say little
and let it change where a text switches language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatrack.llm.text import Words, blocks, words_of

#: Documents of each language that a model learns from, chosen by a hash of their id.
DOCS_PER_LANGUAGE = 200
#: Weights of each language.
TABLE = 1 << 18
#: Longest n-gram in bytes, with a mark on each side of the word that makes affixes of some.
LONGEST = 5


def word_features(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places in the weight table of each word's features, one word after another, and the
    words' bounds in it."""
    data = b"\x00" + b"\x00\x00".join(spellings.cast(pa.large_binary()).to_pylist()) + b"\x00"
    letters = np.frombuffer(data, np.uint8).astype(np.uint64)
    lengths = pa.compute.binary_length(spellings).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    word = np.repeat(np.arange(len(lengths)), lengths)
    ends = np.repeat(np.cumsum(lengths), lengths)
    place, found, owner = np.arange(len(letters)), [], []
    rolling = np.zeros(len(letters), np.uint64)
    for size in range(1, LONGEST + 1):
        ahead = np.concatenate([letters[size - 1 :], np.zeros(size - 1, np.uint64)])
        rolling = rolling * np.uint64(0x100000001B3) + ahead + np.uint64(1)
        inside = place + size <= ends
        if size > 1:  # single bytes say little
            found.append(rolling[inside])
            owner.append(word[inside])
    whole = np.add.reduceat(rolling * (place.astype(np.uint64) + np.uint64(7) - (ends - 1).astype(np.uint64)), np.cumsum(lengths) - lengths)
    found.append(whole ^ np.uint64(0x5BD1E995))
    owner.append(np.arange(len(lengths)))
    owners = np.concatenate(owner)
    order = np.argsort(owners, kind="stable")
    mixed = np.concatenate(found)[order] * np.uint64(0x9E3779B97F4A7C15)
    places = (mixed >> np.uint64(64 - TABLE.bit_length() + 1)).astype(np.int64)
    return places, np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(lengths)))])


@dataclass
class Crf:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, spellings: pa.Array) -> np.ndarray:
        """How well each language fits each word alone."""
        places, bounds = word_features(spellings)
        return np.add.reduceat(self.weights[places], bounds[:-1]) / np.sqrt(np.diff(bounds))[:, None]

    def marginals(self, words: Words) -> np.ndarray:
        """Each word's probabilities of the languages, given its whole text."""
        if not len(words.codes) or not self.languages:
            return np.zeros((len(words.codes), len(self.languages)))
        return forward_backward(self.emissions(words.spellings)[words.codes], words.bounds, self.transitions)[0]


def forward_backward(
    emissions: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of each word, and expected transitions, over texts that lie one after another.

    All texts take their n-th step together; the longest come first, so those still running
    are always the first ones.
    """
    potential = np.exp(emissions - emissions.max(1, keepdims=True))
    move = np.exp(transitions - transitions.max())
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
    forward, backward = potential.copy(), np.ones_like(potential)
    at = starts[: running[0]]
    forward[at] /= forward[at].sum(1, keepdims=True)
    for step, count in enumerate(running[1:].tolist(), 1):
        at = starts[:count] + step
        now = (forward[at - 1] @ move) * potential[at]
        forward[at] = now / now.sum(1, keepdims=True)
    for step in range(len(running) - 1, 0, -1):
        at = starts[: running[step]] + step
        now = (backward[at] * potential[at]) @ move.T
        backward[at - 1] = now / now.sum(1, keepdims=True)
    result = forward * backward
    result /= result.sum(1, keepdims=True)
    first = np.zeros(len(potential) + 1, bool)
    first[bounds] = True
    later = np.flatnonzero(~first[: len(potential)])
    before, after = forward[later - 1], backward[later] * potential[later]
    scale = ((before @ move) * after).sum(1, keepdims=True)
    return result, (before / scale).T @ after * move


def fit_crf(texts: list[str], languages: list[str], rounds: int = 30, rate: float = 0.5) -> Crf:
    """Learn from texts of one language each.

    Documents seldom switch, so the model sees the texts in spans of 5 to 40 words that are
    shuffled into chains of mixed languages, and learns transitions from these.
    """
    names = sorted(set(languages))
    words = words_of(pa.array(texts, pa.string()), folded=True)
    random = np.random.default_rng(0)
    label = np.array([names.index(x) for x in languages])[words.text_of()]
    model = Crf(names, np.zeros((TABLE, len(names))), np.zeros((len(names), len(names))))
    if len(names) < 2 or not len(label):
        return model
    cuts = np.cumsum(random.integers(5, 41, len(label) // 5 + 1))
    cuts = np.unique(np.concatenate([words.bounds, cuts[cuts < len(label)]]))
    spans = random.permutation(len(cuts) - 1)
    size = np.diff(cuts)[spans]
    order = np.repeat(cuts[spans] - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(len(label))
    codes, label = words.codes[order], label[order]
    chains = np.append(np.arange(0, len(label), 64), len(label))
    truth = np.zeros((len(label), len(names)))
    truth[np.arange(len(label)), label] = 1
    later = np.flatnonzero(np.arange(len(label)) % 64)
    moves = np.zeros_like(model.transitions)
    np.add.at(moves, (label[later - 1], label[later]), 1)

    places, bounds = word_features(words.spellings)
    scale = 1 / np.sqrt(np.diff(bounds))
    seen, seen_moves = np.full_like(model.weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(rounds):
        emissions = np.add.reduceat(model.weights[places], bounds[:-1]) * scale[:, None]
        expected, expected_moves = forward_backward(emissions[codes], chains, model.transitions)
        error = (truth - expected) / len(label)
        for k in range(len(names)):
            by_word = np.bincount(codes, error[:, k], len(scale)) * scale
            step = np.bincount(places, np.repeat(by_word, np.diff(bounds)), TABLE) - 1e-7 * model.weights[:, k]
            seen[:, k] += step * step
            model.weights[:, k] += rate * step / np.sqrt(seen[:, k])
        step = (moves - expected_moves) / len(label)
        seen_moves += step * step
        model.transitions += rate * step / np.sqrt(seen_moves)
    model.weights = model.weights.astype(np.float32)
    return model


def identify_languages(
    docs: DataFrame, learn_from: Column, lang: str = "lang", doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Language of every document: ``doc_id``, ``lang_pred``, ``score`` and ``shares``.

    The model learns from the text and non-null ``lang`` of rows where ``learn_from`` holds, from up
    to ``DOCS_PER_LANGUAGE`` documents of every language there; its size grows with their number.
    ``shares`` maps each language to its share of the text's words, which shows code-switched texts;
    ``lang_pred`` has the largest share (the first by name of equal ones) and ``score`` is that
    share. A text that is null or has no letter is ``und`` with score 0, as is every text if there is nothing to learn from.
    """
    named = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"), learn_from.alias("learn")
    )
    usable = named.where("learn AND lang IS NOT NULL AND text IS NOT NULL")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = usable.select("doc_id", "lang").distinct().withColumn("place", F.row_number().over(by_hash))
    ids = ids.where(F.col("place") <= DOCS_PER_LANGUAGE).select("doc_id", "lang")
    sample = usable.join(F.broadcast(ids), ["doc_id", "lang"], "left_semi").select("text", "lang").collect()
    sample = sorted((row.text, row.lang) for row in sample)
    model = docs.sparkSession.sparkContext.broadcast(fit_crf([x for x, _ in sample], [x for _, x in sample]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crf = model.value
        for batch in blocks(batches, "text"):
            words = words_of(batch.column("text"), folded=True)
            marginals, row = crf.marginals(words), words.text_of()
            n = np.diff(words.bounds)
            shares = np.zeros((len(n), len(crf.languages)))
            for k in range(len(crf.languages)):
                shares[:, k] = np.bincount(row, marginals[:, k], len(n)) / np.maximum(n, 1)
            known = batch.column("letters").to_numpy(zero_copy_only=False) & (len(crf.languages) > 0)
            best = shares.argmax(1) if crf.languages else np.zeros(len(n), int)
            columns = {
                "doc_id": batch.column("doc_id"),
                "lang_pred": [crf.languages[k] if ok else "und" for k, ok in zip(best, known)],
                "score": [float(x[k]) if ok else 0.0 for x, k, ok in zip(shares, best, known)],
                "shares": pa.array(
                    [list(zip(crf.languages, x)) if ok else [] for x, ok in zip(shares.tolist(), known)],
                    pa.map_(pa.string(), pa.float64()),
                ),
            }
            yield pa.RecordBatch.from_pydict(columns)

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return named.select("doc_id", "text", letters).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, shares map<string, double>"
    )
