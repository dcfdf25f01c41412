"""Byte-level byte-pair encoding by a file of ranks, and back.

Tasks cut texts into words with numpy. DuckDB encodes a task's distinct words: each byte of a word
is a row of a table, which a recursive query joins with the table of merges until no pair is left.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame

from seatrack.llm.text import Words, blocks

#: Words whose ids a worker remembers; a full memory is emptied.
REMEMBERED = 500_000
#: Words that one query encodes, and the length in bytes from which a word takes the query for long ones.
WORDS_PER_QUERY, LONG = 30_000, 256

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Every way to put two tokens together to a third. ``early`` marks tokens that can be part of one
# with a lower rank.
_MERGES = """
CREATE TABLE merge AS
WITH part AS (SELECT id, bytes, unnest(range(1, length(bytes) // 2)) AS n FROM token),
split AS (
    SELECT a.id AS a, b.id AS b, part.id FROM part
    JOIN token a ON a.bytes = part.bytes[:2 * n] JOIN token b ON b.bytes = part.bytes[2 * n + 1:]
)
SELECT (a::BIGINT << 32) + b AS pair, id,
    id IN (SELECT a FROM split WHERE a > id UNION ALL SELECT b FROM split WHERE b > id) AS early
FROM split
"""

# ``start`` has a row for each byte: its word, its place k, the next place in the word, its id.
# Each step contracts the leftmost pair of lowest rank in every word that has a pair.
_ENCODE = """
WITH RECURSIVE part AS (
    SELECT 0 AS step, word, k, next, id FROM start
    UNION ALL (
        WITH pair AS (
            SELECT a.word, a.k, b.k AS gone, b.next, merge.id FROM part a JOIN part b ON b.k = a.next
            JOIN merge ON merge.pair = (a.id::BIGINT << 32) + b.id
        ),
        best AS (
            SELECT word, arg_min(struct_pack(k, gone, next, id), (id::BIGINT << 32) + k) AS m FROM pair GROUP BY word
        )
        SELECT step + 1, word, k, if(k = m.k, m.next, next), if(k = m.k, m.id, id)
        FROM part JOIN best USING (word) WHERE k <> m.gone
    )
)
SELECT word, id FROM part JOIN (SELECT word, max(step) AS step FROM part GROUP BY word) USING (word, step) ORDER BY k
"""

# The same for long words. A step contracts every occurrence of the pair from left to right, unless
# the new token could be part of one with a lower rank, and only the latest state is kept.
_ENCODE_LONG = """
WITH RECURSIVE part(word, k, next, id) USING KEY (k) AS (
    SELECT word, k, next, id FROM start
    UNION (
        WITH live AS MATERIALIZED (
            SELECT * FROM recurring.part SEMI JOIN (SELECT word FROM part) USING (word) WHERE id IS NOT NULL
        ),
        pair AS MATERIALIZED (
            SELECT a.word, a.k, b.k AS gone, b.next, merge.id, early FROM live a JOIN live b ON b.k = a.next
            JOIN merge ON merge.pair = (a.id::BIGINT << 32) + b.id
        ),
        best AS (
            SELECT *, row_number() OVER w AS n, coalesce(lag(gone) OVER w = k, false) AS touches
            FROM pair JOIN (SELECT word, min(id) AS id FROM pair GROUP BY word) USING (word, id)
            WINDOW w AS (PARTITION BY word ORDER BY k)
        ),
        contracted AS MATERIALIZED (
            SELECT * FROM best QUALIFY if(
                early, n = 1, (n - max(n) FILTER (NOT touches) OVER (PARTITION BY word ORDER BY k)) % 2 = 0
            )
        )
        SELECT word, k, next, id FROM contracted UNION ALL SELECT word, gone, NULL, NULL FROM contracted
    )
)
SELECT word, id FROM part WHERE id IS NOT NULL ORDER BY k
"""

_DECODE = """
SELECT from_hex(string_agg(if(bytes IS NULL, error('no token has the id ' || part.id), bytes), '' ORDER BY k)) AS text
FROM part LEFT JOIN token USING (id) GROUP BY row ORDER BY row
"""


@lru_cache(1)
def _kinds() -> np.ndarray:
    """Whether each code point is a letter, a number, white space or another character."""
    codes = np.array([*range(0xD800), *range(0xE000, 0x110000)])
    every, kinds = "".join(map(chr, codes)), np.full(0x110000, _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for match in regex.finditer(pattern, every):
            kinds[codes[match.start() : match.end()]] = kind
    return kinds


def split_words(texts: pa.Array) -> Words:
    """The texts cut into runs of letters, of numbers and of other characters, each with a space
    before it, the English endings ``'s 't 're 've 'm 'll 'd``, and the white space in between.

    These are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return Words(np.zeros(0, np.int32), pa.array([], pa.large_string()), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    code = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    kind = _kinds()[code]
    edge = np.zeros(len(code) + 4, bool)  # some room for endings at the very end
    edge[np.searchsorted(at, offsets)] = True
    start = edge.copy()
    start[1 : len(code)] |= kind[1:] != kind[:-1]
    # The last white space before a word stands alone, or belongs to the word if it is a space.
    after = 1 + np.flatnonzero(start[1 : len(code)] & ~edge[1 : len(code)] & (kind[:-1] == _SPACE))
    start[after - 1] = True
    start[after[code[after - 1] == 0x20]] = False
    # An apostrophe that starts a word takes an ending with it.
    quote = np.flatnonzero(start[: len(code)] & (code == ord("'")))
    follows = np.append(code, [0, 0, 0])
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        fits = np.ones(len(quote), bool)
        for n, letter in enumerate(ending, 1):
            fits &= (follows[quote + n] == ord(letter)) & ~edge[quote + n]
        start[quote[fits] + 1] = False
        start[quote[fits] + 1 + len(ending)] = True
    starts = at[np.flatnonzero(start[: len(code)])]
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
    return Words(
        encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary, np.searchsorted(starts, offsets)
    )


class Codec:
    """The tokens of a file of ranks in a DuckDB of the worker's own."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        tokens = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.known = {token: self._packed([rank]) for token, rank in tokens.items()}
        self.whole = dict(self.known)
        self.bytes = np.array([tokens[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self.db.execute("SET enable_progress_bar = false")
        table = pa.table({"id": pa.array(tokens.values(), pa.int32()), "bytes": [x.hex() for x in tokens]})
        self.db.register("given", table)
        self.db.execute("CREATE TABLE token AS SELECT * FROM given")
        self.db.execute(_MERGES)

    @staticmethod
    def _packed(ids: list[int] | np.ndarray) -> bytes:
        return np.asarray(ids, np.uint32).tobytes()

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each of these distinct words, as unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known = dict(self.whole)
        # Words of like length need about as many steps.
        new = sorted((x for x in words if x not in self.known), key=len)
        long = next((n for n, x in enumerate(new) if len(x) >= LONG), len(new))
        for start in range(0, long, WORDS_PER_QUERY):
            self.known |= self._contract(new[start : min(long, start + WORDS_PER_QUERY)], _ENCODE)
        if long < len(new):
            self.known |= self._contract(new[long:], _ENCODE_LONG)
        return [self.known[x] for x in words]

    def _contract(self, words: list[bytes], query: str) -> dict[bytes, bytes]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        k = np.arange(len(data))
        following = k + 1
        following[np.cumsum(lengths) - 1] = -1
        word = np.repeat(np.arange(len(words)), lengths)
        self.db.register("start", pa.table({"word": word, "k": k, "next": following, "id": self.bytes[data]}))
        found = self.db.sql(query).to_arrow_table()
        ids = self._packed(found["id"].to_numpy())
        ends = (4 * np.cumsum(np.bincount(found["word"].to_numpy(), minlength=len(words)))).tolist()
        return dict(zip(words, [ids[a:b] for a, b in zip([0, *ends], ends)]))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of ids; a null or empty list has none."""
        counts = pa.compute.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
        if not counts.sum():
            return pa.array([b""] * len(ids), pa.binary())
        part = {"row": np.repeat(np.arange(len(ids)), counts), "k": np.arange(counts.sum()), "id": ids.flatten()}
        self.db.register("part", pa.table(part))
        found = self.db.sql(_DECODE).to_arrow_table()["text"].combine_chunks().cast(pa.binary())
        # Rows without ids are not in the result.
        place = np.where(counts > 0, np.cumsum(counts > 0) - 1, 0)
        texts = found.take(pa.array(place))
        return pa.compute.if_else(pa.array(counts > 0), texts, pa.scalar(b"", pa.binary()))


@lru_cache(1)
def _codec(ranks: str) -> Codec:
    """A worker's codec, which later tasks of the worker use again."""
    return Codec(ranks)


def encode(
    docs: DataFrame, ranks: str, decoded: str | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id`` and the token ``ids`` (array<int>) of every text, without special tokens.

    ``ranks`` is a file that executors can read, with a line for each token: its bytes in base64 and
    its rank, which is its id. A word that is a token is that one; in another word, the leftmost
    pair of tokens that make one of the lowest rank is put together, until none is left.
    ``decoded`` names a column for what :func:`decode` makes of the ids, found by the same tasks.
    A null or empty text has no ids. Null and repeated doc_ids are kept, a row for each; an empty
    table gives an empty result. Other columns don't matter.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for block in blocks(batches, "text", 4 << 20):
            words = split_words(block.column("text"))
            ids, ends = words.replace(codec.encode(words.spellings.cast(pa.large_binary()).to_pylist()))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
            columns = {"doc_id": block.column("doc_id"), "ids": lists}
            if decoded:
                columns[decoded] = codec.decode(lists)
            yield pa.RecordBatch.from_pydict(columns)

    columns = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))
    schema = f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return columns.mapInArrow(encoded, f"{schema}, `{decoded}` binary" if decoded else schema)


def decode(tokens: DataFrame, ranks: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """``tokens`` with the column ``output``: the bytes that its token ids stand for.

    The bytes of an encoded text are its UTF-8 form; other ids may stand for bytes that are no
    text. A null or empty list gives no bytes; an id that is no token fails the job.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in blocks(batches, ids, 1 << 20):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, codec.decode(batch.column(ids))], [*batch.schema.names, output]
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(decoded, f"{fields}, `{output}` binary")
