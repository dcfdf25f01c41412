"""Training texts for filling in the middle: prefix and suffix first, then the middle to predict."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatrack.llm.text import blocks

#: Bytes of text that a task cuts into units at once. A longer text is taken alone.
BLOCK = 1 << 20


@dataclass(frozen=True)
class Marks:
    """What stands before each part. The first character of a mark may not occur again in any mark,
    so that the parts next to a mark can never be read as one."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        marks = [self.prefix, self.suffix, self.middle]
        if len(set(marks)) < 3 or any(m == "" or any(m[0] in x[1:] for x in marks) for m in marks):
            raise ValueError(f"marks can't be told apart: {marks}")


def _draws(doc_id: Column, seed: int) -> Column:
    """Four numbers from 0 to 2^32 - 1 that follow from the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def _units(texts: pa.Array, unit: str) -> pa.Array:
    """Each text as a list of its units: characters, or lines with their line break."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return pa.array([[]] * len(texts), pa.large_list(pa.large_string()))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[: offsets[-1]]
    if unit == "character":
        starts = np.flatnonzero((data & 0xC0) != 0x80)
    else:
        starts = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets)
    starts = starts[(starts >= offsets[0]) & (starts < offsets[-1])]
    units = pa.Array.from_buffers(
        pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, offsets[-1])), pa.py_buffer(data)]
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(starts, offsets), units)


def _parts(units: pa.Array, ends: list[np.ndarray]) -> list[pa.Array]:
    """Prefix, middle and suffix of each list of units: up to the first end, to the second, and the rest."""
    values, parent = pc.list_flatten(units), pc.list_parent_indices(units).to_numpy()
    ordinal = np.arange(len(values)) - (units.offsets.to_numpy() - units.offsets[0].as_py())[parent]
    role = (ordinal >= ends[0][parent]).astype(np.int8) + (ordinal >= ends[1][parent])
    joined = []
    for part in range(3):
        mine = role == part
        offsets = np.append(0, np.cumsum(np.bincount(parent[mine], minlength=len(units))))
        lists = pa.LargeListArray.from_arrays(offsets, values.filter(pa.array(mine)))
        joined.append(pc.binary_join(lists, pa.scalar("", pa.large_string())))
    return joined


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    suffix_first: int = 20,
    unit: str = "character",
    marks: Marks = Marks(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Turn texts into prefix, suffix and middle: ``doc_id``, ``n``, ``form``, ``prefix_units``,
    ``middle_units``, ``output``.

    Each text is cut at two of its ``n`` + 1 places between units (``character``: code points,
    ``line``: lines). ``percent`` of the texts change; of these, ``suffix_first`` percent put the suffix
    before the prefix (form ``spm``, else ``psm``). The rest, empty texts and texts that hold a mark stay as they
    are: form ``plain``, without counts. All draws follow from ``seed`` and the id, so a run can be
    repeated. A null text is an empty one, a null id counts as an empty text, repeated rows give
    equal rows and an empty table an empty result. Other columns don't matter.
    """
    if unit not in ("character", "line"):
        raise ValueError(f"no such unit: {unit}")

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK):
            texts = block.column("text").fill_null("").cast(pa.large_string())
            draws = block.column("draws").flatten().to_numpy().reshape(-1, 4)
            units = _units(texts, unit)
            n = pc.list_value_length(units).to_numpy()
            cuts = [draws[:, 0] % (n + 1), draws[:, 1] % (n + 1)]
            ends = [np.minimum(*cuts), np.maximum(*cuts)]
            marked = np.zeros(len(texts), bool)
            for mark in (marks.prefix, marks.suffix, marks.middle):
                marked |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
            plain = pa.array((n == 0) | marked | (draws[:, 2] % 100 >= percent))
            spm = pa.array(draws[:, 3] % 100 < suffix_first)
            prefix, middle, suffix = _parts(units, ends)
            p, s, m = (pa.scalar(x, pa.large_string()) for x in (marks.prefix, marks.suffix, marks.middle))
            none = pa.scalar("", pa.large_string())
            output = pc.if_else(
                spm,
                pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, none),
                pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, none),
            )
            counts = [ends[0], ends[1] - ends[0]]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array(n, pa.int64()),
                    pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
                    *[pc.if_else(plain, pa.scalar(None, pa.int64()), pa.array(x, pa.int64())) for x in counts],
                    pc.if_else(plain, texts, output).cast(pa.string()),
                ],
                ["doc_id", "n", "form", "prefix_units", "middle_units", "output"],
            )

    columns = docs.select(
        docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"), _draws(docs[doc_id], seed).alias("draws")
    )
    id_type = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(
        changed, f"doc_id {id_type}, n long, form string, prefix_units long, middle_units long, output string"
    )


def original_text(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``, in its old order."""
    names = [marks.prefix, marks.middle, marks.suffix]

    def part(name: str) -> Column:
        after = F.split_part(output, F.lit(name), F.lit(2))
        for other in names:
            after = after if other == name else F.split_part(after, F.lit(other), F.lit(1))
        return after

    return F.when(form == "plain", output).otherwise(F.concat(*map(part, names)))
