"""Words, lines and characters of whole Arrow text columns as numpy arrays.

Texts of a batch lie one after another in one UTF-8 buffer.  The functions here
mark words in that buffer and hash them all at once, so that no Python object is
made per word.  Batches are cut into slices of a megabyte; a longer text
forms a slice of its own, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = []


def byte_set(chars: bytes) -> np.ndarray:
    """A table of 256 flags, true for the given bytes."""
    flags = np.zeros(256, dtype=bool)
    flags[list(chars)] = True
    return flags


#: Words end at ASCII white space.
NOT_SPACE = ~byte_set(b" \t\n\v\f\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def step_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's odd multiplier and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        made = []
        for base in (_STEP, _UNSTEP):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            made.append(np.multiply.accumulate(factors))
        if size > 4 * SLICE_BYTES:
            return made[0], made[1]
        _powers[:] = made
    return _powers[0], _powers[1]


@dataclass
class Texts:
    """The UTF-8 bytes of some texts and where each text starts."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets[1:], positions, side="right")

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of flagged bytes; a run never crosses texts."""
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.offsets] = True
        before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
        after = np.concatenate((inside[1:], [False])) & ~edge[1:]
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span of bytes; equal content gives equal hashes."""
        power, unpower = step_powers(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * power[: len(self.data)], out=total[1:])
        return mix((total[ends] - total[starts]) * unpower[starts] + (ends - starts).astype(np.uint64))


def text_slices(column: pa.Array, lower: bool = False, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into (first row, end row, texts); NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + slice_bytes, side="right")) - 1)
        hi = min(hi, n)
        part = data[offsets[lo] : offsets[hi]]
        yield lo, hi, Texts(LOWER[part] if lower else part, offsets[lo : hi + 1] - offsets[lo])
        lo = hi


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of keys that occur more than once, and of those that repeat an earlier one."""
    again = np.zeros(len(keys), dtype=bool)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again[order[1:][same]] = True
    some = again.copy()
    some[order[:-1][same]] = True
    return some, again


Judge = Callable[[pa.Array], dict[str, pa.Array]]


def report(docs: DataFrame, judge: Judge, fields: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and what ``judge`` finds in its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = judge(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.values()], names=["doc_id", *found])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, f"doc_id {kind}, {fields}")


def keep_rows(docs: DataFrame, judge: Judge, flag: str, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, for which ``judge`` sets ``flag``."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(judge(batch.column(at))[flag])

    return docs.mapInArrow(run, docs.schema)


def joined_slices(column: pa.Array, judge_slice: Callable[[Texts], dict[str, np.ndarray | pa.Array]], lower: bool = False) -> dict[str, pa.Array]:
    """Run ``judge_slice`` on each slice of a column and put the results together."""
    parts = [judge_slice(texts) for _, _, texts in text_slices(column, lower)] or [judge_slice(Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64)))]
    return {name: pa.concat_arrays([pa.array(p[name]) if isinstance(p[name], np.ndarray) else p[name] for p in parts]) for name in parts[0]}
