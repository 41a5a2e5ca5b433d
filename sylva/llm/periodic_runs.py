"""Periodic runs: stretches of words that repeat with a fixed period.

A run is a longest stretch of at least ``LEAST_LENGTH`` words, and at least
``LEAST_POWER`` times its smallest period, in which words one period apart are
equal.  Loops left by broken generators or scrapers look like this.

Periods are searched by octave, ``[P, 2P)``.  A document is cut into tiles that
overlap by the longest run length an octave asks for, so every long enough part
of a run lies whole in some tile.  Short octaves share one tile size; above
``top_octave`` each octave has tiles twice as long as the one before.  A tile
is solved alone: at every P-th word stands a boundary, and the Z-function there
(how far the text at ``boundary + q`` repeats the text at the boundary, to the
right and to the left) gives each period's stretch.  Stretches of one document
and period are then shuffled together, and those that overlap by a period or
more are one run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAST_LENGTH = 24
LEAST_POWER = 3
FIRST_OCTAVE = 8     # periods below it are searched together
TOP_OCTAVE = 4096    # the longest octave of the smallest tiles, which hold 12 x 4096 words
_CHUNK_WORDS = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_TILES = "_row string, octave bigint, at bigint, words binary"
_STRETCHES = "_row string, period bigint, start bigint, end bigint"


def tiles_of(n_words: int, top_octave: int = TOP_OCTAVE) -> Iterator[tuple[int, int, int]]:
    """Tiles ``(octave, start, end)`` of a document; the first octave stands for all up to ``top_octave``."""
    octave, width = 1, 2 * LEAST_POWER * top_octave
    while LEAST_POWER * octave <= n_words:
        for start in range(0, max(1, n_words - width), width):
            yield octave, start, min(n_words, start + 2 * width)
        octave, width = (2 * top_octave if octave == 1 else 2 * octave), 2 * width


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in slices, so that few texts exist as Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _tiles(batches: Iterator[pa.RecordBatch], top_octave: int) -> Iterator[tuple[str, int, int, bytes]]:
    for batch in small_batches(batches):
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            words = (text or b"").split()
            if len(words) < LEAST_LENGTH:
                continue
            code = defaultdict(count().__next__)  # numbers the document's distinct words
            codes = np.fromiter(map(code.__getitem__, words), "<i4", len(words))
            for octave, start, end in tiles_of(len(words), top_octave):
                yield row, octave, start, codes[start:end].tobytes()


def _full(tiles: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group tiles so that a group holds about ``_CHUNK_WORDS`` words."""
    held, size = [], 0
    for tile in tiles:
        held.append(tile)
        size += len(tile[3]) // 4
        if size >= _CHUNK_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _cut(top_octave: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _full(_tiles(batches, top_octave)):
            yield _batch(tiles, pa.binary())
    return run


def _batch(rows: list[tuple], last: pa.DataType) -> pa.RecordBatch:
    row, a, b, c = zip(*rows)
    names = ["_row", "octave", "at", "words"] if last == pa.binary() else ["_row", "period", "start", "end"]
    return pa.RecordBatch.from_arrays(
        [pa.array(row, pa.string()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(c, last)], names=names)


class BoundaryZ:
    """Z-functions of a word sequence at any boundaries and distances, both ways.

    Stretches are compared by fingerprints of their words.  Equal stretches always have equal
    fingerprints, so a value is never too small; ``stretches`` compares the words themselves.
    """

    def __init__(self, words: np.ndarray):
        self.words, self.n = words, len(words)
        mixed = (words.astype(np.int64).view(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        self.powers = np.full(self.n + 1, _BASE)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum((mixed ^ (mixed >> np.uint64(32))) * self.powers[:-1], out=self.sums[1:])

    def blocks(self, width: int) -> np.ndarray:
        """A fingerprint of the ``width`` words from each position, the same wherever they stand."""
        ends = self.sums[width:]
        return (ends - self.sums[:len(ends)]) * self.powers[self.n - width::-1][:len(ends)]

    def values(self, at: np.ndarray, distance: np.ndarray, left: bool = False) -> np.ndarray:
        """How many words from ``at`` on (or before it) equal those ``distance`` further right."""
        low = np.zeros_like(at)
        high = at.copy() if left else self.n - at - distance
        while (open_ := low < high).any():
            middle = (low + high + 1) >> 1
            start = at - middle if left else at
            one = self.sums[start + middle] - self.sums[start]
            other = self.sums[start + distance + middle] - self.sums[start + distance]
            same = one * self.powers[distance] == other
            low = np.where(open_ & same, middle, low)
            high = np.where(open_ & ~same, middle - 1, high)
        return low

    def stretches(self, start: int, end: int, period: int) -> Iterator[tuple[int, int]]:
        """The longest parts of ``[start, end)`` whose words repeat after ``period``, compared in full."""
        differ = np.flatnonzero(self.words[start:end - period] != self.words[start + period:end])
        edges = np.concatenate(([-1], differ, [end - period - start]))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b - a - 1 + period >= max(LEAST_LENGTH, LEAST_POWER * period):
                yield start + a + 1, start + b + period


def _prime_factors(n: int) -> list[int]:
    found, p = [], 2
    while p * p <= n:
        if n % p == 0:
            found.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return found + [n] * (n > 1)


def octave_runs(z: BoundaryZ, octave: int) -> Iterator[tuple[int, int, int]]:
    """Runs ``(period, start, end)`` with smallest period in ``[octave, 2 * octave)``; octave 1: below 8."""
    step = FIRST_OCTAVE if octave == 1 else octave
    if z.n < max(LEAST_LENGTH, LEAST_POWER * octave):
        return
    # A run holds, whole, the block at some boundary and its copy one period later.
    blocks = z.blocks(step)
    grid = np.arange(-(-len(blocks) // step) * step, dtype=np.uint64)
    grid[:len(blocks)] = blocks
    grid = grid.reshape(-1, step)
    if octave == 1:
        rows, columns = np.nonzero(grid[:, 1:] == grid[:, :1])
        distance = columns + 1
    else:
        rows, columns = np.nonzero(grid[1:] == grid[:-1, :1])
        distance = columns + step
    at = rows * step
    inside = at + distance + step <= z.n
    at, distance = at[inside], distance[inside]
    if not len(at):
        return
    start = at - z.values(at, distance, left=True)
    end = at + distance + z.values(at, distance)
    enough = end - start >= np.maximum(LEAST_LENGTH, LEAST_POWER * distance)
    found = np.stack([start[enough], end[enough], distance[enough]])
    found = found[:, np.lexsort(found[::-1])]
    first = np.ones(found.shape[1], bool)
    first[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
    for a, b, period in found[:, first].T.tolist():
        for s, e in z.stretches(a, b, period):
            if not any((z.words[s:e - d] == z.words[s + d:e]).all() for d in (period // f for f in _prime_factors(period))):
                yield period, s, e


def _solve(top_octave: int, cut: bool):
    """Solve tiles; with ``cut``, those of whole texts."""
    def solve(tiles: list[tuple]) -> Iterator[tuple]:
        """Tiles of one size, laid end to end with a word of its own after each."""
        octave = tiles[0][1]
        words = [np.frombuffer(t[3], "<i4") for t in tiles]
        starts = np.cumsum([0, *[len(w) + 1 for w in words]])
        joined = np.empty(starts[-1], np.int32)
        for k, w in enumerate(words):
            joined[starts[k]:starts[k + 1] - 1] = w
            joined[starts[k + 1] - 1] = -1 - k
        z, longest = BoundaryZ(joined), max(map(len, words))
        octaves = [octave]
        if octave == 1:
            octaves += [o for o in (FIRST_OCTAVE << k for k in range(64))
                        if o <= min(top_octave, longest // LEAST_POWER)]
        for o in octaves:
            for period, start, end in octave_runs(z, o):
                k = int(np.searchsorted(starts, start, "right")) - 1
                shift = tiles[k][2] - int(starts[k])
                yield tiles[k][0], period, start + shift, end + shift

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = _tiles(batches, top_octave) if cut else (
            tile for batch in batches for tile in zip(*[c.to_pylist() for c in batch.columns]))
        for group in _full(tiles):
            by_octave = defaultdict(list)
            for tile in group:
                by_octave[tile[1]].append(tile)
            if found := [run for same in by_octave.values() for run in solve(same)]:
                yield _batch(found, pa.int64())
    return run


def _stitched(stretches: DataFrame) -> DataFrame:
    """Join the stretches of one row and period that overlap by a period or more."""
    place = Window.partitionBy("_row", "period").orderBy("start", "end")
    before = F.max("end").over(place.rowsBetween(Window.unboundedPreceding, -1))
    new = before.isNull() | (F.col("start") > before - F.col("period"))
    return (stretches.withColumn("_new", new.cast("int"))
            .withColumn("_run", F.sum("_new").over(place))
            .groupBy("_row", "period", "_run").agg(F.min("start").alias("start"), F.max("end").alias("end")))


def _row_key(id_column: str, text_column: str) -> Column:
    """One key per identifier and text, so repeated identifiers with different texts stay apart."""
    return F.md5(F.concat_ws("\n", F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.col(text_column)))


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  top_octave: int = TOP_OCTAVE) -> DataFrame:
    """Find every periodic run of every text.

    Words are separated by ASCII white space and numbered from 0.  Returns one
    row per input row: the identifier, the text, and ``runs``, an array of
    ``(start, length, period)`` ordered by start, then period.  A missing or
    short text has no runs; repeated rows each get their own result; an empty
    table gives an empty result.  Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    keyed = rows.withColumn("_row", _row_key("_id", "_text"))
    # A text of so few bytes is one tile, solved where it was read; the tiles of longer ones are dealt out.
    one_tile = F.octet_length("_text") < 4 * LEAST_POWER * top_octave
    texts = keyed.select("_row", "_text")
    near = texts.where(one_tile).mapInArrow(_solve(top_octave, cut=True), _STRETCHES)
    far = texts.where(~one_tile).mapInArrow(_cut(top_octave), _TILES).repartition("_row", "octave", "at")
    found = near.union(far.mapInArrow(_solve(top_octave, cut=False), _STRETCHES))
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    runs = _stitched(found).groupBy("_row").agg(F.sort_array(F.collect_list(run)).alias("runs"))
    none = F.array().cast("array<struct<start:bigint,length:bigint,period:bigint>>")
    return keyed.join(runs.hint("shuffle_hash"), "_row", "left").select(
        F.col("_id").alias(id_column), F.col("_text").alias(text_column), F.coalesce("runs", none).alias("runs"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = batch.column(batch.num_columns - 2).cast(pa.binary()).to_pylist()
        out = []
        for text, runs in zip(texts, batch.column(batch.num_columns - 1).to_pylist()):
            words = (text or b"").split()
            if runs:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, [r["start"] + r["period"] for r in runs], 1)
                np.add.at(change, [r["start"] + r["length"] for r in runs], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            out.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary()).cast(pa.string())],
                                         names=[*batch.schema.names, "collapsed"])


def collapse_runs(found: DataFrame) -> DataFrame:
    """Add ``collapsed`` to the result of ``periodic_runs``: the text with one period of each run.

    The words that stay are joined by single spaces.
    """
    return found.mapInArrow(_collapse, T.StructType([*found.schema.fields, T.StructField("collapsed", T.StringType())]))


def run_summary(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its number of runs, its most repetitive run, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest length for its period; of equals the first, then the
    shortest period.  ``exponent_milli`` is 1000 times that ratio, rounded down.  Without runs
    these columns are NULL.
    """
    def before(a: Column, b: Column) -> Column:
        more = a["length"] * b["period"] - b["length"] * a["period"]
        return (F.when(more != 0, -F.signum(more)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
                .otherwise(F.signum(a["period"] - b["period"])).cast("int"))

    top = F.get(F.array_sort("runs", before), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(periodic_runs(docs, id_column, text_column)).withColumn("_top", top)
    return found.select(
        id_column, F.size("runs").cast("long").alias("n_runs"), "_top.start", "_top.length", "_top.period",
        F.expr("1000 * _top.length div _top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
