"""Near duplicates by SimHash fingerprints.

Documents with equal fingerprints form a class; only classes are compared.
The 64 bits are seen as 32 segments of two bits, and a fingerprint is placed in
space by its bit count in every segment.  Two fingerprints differ in at least
as many bits as the Manhattan distance of their counts, so a range join on the
counts finds every close pair.  The grid for that join groups the segments into
seven axes: with at most four differing bits, at least three axes agree, so
every close pair shares a cell on one of the 35 choices of three axes.  Within a
cell the Manhattan distance rules out most pairs and the exact bit distance
decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.batches import append_columns, read_documents, stored
from sylva.llm.components import component_roots
from sylva.llm.exact_dedup import whole_runs

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
CELL_ROWS = 500_000  # a cell with more fingerprints is compared in blocks
_EVEN = 0x5555555555555555

# For each byte value its eight bits, lowest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """A bit is set when it is set in more than half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    hashes = [digest(b" ".join(words[i:i + size]), SEED) for i in range(max(1, len(words) - size + 1))]
    places = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(2 * ones.ravel() > len(hashes), bitorder="little").tobytes(), "little")


def _fingerprints(size: int):
    def prepare():
        return lambda texts: [np.array([fingerprint(t, size) for t in texts], np.uint64).view(np.int64)]
    return prepare


def grid_axes(max_bits: int) -> list[int]:
    """Masks of the cells' coordinates: three of ``max_bits + 3`` groups of two-bit segments each."""
    groups = np.array_split(np.arange(32), max_bits + 3)
    masks = [sum(3 << 2 * int(s) for s in g) for g in groups]
    return [sum(chosen) for chosen in combinations(masks, 3)]


def segment_counts(values: np.ndarray) -> np.ndarray:
    """The bit count (0 to 2) of each two-bit segment, packed into the segment's place."""
    return values - (values >> np.uint64(1) & np.uint64(_EVEN))


def close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Where fingerprints differ in at most ``max_bits`` bits; the segments' counts are compared first."""
    apart = segment_counts(a) ^ segment_counts(b)
    by_one = apart & np.uint64(_EVEN)
    by_two = apart >> np.uint64(1) & np.uint64(_EVEN) & ~by_one
    near = np.flatnonzero(np.bitwise_count(by_one) + 2 * np.bitwise_count(by_two) <= max_bits)
    return near[np.bitwise_count((a ^ b)[near]) <= max_bits]


def _spanning_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect a large cell's groups: each fingerprint is reached once, not by all its partners."""
    left = values
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = close(left, np.full_like(left, at), max_bits)
            if len(near):
                yield np.full(len(near), at), left[near]
                reached += left[near].tolist()
                reached = [np.uint64(x) for x in reached]
                left = np.delete(left, near)


def cell_links(cells: np.ndarray, values: np.ndarray, max_bits: int, small: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of each cell; the rows of a cell are adjacent."""
    first = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
    sizes = np.diff(np.append(first, len(cells)))
    found = [(values[:0], values[:0])]
    for k in range(1, small):
        whole = (sizes > k) & (sizes <= small)
        steps = sizes[whole] - k
        rows = np.repeat(first[whole] - np.cumsum(steps) + steps, steps) + np.arange(steps.sum())
        near = rows[close(values[rows], values[rows + k], max_bits)]
        found.append((values[near], values[near + k]))
    for begin, size in zip(first[sizes > small], sizes[sizes > small], strict=True):
        found += _spanning_links(values[begin:begin + size], max_bits)
    pairs = np.unique(np.stack([np.concatenate([x[k] for x in found]) for k in (0, 1)]), axis=1)
    return pairs[0], pairs[1]


def _links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ("cell",)):
            cells, values = (table.column(c).to_numpy() for c in ("cell", "fingerprint"))
            u, v = cell_links(cells, values.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])
    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links ``(u, v)`` that connect all distinct fingerprints within ``max_bits`` bits of each other.

    Not every close pair is listed, but every close pair is connected through listed ones.
    """
    value, even = F.col("fingerprint"), F.lit(_EVEN)
    high = F.shiftrightunsigned(value, 1)
    # The segments' bit counts, in binary: both bits set is two, one bit set is one.
    counts = F.shiftleft(value.bitwiseAND(high).bitwiseAND(even), 1).bitwiseOR(value.bitwiseXOR(high).bitwiseAND(even))
    signed = [m - (1 << 64) if m >> 63 else m for m in grid_axes(max_bits)]
    keys = F.array(*[F.xxhash64(F.lit(k), counts.bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])
    cells = prints.select("fingerprint", F.explode(keys).alias("cell"))
    # One row for every cell_rows rows at most, so small enough to send to every task.
    heavy = cells.groupBy("cell").count().where(F.col("count") > cell_rows).select(
        F.col("cell").alias("heavy"), F.ceil(2 * F.col("count") / cell_rows).cast("int").alias("blocks"))
    split = cells.join(F.broadcast(heavy), F.col("cell") == F.col("heavy"), "left")
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.xxhash64("cell", F.least(block, other), F.greatest(block, other)))
    placed = split.select("fingerprint", F.explode(
        F.when(F.col("heavy").isNull(), F.array("cell")).otherwise(pairs)).alias("cell"))
    placed = placed.repartition("cell").sortWithinPartitions("cell")
    return placed.mapInArrow(_links(max_bits), "u bigint, v bigint")


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns one row per input row: the identifier, ``fingerprint`` (16
    lowercase hex digits) and ``component_id``, the smallest identifier in the
    group (NULL only where a group has no identifier).  Links are transitive.  Texts without
    words, missing ones included, have fingerprint zero and are linked like
    any other.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    prints = append_columns(texts, "_text", [("fingerprint", "bigint")], _fingerprints(shingle_words)).drop("_text")
    prints = stored(prints, "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("_id").alias("least"))
    roots = component_roots(fingerprint_links(classes.select("fingerprint"), max_bits))
    # Only linked classes need a new least identifier; all others keep their own.
    members = roots.union(roots.select("v", "v").distinct()).toDF("fingerprint", "root")
    named = members.join(classes, "fingerprint")
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    linked = named.select("fingerprint", "root").join(least, "root").select("fingerprint", "component_id")
    grouped = classes.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "least").alias("component_id"))
    return prints.join(grouped, "fingerprint").select(
        F.col("_id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def near_document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-identical documents: four-word shingles, at most four differing bits."""
    return near_copies(read_documents(spark, source_dir))
