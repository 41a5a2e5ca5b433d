"""Exact duplicates by sorting content.

Rows are ordered by their normalised text (A-Z lower-cased, nothing else):
first by its leading bytes, then by a 64-bit hash of the whole text, then by
identifier.  Splitters sampled from that order cut the table into ranges of
even size, so even a text that makes up a third of the table is spread over
many tasks.  Within a range Spark's external sort places equal texts next to
each other, and each row's full text is compared with its neighbour's.  A task
holds ``HELD_BYTES`` of one text's copies at most and then begins a new part.
Only the first and last text of a range, and those that fill a part, can continue
elsewhere; their totals are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm.batches import append_columns, arrays_of, read_documents, stored, struct_of

PREFIX_BYTES = 48
HELD_BYTES = 32 << 20
_KEYS = (("_prefix", "binary"), ("_hash", "bigint"))
# ``keep_id`` has the type of the identifiers; ``_part`` is set where a text may continue in another part.
_FOUND = (("group_size", "bigint"), ("kept", "boolean"), ("text_sha256", "string"), ("_part", "bigint"))


def _sort_keys():
    def keys(texts: list[bytes]):
        texts = [t.lower() for t in texts]
        return ([t[:PREFIX_BYTES] for t in texts],
                [xxhash.xxh64_intdigest(t) - (1 << 63) for t in texts])
    return keys


def whole_runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str],
               most_bytes: float = float("inf")) -> Iterator[pa.Table]:
    """Cut sorted batches anew so that rows with equal keys are not separated, unless they exceed ``most_bytes``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = list(zip(*[batch.column(batch.schema.get_field_index(k)).to_pylist() for k in keys],
                        strict=True))
        cut = len(rows) - 1
        while cut and rows[cut - 1] == rows[-1]:
            cut -= 1
        if cut or (held and rows[0] != last):
            if cut:
                held.append(batch.slice(0, cut))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cut))
        last = rows[-1]
        if sum(b.nbytes for b in held) > most_bytes:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _compare_neighbours(id_column: str, text_column: str, out: Sequence[str], largest: bool,
                        held_bytes: int):
    """For sorted rows: each row's group within its part of the range, by full comparison."""
    pick = max if largest else min

    def groups(table: pa.Table) -> tuple[list, list]:
        """Rows with one text share a list [keep_id, size, sha256, kept row]."""
        ids = table.column(id_column).to_pylist()
        texts = [(t or b"").lower() for t in table.column(text_column).cast(pa.binary()).to_pylist()]
        keys = table.column("_hash").to_pylist()
        of_row, same_hash, before = [], {}, None
        for i, (row_id, text, key) in enumerate(zip(ids, texts, keys, strict=True)):
            if key != before:
                same_hash, before = {}, key
            group = same_hash.get(text)
            if group is None:
                group = same_hash[text] = [row_id, 0, hashlib.sha256(text).hexdigest(), i]
            elif row_id is not None and (group[0] is None or pick(row_id, group[0]) != group[0]):
                group[0], group[3] = row_id, i
            group[1] += 1
            of_row.append(group)
        return of_row, keys

    def emit(table: pa.Table, of_row: list, keys: list, part: int, edges: set) -> Iterator[pa.RecordBatch]:
        keep_ids = pa.array([g[0] for g in of_row], table.schema.field(id_column).type)
        columns = arrays_of(([g[1] for g in of_row], [g[3] == i for i, g in enumerate(of_row)],
                             [g[2] for g in of_row], [part if k in edges else None for k in keys]), _FOUND)
        table = table.select(list(out)).append_column("keep_id", keep_ids)
        for name, column in zip((n for n, _ in _FOUND), columns, strict=True):
            table = table.append_column(name, column)
        yield from table.combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, edges = None, set()
        part = TaskContext.get().partitionId() << 32
        for table in whole_runs(batches, ("_prefix", "_hash"), held_bytes):
            of_row, keys = groups(table)
            if held:
                continued = {held[2][-1]} & {keys[0]}
                yield from emit(*held, edges | continued)
                edges = continued
            else:
                edges = {keys[0]}
            held, part = (table, of_row, keys, part), part + 1
        if held:
            yield from emit(*held, edges | {held[2][-1]})

    return run


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 keep: str = "smallest", carry: Sequence[str] = (), held_bytes: int = HELD_BYTES) -> DataFrame:
    """Group rows whose texts are equal after lower-casing A-Z.

    Returns one row per input row: the identifier, the columns named in
    ``carry``, ``keep_id`` (the group's ``smallest`` or ``largest``
    identifier), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.  Identifiers are numbers, texts or dates.  Exactly one row of a group is kept, also where
    identifiers repeat.  A missing text equals an empty one.  A missing
    identifier is never chosen unless the group has no other; ``keep_id`` is
    then NULL.  A carried column with the name of a new one is left out, whatever
    its case.  An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    largest = keep == "largest"
    taken = {id_column.lower(), "keep_id", *(n for n, _ in _FOUND)}
    out = [id_column, *[c for c in carry if c.lower() not in taken]]
    keyed = append_columns(docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*out, text_column])]),
                           text_column, _KEYS, _sort_keys)
    order = [F.col("_prefix"), F.col("_hash"), F.col(id_column)]
    placed = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = T.StructType([*[keyed.schema[c] for c in out],
                           T.StructField("keep_id", keyed.schema[id_column].dataType), *struct_of(_FOUND).fields])
    ranges = stored(placed.mapInArrow(_compare_neighbours(id_column, text_column, out, largest, held_bytes), schema),
                    "exact-copies")
    # Missing identifiers lose; of equal ones in several parts, one part wins.
    best = (F.max(F.struct(F.col("keep_id").isNotNull(), F.col("keep_id").alias("id"), F.col("_part").alias("part")))
            if largest else
            F.min(F.struct(F.col("keep_id").isNull(), F.col("keep_id").alias("id"), F.col("_part").alias("part"))))
    # Two texts of each range, and one for every held_bytes of copies: small however large the table is.
    edges = (ranges.where("_part IS NOT NULL").groupBy(F.col("text_sha256").alias("_sha"))
             .agg(best.alias("_best"), F.count(F.lit(1)).alias("_size")))
    joined = ranges.join(F.broadcast(edges), F.col("_part").isNotNull() & (F.col("text_sha256") == F.col("_sha")), "left")
    on_edge = F.col("_sha").isNotNull()
    return joined.select(
        *[F.col(f"`{c}`") for c in out],
        F.when(on_edge, F.col("_best.id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(on_edge, F.col("_size")).otherwise(F.col("group_size")).alias("group_size"),
        (F.col("kept") & (~on_edge | (F.col("_part") == F.col("_best.part")))).alias("kept"),
        "text_sha256")


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact copies among all documents; of equal texts the newest (largest) id stays."""
    return exact_copies(read_documents(spark, source_dir), keep="largest")
