"""Token ids in directly addressable files.

Documents are encoded in identifier order and their ids are packed into
segments.  A segment splits each id into 8-bit chunks: level 0 holds the lowest
chunk of every id, level 1 the next chunk of those ids that need one, and so on.
A bitmap per level says which ids continue on the next level, and a rank
directory counts the set bits before every 512th position.  The position of an
id on the next level is therefore one directory entry plus the bits of one block,
so any token can be read without decoding the ones before it, and a run of
tokens is a plain slice on every level.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm.batches import (arrays_of, file_bytes, read_documents, struct_of, texts_of,
                               tokenizer_file)
from sylva.session import new_run_dir

END_ID = 2
SEGMENT_TOKENS = 1 << 20
_BLOCK = 512
# Each segment also has ``doc_ids``, in the type of the identifiers.
_SEGMENT = (("range", "int"), ("seq", "int"), ("range_tokens", "bigint"),
            ("doc_starts", "array<bigint>"), ("n_tokens", "bigint"), ("chunks", "array<binary>"),
            ("more", "array<binary>"), ("ranks", "array<binary>"))


class AddressableCodes:
    """A packed sequence of unsigned 32-bit ids with access to any position."""

    def __init__(self, chunks: Sequence[bytes], more: Sequence[bytes], ranks: Sequence[bytes]):
        self.chunks = [np.frombuffer(c, np.uint8) for c in chunks]
        self.more = [np.frombuffer(m, np.uint8) for m in more]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]

    @classmethod
    def pack(cls, ids: np.ndarray) -> AddressableCodes:
        chunks, more, ranks = [], [], []
        while True:
            chunks.append((ids & 255).astype(np.uint8).tobytes())
            longer = ids > 255
            more.append(np.packbits(longer, bitorder="little").tobytes())
            ones = np.add.reduceat(longer, np.arange(0, len(ids), _BLOCK), dtype=np.int64) if len(ids) else []
            ranks.append(np.concatenate([[0], np.cumsum(ones)]).astype("<u4").tobytes())
            ids = ids[longer] >> 8
            if not len(ids):
                return cls(chunks, more, ranks)

    def __len__(self) -> int:
        return len(self.chunks[0])

    def rank(self, level: int, i: int) -> int:
        """How many of the first ``i`` ids of a level continue on the next."""
        block = i // _BLOCK
        bits = self.more[level][block * _BLOCK // 8: (i + 7) // 8]
        return int(self.ranks[level][block]) + int(
            np.unpackbits(bits, count=i - block * _BLOCK, bitorder="little").sum())

    def __getitem__(self, i: int) -> int:
        """The id at one position; reads one chunk per level."""
        value, level = 0, 0
        while True:
            value |= int(self.chunks[level][i]) << (8 * level)
            if not self.more[level][i >> 3] >> (i & 7) & 1:
                return value
            i, level = self.rank(level, i), level + 1

    def slice(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """The ids in ``[start, stop)``."""
        values = self.chunks[level][start:stop].astype("<u4")
        first, last = self.rank(level, start), self.rank(level, stop)
        if last > first:
            bits = np.unpackbits(self.more[level][start // 8: (stop + 7) // 8], bitorder="little")
            longer = bits[start % 8: start % 8 + stop - start].astype(bool)
            values[longer] |= self.slice(first, last, level + 1) << 8
        return values


# The units that byte-level tokenizers merge on their own.
_UNITS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters outside these ranges may be letters in one Unicode version and unassigned in another; the merger
# cannot split very long runs of white space.
_UNUSUAL = re.compile("[^\0-\u02af\u0400-\u045f\u2010-\u2027\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]|\\s{1000}")


def _byte_of_character() -> dict[str, int]:
    """Vocabularies spell a visible byte as the character of that number, the others as U+0100 onwards."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in visible)
    return {**{chr(b): b for b in visible}, **{chr(256 + i): b for i, b in enumerate(hidden)}}


class ByteLevelEncoder:
    """A byte-level BPE tokenizer file, run by a faster merger where that gives the same ids.

    It does when the file's ids follow the order of its merges.  Texts with an
    added token, unusual characters or long white space, and tokenizers of other
    kinds, are left to the tokenizer itself.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark runs a task per core, so the tokenizer must not start threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merger = self._merger(json.loads(tokenizer_json))

    def _merger(self, spec: dict) -> tiktoken.Encoding | None:
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges") or spec["normalizer"]
                or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True)):
            return None
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        merged = [model["vocab"][a + b] for a, b in pairs]
        if any(a >= b for a, b in pairwise(merged)):
            return None
        byte = _byte_of_character()
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items() if token not in self.added}
        return tiktoken.Encoding("byte-level", pat_str=_UNITS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers."""
        if self.merger is None or _UNUSUAL.search(text) or any(token in text for token in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.merger.encode_ordinary(text), "<u4")


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: bytes) -> ByteLevelEncoder:
    """One encoder per Python worker."""
    return ByteLevelEncoder(tokenizer_json)


def _pack_range(tokenizer_json: bytes, id_column: str, text_column: str, end_id: int, segment_tokens: int):
    def segment(at: int, seq: int, before: int, docs: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        ids = np.concatenate([x for _, x in docs])
        codes = AddressableCodes.pack(ids)
        starts = np.cumsum([0, *[len(x) for _, x in docs]])[:-1].tolist()
        row = (at, seq, before, starts, len(ids), [c.tobytes() for c in codes.chunks],
               [m.tobytes() for m in codes.more], [r.tobytes() for r in codes.ranks])
        doc_ids = pa.array([[d for d, _ in docs]], pa.list_(id_type))
        return pa.RecordBatch.from_arrays([*arrays_of([[x] for x in row], _SEGMENT), doc_ids],
                                          [*[n for n, _ in _SEGMENT], "doc_ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        at, seq, before, docs, size = TaskContext.get().partitionId(), 0, 0, [], 0
        id_type = pa.int64()
        end = np.array([end_id], "<u4")
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            ids = batch.column(batch.schema.get_field_index(id_column))
            id_type = ids.type
            for doc_id, text in zip(ids.to_pylist(), texts_of(batch, text_column), strict=True):
                docs.append((doc_id, np.append(encoder.encode(text.decode("utf-8", "replace")), end)))
                size += len(docs[-1][1])
                if size >= segment_tokens:
                    yield segment(at, seq, before, docs, id_type)
                    seq, before, docs, size = seq + 1, before + size, [], 0
        if docs:
            yield segment(at, seq, before, docs, id_type)

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = END_ID,
                      segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode all texts and write their ids to ``path`` in identifier order.

    Every document ends with ``end_id``.  A missing or empty text gives only
    that id.  Rows with a missing identifier come first; rows with equal
    identifiers stay next to each other.  Identifiers may be of any type that Spark can sort.  A segment closes at the first
    document end past ``segment_tokens`` ids.
    """
    ordered = (docs.select(id_column, text_column).repartitionByRange(id_column)
               .sortWithinPartitions(id_column))
    pack = _pack_range(file_bytes(tokenizer_path), id_column, text_column, end_id, segment_tokens)
    schema = struct_of(_SEGMENT).add("doc_ids", T.ArrayType(ordered.schema[id_column].dataType))
    ordered.mapInArrow(pack, schema).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The segments in ``path``, each with ``first_token``: the ids in all segments before it."""
    segments = spark.read.parquet(path)
    # Segments know the ids before them in their range, so only ranges are added up: one row each, few enough for
    # Spark's driver and for every task.
    totals = sorted(tuple(r) for r in segments.groupBy("range").agg(F.sum("n_tokens")).collect())
    before = np.cumsum([0, *[n for _, n in totals]]).tolist()
    offsets = spark.createDataFrame([(r, b) for (r, _), b in zip(totals, before, strict=False)],
                                    "range int, range_start long")
    return (segments.join(F.broadcast(offsets), "range")
            .withColumn("first_token", F.col("range_start") + F.col("range_tokens")).drop("range_start"))


def _digests(id_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_type = batch.schema.field("doc_ids").type.value_type
            for row in batch.to_pylist():
                codes = AddressableCodes(row["chunks"], row["more"], row["ranks"])
                stops = [*row["doc_starts"][1:], len(codes)]
                spans = list(zip(row["doc_starts"], stops, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], id_type),
                     pa.array([row["first_token"] + a for a, _ in spans], pa.int64()),
                     pa.array([b - a for a, b in spans], pa.int64()),
                     pa.array([zlib.crc32(codes.slice(a, b).tobytes()) for a, b in spans], pa.int64())],
                    [id_column, "start", "n_tokens", "ids_crc32"])
    return run


def token_file_digests(segments: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per stored document: where its ids start, how many there are, and their CRC-32."""
    schema = T.StructType([T.StructField(id_column, segments.schema["doc_ids"].dataType.elementType),
                           *[T.StructField(n, T.LongType()) for n in ("start", "n_tokens", "ids_crc32")]])
    return segments.mapInArrow(_digests(id_column), schema)


def document_token_files(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and return a digest per document."""
    path = out_dir or new_run_dir(spark, "token-files")
    write_token_files(read_documents(spark, source_dir), path,
                      tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return token_file_digests(read_token_files(spark, path))
