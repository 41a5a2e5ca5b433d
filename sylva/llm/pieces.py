"""SentencePiece encoding that keeps source offsets, and decoding.

A text is normalised as the model prescribes: at each position the longest
entry of the model's compiled character map that matches there is replaced,
and every normalised byte remembers the source bytes it came from.  The
normalised text is then cut into pieces, and each piece is projected back to
a span of source bytes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sylva.llm.batches import append_columns, file_bytes, read_documents, tokenizer_file

SPACE = "▁"  # the character that stands for a space inside pieces


class CharacterMap:
    """The compiled map: a double-array trie of source strings and their replacements.

    The first four bytes give the trie's size.  A unit of the trie holds a label in
    its low byte, a leaf flag in bit 8 and the offset to its children above.  A
    leaf's value is where its zero-ended replacement begins behind the trie.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """The longest entry that starts at ``at``: its length and replacement."""
        if not self.units:
            return None
        found, node = None, self._child(self.units[0])
        for end in range(at, len(source)):
            node ^= source[end]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != source[end]:
                break
            node ^= self._child(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        begin = found[1]
        return found[0], self.replacements[begin:self.replacements.index(b"\0", begin)]

    @staticmethod
    def _child(unit: int) -> int:
        return unit >> 10 << ((unit & 512) >> 6)


class PieceEncoder:
    """Encodes as the model does, and tells each piece's source bytes.

    Pieces of the usual models never reach over the start of a word, so each distinct
    word is cut once and remembered; a model with other pieces cuts whole texts.
    """

    MAX_WORDS = 400_000  # of the cache, which then starts anew; results do not depend on it

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if any(p.type == p.USER_DEFINED for p in proto.pieces) or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models with user-defined pieces or spaces as suffixes are not supported")
        self.processor = SentencePieceProcessor(model_proto=model)
        rules = proto.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.dummy_prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.space = SPACE if rules.escape_whitespaces else " "
        # The same pieces with no normalisation of their own: it is done here.
        rules.precompiled_charsmap, rules.name = b"", "identity"
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self.cutter = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.unknown = self.processor.unk_id()
        self.piece_bytes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces],
                                    np.int32)
        self.by_word = self.space == SPACE and not any(
            re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces)
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, int] = {}
        self.ids = self.widths = np.zeros(0, np.int32)
        self.first = np.zeros(1, np.int64)

    def _learn(self, runs: list[str]) -> range:
        """Cut normalised runs; keep their ids and the bytes each piece covers."""
        cut = self.cutter.encode(runs, num_threads=1)
        ids = np.array([i for found in cut for i in found], np.int32)
        widths = self.piece_bytes[ids]
        if (ids == self.unknown).any():
            surfaces = self.cutter.encode(runs, out_type=str, num_threads=1)
            widths = np.array([self.piece_bytes[i] if i != self.unknown else len(s.encode())
                               for found, pieces in zip(cut, surfaces, strict=True)
                               for i, s in zip(found, pieces, strict=True)], np.int32)
        begin = len(self.first) - 1
        self.ids, self.widths = np.concatenate([self.ids, ids]), np.concatenate([self.widths, widths])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([len(c) for c in cut], dtype=np.int64)])
        return range(begin, begin + len(runs))

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text and, for each of its bytes and its end, the source byte offset.

        No offsets are given where only spaces were escaped and a prefix added.
        """
        if not text:
            return "", None
        if self.map is None and not self.squeeze:
            return (self.space if self.dummy_prefix else "") + text.replace(" ", self.space), None
        source, space = text.encode(), self.space.encode()
        out: list[bytes] = []
        origin: list[int] = []
        at, after_space = 0, self.squeeze
        while at < len(source):
            found = self.map.longest(source, at) if self.map else None
            if found is None:
                lead = source[at]
                width = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                found = width, source[at:at + width]
            width, new = found
            if self.squeeze and after_space:
                new = new.lstrip(b" ")
            if new:
                if not out and self.dummy_prefix:
                    out.append(space)
                    origin += [at] * len(space)
                after_space = self.squeeze and new.endswith(b" ")
                new = new.replace(b" ", space)
                out.append(new)
                origin += [at] * len(new)
            at += width
        whole, end = b"".join(out), len(source)
        while self.squeeze and whole.endswith(space):
            whole = whole[:-len(space)]
            end = origin[len(whole)]
        return whole.decode(), np.array([*origin[:len(whole)], end], np.int64)

    def _words(self, text: str) -> list[str] | None:
        """The words after each space sign; None where the text must be cut whole."""
        if not self.by_word or not text.startswith(SPACE):
            return None
        if SPACE * 2 not in text and not text.endswith(SPACE):
            return text[1:].split(SPACE)
        return [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", text)]

    def _cut(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and widths of normalised texts end to end, and where each text begins."""
        if len(self.words) > self.MAX_WORDS:
            self._forget()
        listed = [self._words(t) for t in texts]
        new = list({w for words in listed if words for w in words}.difference(self.words)) if self.by_word else []
        if new:
            self.words.update(zip(new, self._learn([SPACE + w for w in new]), strict=True))
        numbers, counts = [], []
        for text, words in zip(texts, listed, strict=True):
            found = map(self.words.__getitem__, words) if words is not None else self._learn([text] if text else [])
            before = len(numbers)
            numbers += found
            counts.append(len(numbers) - before)
        run = np.array(numbers, np.int64)
        sizes = self.first[run + 1] - self.first[run]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(ends[-1]) + np.repeat(self.first[run] - ends[:-1], sizes)
        return self.ids[at], self.widths[at], ends[np.cumsum([0, *counts])]

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and where each text begins (with a last end)."""
        ids, _, bounds = self._cut([self.normalise(t)[0] for t in texts])
        return ids, bounds

    def encode_spans(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """As ``encode``, with each piece's first source byte and the byte after its last.

        A piece made only of the added prefix covers no source byte.  A piece that
        comes from part of a source character covers the whole character's start.
        """
        normal = [self.normalise(t) for t in texts]
        ids, widths, bounds = self._cut([t for t, _ in normal])
        ends = np.cumsum(widths, dtype=np.int64)
        starts = ends - widths
        for k, (text, (form, origin)) in enumerate(zip(texts, normal, strict=True)):
            piece = slice(bounds[k], bounds[k + 1])
            if origin is None:
                origin = self._plain_origin(text, form)
            base = starts[piece.start] if piece.start < piece.stop else 0
            starts[piece], ends[piece] = origin[starts[piece] - base], origin[ends[piece] - base]
        return ids, starts, ends, bounds

    def _plain_origin(self, text: str, form: str) -> np.ndarray:
        """Source offsets where spaces were only escaped and a prefix added."""
        source = np.frombuffer(text.encode(), np.uint8)
        width = np.where(source == 32, len(self.space.encode()), 1)
        prefix = len(self.space.encode()) if form and self.dummy_prefix else 0
        return np.concatenate([np.zeros(prefix, np.int64), np.repeat(np.arange(len(source)), width), [len(source)]])

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The texts that lists of ids stand for."""
        return self.processor.decode(ids)


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker, so that later tasks find its words cached."""
    return PieceEncoder(model)


def _texts(texts: list[bytes]) -> list[str]:
    return [t.decode("utf-8", "replace") for t in texts]


def encode_documents(docs: DataFrame, model_path: str, text_column: str = "text", batch: int = 512) -> DataFrame:
    """Add each text's piece ids and the source bytes that each piece stands for.

    New columns: ``piece_ids``, ``piece_starts`` and ``piece_ends`` (byte
    offsets into the UTF-8 text, end exclusive).  A missing or empty text has
    empty lists.  Nothing is shuffled.
    """
    model = file_bytes(model_path)

    def prepare():
        encoder = _encoder(model)

        def encode(texts: list[bytes]):
            parts = [encoder.encode_spans(_texts(texts[i:i + batch])) for i in range(0, len(texts), batch)]
            sizes = np.concatenate([[0], *[np.diff(p[3]) for p in parts]]).cumsum().astype(np.int32)
            return [pa.ListArray.from_arrays(sizes, np.concatenate([p[k] for p in parts]).astype(np.int32))
                    for k in range(3)]
        return encode

    return append_columns(docs, text_column, [("piece_ids", "array<int>"), ("piece_starts", "array<int>"),
                                              ("piece_ends", "array<int>")], prepare)


def round_trip_digests(docs: DataFrame, model_path: str, text_column: str = "text", batch: int = 512) -> DataFrame:
    """Encode and decode each text; add the number of ids and digests of the results.

    New columns: ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas), ``decoded_sha256`` (of the decoded text) and ``spans_sha256`` (of the pieces' source
    bytes: all starts, then all ends, as little-endian 32-bit numbers).  For comparing the output of two
    runs or machines without storing the ids.
    """
    model = file_bytes(model_path)

    def prepare():
        encoder = _encoder(model)
        decimal = [str(i) for i in range(encoder.processor.get_piece_size())]

        def digest(texts: list[bytes]):
            counts, of_ids, of_text, of_spans = [], [], [], []
            for i in range(0, len(texts), batch):
                ids, starts, ends, bounds = encoder.encode_spans(_texts(texts[i:i + batch]))
                flat, starts, ends = ids.tolist(), starts.astype("<i4"), ends.astype("<i4")
                lists = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                counts += map(len, lists)
                of_ids += [hashlib.sha256(",".join(map(decimal.__getitem__, x)).encode()).hexdigest() for x in lists]
                of_text += [hashlib.sha256(t.encode()).hexdigest() for t in encoder.decode(lists)]
                of_spans += [hashlib.sha256(starts[a:b].tobytes() + ends[a:b].tobytes()).hexdigest()
                             for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            return counts, of_ids, of_text, of_spans
        return digest

    return append_columns(docs, text_column, [("n_tokens", "bigint"), ("ids_sha256", "string"),
                                              ("decoded_sha256", "string"), ("spans_sha256", "string")], prepare)


def document_pieces(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece encoding of all documents, checked by decoding, as digests per document."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    return round_trip_digests(docs, tokenizer_file("piece_bpe_32k.model", tokenizer_dir)).drop("text")
