"""Language-model scores from a hashed maximum-entropy model.

The probability of a word is split into two factors: that of its class, given the
words before it, and that of the word within its class, given the same words.  A
word's class is a hash of its ending, which says much about language and part
of speech.  Both softmaxes are themselves factored into two-way choices: the
classes, and the words of each class, are the leaves of Huffman trees, so that
frequent words take few choices and all probabilities still sum to one.

Every choice is a logistic regression.  It starts from the corpus's counts, and
adds weights for the previous word, the word two back (a skip), and the endings of
the previous word and of both.  The weights lie in a hashed table
whose size follows the corpus.  They are trained by gradient updates: each task
sums the gradients of its texts, and Spark adds them up by blocks of the table.
A task sends a whole table of sums, so it reads enough texts to be worth one.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.batches import append_columns, read_documents, stored, texts_of

CLASSES = 128
KINDS = 4  # of features, each with its own part of the weight table
TOKENS_PER_SLOT = 32  # training tokens for each weight, which sets the table's size
LEAST_SLOTS, MOST_SLOTS = 1 << 16, 1 << 22  # a multiple of the least; the most fits into every Python worker
BLOCK_SLOTS = 1 << 14  # gradients are summed by blocks
TOKENS_PER_SUM = 2  # training tokens that a task reads for each weight, at least; this keeps the sums smaller than the texts
SCALE = 1024  # of gradients, to send them in half precision
FREQUENT_WORDS = 200_000  # words with a leaf of their own; a class's other words share one, and their counts are joined
ROUNDS = 2  # each trains on its own part of the texts
STEP = 0.5
PULL = 8.0  # towards zero, for weights with little evidence
CHUNK_TOKENS = 16_384
GROUP_TEXTS = 512  # split into words at once
END = b""  # the token after the last word


def word_class(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % CLASSES


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The tokens of all texts, end to end, with A-Z in lower case, and each text's number of tokens."""
    # Only ASCII functions follow, which take any bytes.
    whole = pa.array(texts, pa.large_binary()).view(pa.large_string())
    whole = pc.ascii_lower(pc.ascii_ltrim_whitespace(whole))
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    # After a space at its end, a text's last part is empty: the end token.
    ended = pc.if_else(pc.equal(whole, empty), whole, pc.binary_join_element_wise(whole, empty, space))
    parts = pc.ascii_split_whitespace(ended)
    return parts.flatten().view(pa.large_binary()), np.diff(parts.offsets.to_numpy())


def _bytes_of(words: pa.Array) -> list[bytes]:
    return words.to_numpy(zero_copy_only=False).tolist()


def _groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    return (texts[i:i + GROUP_TEXTS] for i in range(0, len(texts), GROUP_TEXTS))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of some texts at a time."""
    for batch in batches:
        for texts in _groups(texts_of(batch, "text")):
            words, n = split_words(texts)[0].value_counts().flatten()
            words = words.cast(pa.binary())
            classes = pa.array(map(word_class, _bytes_of(words)), pa.int32())
            yield pa.RecordBatch.from_arrays([words, n, classes], ["word", "n", "class"])


@dataclass
class Choices:
    """The two-way choices that lead to each leaf, end to end."""

    nodes: np.ndarray
    signs: np.ndarray  # -1 for a node's second side, else 1
    starts: np.ndarray  # of each leaf's choices
    sizes: np.ndarray
    odds: np.ndarray  # log-odds of each node's second side, from counts alone
    hashes: np.ndarray  # of each node


def choices_of(weights: np.ndarray, groups: np.ndarray) -> Choices:
    """Huffman trees over the leaves of each group, and one over the groups."""
    n = len(weights)
    parent, side, odds = [-1] * 2 * n, [False] * 2 * n, []
    new = n

    def merged(heap: list[tuple[float, int]]) -> tuple[float, int]:
        nonlocal new
        heapq.heapify(heap)
        while len(heap) > 1:
            low = heapq.heappop(heap)
            high = heap[0]
            parent[low[1]] = parent[high[1]] = new
            side[low[1]] = True
            odds.append(math.log(low[0] / high[0]))
            heapq.heapreplace(heap, (low[0] + high[0], new))
            new += 1
        return heap[0]

    order = np.argsort(groups, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(groups[order])) + 1)
    merged([merged(list(zip(weights[part].tolist(), part.tolist(), strict=True))) for part in parts])
    leaves, at, found = np.arange(n), np.arange(n), []
    parent, side = np.array(parent), np.array(side)
    while len(leaves):
        up = parent[at]
        leaves, at, up = leaves[up >= 0], at[up >= 0], up[up >= 0]
        found.append((leaves, up - n, side[at]))
        at = up
    leaf, nodes, sides = map(np.concatenate, zip(*found, strict=True))
    order, sizes = np.argsort(leaf, kind="stable"), np.bincount(leaf, minlength=n)
    return Choices(nodes[order].astype(np.int32), np.where(sides[order], -1, 1).astype("f4"), np.cumsum(sizes) - sizes, sizes,
                   np.array(odds, "f4"), _mixed(np.arange(len(odds))))


@dataclass
class FrequentWords:
    """What every task knows of the vocabulary: the most frequent words, and what is left in each class."""

    words: list[bytes]
    counts: np.ndarray
    class_tokens: np.ndarray  # training tokens of each class
    class_words: np.ndarray  # distinct words of each class

    def __post_init__(self):
        self.index = pa.array(self.words, pa.large_binary())
        own = np.array([*map(word_class, self.words)], np.int64)
        self.classes = np.append(own, np.arange(CLASSES))  # of each leaf: the words, then the classes' other words
        self.log_counts = np.log10(np.append(self.counts, np.zeros(CLASSES)) + 1.0)
        rest = (self.class_tokens - np.bincount(own, self.counts, CLASSES)
                + self.class_words - np.bincount(own, minlength=CLASSES) + 1)
        self.log_rest = np.append(np.zeros(len(own)), np.log10(rest))
        self.choices = choices_of(np.append(self.counts + 1.0, rest), self.classes)

    def lookup(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[list[bytes]]]:
        """The leaf of every token, end to end, each text's length, and its rare words."""
        words, sizes = split_words(texts)
        found = pc.index_in(words, value_set=self.index)
        leaves = found.fill_null(0).to_numpy().astype(np.int64)
        unknown = np.flatnonzero(found.is_null().to_numpy(zero_copy_only=False))
        rare = _bytes_of(words.take(pa.array(unknown)))
        leaves[unknown] = [len(self.words) + word_class(w) for w in rare]
        ends = np.searchsorted(unknown, np.cumsum(sizes)).tolist()
        return leaves, sizes, [rare[i:j] for i, j in zip([0, *ends], ends)]


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 32-bit hashes of integers."""
    x = values.astype(np.uint32) * np.uint32(0x9E3779B1)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x85EBCA77)
    return x ^ (x >> np.uint32(13))


def context_keys(leaves: np.ndarray, sizes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """For each kind of feature, a hash of every token's context; nothing stands before a text's first word."""
    place = np.arange(len(leaves)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    back = [np.where(place >= k, np.roll(leaves, k), -1) for k in (1, 2)]
    ending = [np.where(b >= 0, classes[b], CLASSES) for b in back]
    return np.stack([*map(_mixed, back), _mixed(ending[0]), _mixed(ending[0] * (CLASSES + 1) + ending[1])])


# No index below is out of range; numpy's "clip" is faster than looking for one.
def _paths(choices: Choices, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of all choices that lead to the leaves, their number for each leaf, and where each leaf's begin."""
    n = choices.sizes[leaves]
    begins = np.cumsum(n) - n
    at = np.repeat(choices.starts[leaves] - begins, n)
    at += np.arange(len(at))
    return at, n, begins


def _slots(keys: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """The place of each context and node in a table of any size; overwrites ``keys``."""
    keys ^= hashes
    keys *= np.uint32(0xC2B2AE3D)
    slots = keys * np.uint64(size)
    slots >>= np.uint64(32)
    return slots.view(np.int64)


def _slopes(odds: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Slope and curvature of each choice's loss, as real and imaginary parts."""
    missed = 1 / (1 + np.exp(-odds))
    both = np.empty(len(missed), "c8")
    both.real, both.imag = missed * signs, missed * (1 - missed)
    return both


def _chunks(choices: Choices, weights: np.ndarray, leaves: np.ndarray, keys: np.ndarray
            ) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]]:
    """For some tokens at a time: their places, where their choices start, table slots by kind, signs of the
    sides taken, and log-odds against these sides."""
    parts = weights.reshape(KINDS, -1)
    # Equal words after equal words follow each other, as they need the same parts of the table.
    order = np.argsort((leaves << 32) + np.roll(leaves, 1))
    for first in range(0, len(leaves), CHUNK_TOKENS):
        some = order[first:first + CHUNK_TOKENS]
        at, n, begins = _paths(choices, leaves[some])
        nodes, signs = choices.nodes.take(at, mode="clip"), choices.signs.take(at, mode="clip")
        hashes, odds, slots = choices.hashes.take(nodes, mode="clip"), choices.odds.take(nodes, mode="clip"), []
        for part, key in zip(parts, keys, strict=True):
            slots.append(_slots(np.repeat(key[some], n), hashes, len(part)))
            odds += part.take(slots[-1], mode="clip")
        odds *= signs
        yield some, begins, slots, signs, odds


def token_log10(known: FrequentWords, weights: np.ndarray, leaves: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """log10 probability of each token's leaf, given the tokens before it."""
    out = np.zeros(len(leaves))
    keys = context_keys(leaves, sizes, known.classes)
    for some, begins, _, _, odds in _chunks(known.choices, weights, leaves, keys):
        np.clip(odds, -80, 80, out=odds)
        out[some] = np.add.reduceat(np.log(1 + np.exp(odds)), begins) / -np.log(10)
    return out


def add_gradients(known: FrequentWords, weights: np.ndarray, leaves: np.ndarray, sizes: np.ndarray,
                  sums: np.ndarray) -> None:
    """Add each weight's slope and curvature over the given tokens to ``sums``, as real and imaginary parts."""
    keys = context_keys(leaves, sizes, known.classes)
    if not weights.any():
        return _add_first_gradients(known.choices, keys, leaves, sums)
    for _, _, slots, signs, odds in _chunks(known.choices, weights, leaves, keys):
        both = _slopes(odds, signs)
        for part, slot in zip(sums.reshape(KINDS, -1), slots, strict=True):
            np.add.at(part, slot, both)


def _add_first_gradients(choices: Choices, keys: np.ndarray, leaves: np.ndarray, sums: np.ndarray) -> None:
    """The same while all weights are zero: a leaf's gradients are then equal in all contexts, so a word that
    recurs in a context is added once, times its number."""
    for part, key in zip(sums.reshape(KINDS, -1), keys, strict=True):
        pairs, times = np.unique((leaves.astype(np.uint64) << np.uint64(32)) + key, return_counts=True)
        own, key = (pairs >> np.uint64(32)).view(np.int64), pairs.astype(np.uint32)
        for first in range(0, len(own), CHUNK_TOKENS):
            some = slice(first, first + CHUNK_TOKENS)
            at, n, _ = _paths(choices, own[some])
            nodes, signs = choices.nodes.take(at, mode="clip"), choices.signs.take(at, mode="clip")
            both = _slopes(choices.odds.take(nodes, mode="clip") * signs, signs)
            both *= np.repeat(times[some].astype("f4"), n)
            np.add.at(part, _slots(np.repeat(key[some], n), choices.hashes.take(nodes, mode="clip"), len(part)), both)


def _gradients(vocabulary, weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = vocabulary.value, weights.value
        sums = np.zeros(len(table), "c8")
        for batch in batches:
            for texts in _groups(texts_of(batch, "text")):
                leaves, sizes, _ = known.lookup(texts)
                add_gradients(known, table, leaves, sizes, sums)
        if sums.any():
            for block in range(len(table) // BLOCK_SLOTS):
                part = sums[block * BLOCK_SLOTS:(block + 1) * BLOCK_SLOTS].view("f4")
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([(part / SCALE).astype("f2").tobytes()], pa.binary())],
                                                 ["block", "sums"])
    return run


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's sums over all tasks, one task's block at a time, as the change of its weights."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            totals[block] = totals.get(block, 0.0) + np.frombuffer(sums, "f2").astype(float) * SCALE
    changes = [-STEP * slope / (curve + PULL) for slope, curve in (t.reshape(-1, 2).T for t in totals.values())]
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()),
                                      pa.array([c.astype("f4").tobytes() for c in changes], pa.binary())], ["block", "sums"])


@dataclass
class MaxentModel:
    """Word counts of the corpus and the trained weights."""

    counts: DataFrame  # word, n, class: every distinct training token
    frequent: FrequentWords
    weights: np.ndarray
    tokens: int
    words: int


def train(docs: DataFrame, text_column: str = "text", frequent_words: int = FREQUENT_WORDS,
          rounds: int = ROUNDS) -> MaxentModel:
    """Count and train over every text of ``docs``; a missing text counts as an empty one."""
    spark = docs.sparkSession
    texts = docs.select(F.col(text_column).alias("text"))
    counts = stored(texts.mapInArrow(_count_words, "word binary, n bigint, class int")
                    .groupBy("word").agg(F.sum("n").alias("n"), F.first("class").alias("class")), "word-counts")
    by_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in by_class:
        class_tokens[r["class"]], class_words[r["class"]] = r.n, r.v
    top = counts.select("word", "n").orderBy(F.desc("n"), "word").limit(frequent_words).toArrow()
    frequent = FrequentWords(top.column("word").to_pylist(), top.column("n").to_numpy(), class_tokens, class_words)
    shared = spark.sparkContext.broadcast(frequent)
    wanted = int(class_tokens.sum()) // TOKENS_PER_SLOT // LEAST_SLOTS * LEAST_SLOTS
    weights = np.zeros(min(MOST_SLOTS, max(LEAST_SLOTS, wanted)), "f4")
    tasks = max(1, int(class_tokens.sum()) // rounds // TOKENS_PER_SUM // len(weights))
    for k in range(rounds):
        part = texts.where(F.pmod(F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")), F.lit(rounds)) == k)
        sums = part.coalesce(tasks).mapInArrow(_gradients(shared, spark.sparkContext.broadcast(weights)), "block int, sums binary")
        changes = sums.repartition("block").mapInArrow(_add_blocks, sums.schema).toArrow()
        weights = weights.copy()
        for block, change in zip(changes.column("block").to_pylist(), changes.column("sums").to_pylist(), strict=True):
            weights[block * BLOCK_SLOTS:(block + 1) * BLOCK_SLOTS] += np.frombuffer(change, "f4")
    return MaxentModel(counts, frequent, weights, int(class_tokens.sum()), int(class_words.sum()))


def score(docs: DataFrame, model: MaxentModel, text_column: str = "text",
          carry: Sequence[str] | None = None) -> DataFrame:
    """Add log10 probabilities to each row's columns, or to those named in ``carry``.

    New columns: ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``base_score`` (add-one unigram model) and ``lm_score`` (this
    model).  Every row gets a score; a missing or empty text is one end token.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(model.frequent)
    weights = spark.sparkContext.broadcast(model.weights)

    def prepare():
        known = vocabulary.value

        def compute(texts: list[bytes]):
            sizes, seen, counts, chances, rare = [], [], [], [], []
            for group in _groups(texts):
                leaves, n, unseen = known.lookup(group)
                first = np.cumsum(n) - n
                chance = token_log10(known, weights.value, leaves, n) - known.log_rest[leaves]
                sizes += n.tolist()
                seen += np.add.reduceat((leaves < len(known.words)).astype(np.int64), first).tolist()
                counts += np.add.reduceat(known.log_counts[leaves], first).tolist()
                chances += np.add.reduceat(chance, first).tolist()
                rare += unseen
            return sizes, seen, counts, chances, rare
        return compute

    names = {"n_tokens", "n_known", "base_score", "lm_score"}
    kept = [c for c in (docs.columns if carry is None else carry) if c.lower() not in names]
    new = [("_tokens", "bigint"), ("_seen", "bigint"), ("_counts", "double"), ("_chances", "double"),
           ("_rare", "array<binary>")]
    rows = stored(append_columns(docs, text_column, new, prepare).select(*kept, *[name for name, _ in new])
                  .withColumn("_row", F.monotonically_increasing_id()), "lm-rows")
    unseen = rows.select("_row", F.explode("_rare").alias("word"))
    # An inner join: words that training never saw add nothing to either sum.
    joined = unseen.join(model.counts.select("word", "n"), "word").groupBy("_row").agg(
        F.count(F.lit(1)).alias("_more_seen"), F.sum(F.log10(F.col("n") + 1)).alias("_more_counts"))
    more = F.coalesce("_more_counts", F.lit(0.0))
    every = np.log10(float(model.tokens + model.words + 1))
    return rows.join(joined, "_row", "left").select(
        *kept,
        F.col("_tokens").alias("n_tokens"),
        (F.col("_seen") + F.coalesce("_more_seen", F.lit(0))).alias("n_known"),
        (F.col("_counts") + more - F.col("_tokens") * F.lit(float(every))).alias("base_score"),
        (F.col("_chances") + more).alias("lm_score"))


def held_out(id_column: str = "doc_id") -> Column:
    """One document in seven is never trained on."""
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(7)) == 2


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of all documents, trained on those that are not held out."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    model = train(docs.where(~held_out()))
    return score(docs, model, carry=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", F.col("lm_score").alias("score"))
