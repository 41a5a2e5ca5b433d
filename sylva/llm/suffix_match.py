"""Benchmark decontamination with a generalised suffix automaton.

The benchmark items, reduced to their words, are compiled into one automaton
that recognises every run of words of every item.  A document's words are
streamed through it; after each word the automaton's state gives the longest
run ending there that some item contains.  Where that run reaches the window
length, its words are hits.  Items shorter than the window count when they
occur whole.

A large benchmark is dealt to several automata of bounded size.  Tasks build them; the
documents pass one after the other, and what each one finds is merged by document.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.batches import append_columns, read_documents, stored, texts_of
from sylva.llm.exact_dedup import whole_runs

WINDOW = 13
MAX_SHARE = 20  # contaminated when at least one word in so many is a hit
SHARD_WORDS = 250_000  # of benchmark text in one automaton, to bound a task's memory
SPAN_COLUMNS = ("hit_starts", "hit_ends", "hit_byte_starts", "hit_byte_ends")

# Everything but 0-9, A-Z (lower-cased), a-z and bytes of non-ASCII characters separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton over the word ids of many items.

    ``step[s]`` maps a word id to the next state, ``link[s]`` is the state of the
    longest shorter suffix in another class, ``length[s]`` the longest run of
    state ``s``.
    """

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int = WINDOW):
        self.window = window
        self.word_ids: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        runs = []
        for item, text in items:
            run = [self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words_of(text)]
            if run:
                runs.append((item, run))
                state = 0
                for word in run:
                    state = self._extend(state, word)
        self.shortest = min((min(len(run), window) for _, run in runs), default=window)
        at_state: dict[int, dict[int, dict[str, None]]] = {}
        for item, run in runs:
            need, state, size = min(len(run), window), 0, 0
            for word in run:
                state, size = self.advance(state, size, word)
                if size >= need:
                    at_state.setdefault(self._suffix(state, need), {}).setdefault(need, {})[item] = None
        # Which items a state stands for: (length that must have matched, number of their list).
        # The windows of a passage that many items share have one list.
        numbers: dict[tuple[str, ...], int] = {}
        self.items = {state: [(need, numbers.setdefault(tuple(items), len(numbers))) for need, items in found.items()]
                      for state, found in at_state.items()}
        self.lists = list(numbers)

    def _extend(self, last: int, word: int) -> int:
        known = self.step[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, known, word)
        new = self._state({}, 0, self.length[last] + 1)
        while last != -1 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last != -1:
            target = self.step[last][word]
            self.link[new] = (target if self.length[target] == self.length[last] + 1
                              else self._split(last, target, word))
        return new

    def _state(self, step: dict[int, int], link: int, length: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _split(self, last: int, target: int, word: int) -> int:
        """Give the shorter runs of ``target`` a state of their own."""
        short = self._state(dict(self.step[target]), self.link[target], self.length[last] + 1)
        self.link[target] = short
        while last != -1 and self.step[last].get(word) == target:
            self.step[last][word] = short
            last = self.link[last]
        return short

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def advance(self, state: int, size: int, word: int) -> tuple[int, int]:
        """Read one word: the new state and the length of the longest run that ends here."""
        while word not in self.step[state]:
            state = self.link[state]
            if state == -1:
                return 0, 0
            size = self.length[state]
        return self.step[state][word], size + 1

    def matches(self, words: Sequence[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Maximal spans of hit words, as word positions, and the items behind them."""
        ids = list(map(self.word_ids.get, words))
        spans: list[tuple[int, int]] = []
        lists: set[int] = set()
        begin, end = 0, len(ids)
        while begin < end:
            # Only a stretch of known words that is long enough can hold a window.
            probe = begin + self.shortest - 1
            if probe >= end:
                break
            if ids[probe] is None:
                begin = probe + 1
                continue
            start = probe
            while start > begin and ids[start - 1] is not None:
                start -= 1
            if start > begin:
                begin = start
                continue
            state = size = 0
            while begin < end and ids[begin] is not None:
                state, size = self.advance(state, size, ids[begin])
                begin += 1
                if size >= self.shortest:
                    self._record(state, size, begin, spans, lists)
        return spans, {item for k in lists for item in self.lists[k]}

    def _record(self, state: int, size: int, end: int, spans: list[tuple[int, int]], lists: set[int]) -> None:
        longest = size if size >= self.window else 0
        while state > 0 and size >= self.shortest:
            for need, number in self.items.get(state, ()):
                if need <= size:
                    lists.add(number)
                    longest = max(longest, need)
            state = self.link[state]
            size = self.length[state]
        if longest:
            start = end - longest
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))


def _item_pieces(window: int, piece_words: int):
    """Items as words; long ones in pieces that overlap so that no window is lost."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item").to_pylist(), texts_of(batch, "text"), strict=True):
                words = words_of(text)
                stops = range(0, max(1, len(words) - window + 1), piece_words)
                pieces = [words[i:i + piece_words + window - 1] for i in stops] if words else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(pieces), pa.string()), pa.array([b" ".join(x) for x in pieces], pa.binary()),
                     pa.array([len(x) for x in pieces], pa.int64())], ["item", "words", "n"])
    return run


def _build_automata(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ("shard",)):
            items = zip(table.column("item").to_pylist(), table.column("words").to_pylist(), strict=True)
            built = pickle.dumps(ItemAutomaton(items, window), pickle.HIGHEST_PROTOCOL)
            yield pa.RecordBatch.from_arrays([table.column("shard").slice(0, 1).combine_chunks(), pa.array([built])],
                                             ["shard", "automaton"])
    return run


def item_automata(items: DataFrame, item_column: str = "item_id", text_column: str = "text",
                  window: int = WINDOW, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Compile benchmark items into automata of about ``shard_words`` words each, every one in a task of its own.

    Returns a stored table of ``shard`` and ``automaton``; it has no rows if no item has words.
    """
    listed = items.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"),
                          F.col(text_column).cast("binary").alias("text"))
    pieces = stored(listed.mapInArrow(_item_pieces(window, max(1, shard_words // 4)), "item string, words binary, n bigint"),
                    "benchmark-words")
    shards = -(-(pieces.agg(F.sum("n")).first()[0] or 0) // shard_words) or 1
    dealt = (pieces.select("item", "words").distinct()
             .withColumn("shard", F.pmod(F.xxhash64("item", "words"), F.lit(shards)).cast("int"))
             .repartition(shards, "shard").sortWithinPartitions("shard", "item"))
    return stored(dealt.mapInArrow(_build_automata(window), "shard int, automaton binary"), "benchmark-automata")


@lru_cache(maxsize=1)
def _loaded(automaton: bytes) -> ItemAutomaton:
    """One automaton per Python worker."""
    return pickle.loads(automaton)


def _match_texts(automaton):
    def prepare():
        found = _loaded(automaton.value)

        def match(texts: list[bytes]):
            n_words, starts, ends, first_bytes, last_bytes, items = [], [], [], [], [], []
            for text in texts:
                words = words_of(text)
                spans, hit = found.matches(words)
                n_words.append(len(words))
                starts.append([a for a, _ in spans])
                ends.append([b for _, b in spans])
                places = [m.span() for m in _WORD.finditer(text)] if spans else []
                first_bytes.append([places[a][0] for a, _ in spans])
                last_bytes.append([places[b - 1][1] for _, b in spans])
                items.append(sorted(hit))
            return n_words, starts, ends, first_bytes, last_bytes, items
        return match
    return prepare


_MATCHED = (("n_words", "bigint"), *((name, "array<int>") for name in SPAN_COLUMNS), ("item_ids", "array<string>"))


def find_benchmark_text(docs: DataFrame, items: DataFrame, text_column: str = "text",
                        item_column: str = "item_id", item_text_column: str = "text",
                        window: int = WINDOW, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Add to each document which of its words occur in benchmark items.

    New columns: ``n_words``, ``hit_starts`` and ``hit_ends`` (maximal spans of
    hit words), ``hit_byte_starts`` and ``hit_byte_ends`` (the same spans as UTF-8 byte offsets),
    ``n_hit``, and ``item_ids`` (sorted as text).  They replace columns of ``docs`` with these names.
    A missing text has no words; items
    without words are never found; a missing item identifier is reported as an
    empty string.  A benchmark of up to ``shard_words`` words is one automaton, and no document is
    shuffled.  A larger one has several: Spark's driver passes them on one at a time, and the documents are
    joined once with all that was found.
    """
    automata = item_automata(items, item_column, item_text_column, window, shard_words)
    shards = sorted(r[0] for r in automata.select("shard").collect())

    def matched(df: DataFrame, shard: int | None) -> DataFrame:
        # Bounded by shard_words, whatever the size of the benchmark.
        row = automata.where(F.col("shard") == shard).first() if shard is not None else None
        automaton = bytes(row["automaton"]) if row else pickle.dumps(ItemAutomaton([], window))
        return append_columns(df, text_column, _MATCHED, _match_texts(df.sparkSession.sparkContext.broadcast(automaton)))

    if len(shards) > 1:
        found = _merge_shards(docs, text_column, shards, matched)
    else:
        found = matched(docs, shards[0] if shards else None)
    hits = F.zip_with("hit_ends", "hit_starts", lambda b, a: b - a)
    new = {"n_hit", *(name for name, _ in _MATCHED)}
    return found.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in new], "n_words", *SPAN_COLUMNS,
                        F.aggregate(hits, F.lit(0).cast("long"), lambda s, x: s + x).alias("n_hit"), "item_ids")


def _merge_shards(docs: DataFrame, text_column: str, shards: Sequence[int], matched) -> DataFrame:
    """Match each automaton in a pass of its own and merge the spans by document."""
    # Rows are stored so that their numbers stay the same in every pass.
    rows = stored(docs.withColumn("_benchmark_row", F.monotonically_increasing_id()), "numbered-documents")
    passes = [stored(matched(rows.select("_benchmark_row", text_column), k).drop(text_column)
                     .where((F.size("hit_starts") > 0) | F.lit(k == shards[0])), "benchmark-hits") for k in shards]

    def join(done, x):
        """Append a span, or extend the last one where they touch."""
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["a"].alias("a"), F.greatest(last["b"], x["b"]).alias("b"),
                          last["c"].alias("c"), F.greatest(last["d"], x["d"]).alias("d"))
        return F.when((F.size(done) > 0) & (last["b"] >= x["a"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))
                      ).otherwise(F.concat(done, F.array(x)))

    spans = F.arrays_zip(*[F.col(name).alias(c) for name, c in zip(SPAN_COLUMNS, "abcd", strict=True)])
    by_row = (reduce(DataFrame.unionByName, passes).groupBy("_benchmark_row")
              .agg(F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list(spans))).alias("every"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids")))
    merged = by_row.withColumn("spans", F.aggregate("every", F.slice("every", 1, 0), join)).select(
        "_benchmark_row", "n_words", *[F.col(f"spans.{c}").alias(name) for c, name in zip("abcd", SPAN_COLUMNS, strict=True)],
        "item_ids")
    new = {"_benchmark_row", "n_hit", *(name for name, _ in _MATCHED)}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in new]
    return rows.select("_benchmark_row", *kept).join(merged, "_benchmark_row")


def is_contaminated(n_words: str = "n_words", n_hit: str = "n_hit", max_share: int = MAX_SHARE):
    """Whether at least one word in ``max_share`` is a hit."""
    return (F.col(n_hit) > 0) & (F.lit(max_share) * F.col(n_hit) >= F.col(n_words))


def without_benchmark_text(text_column: str = "text") -> Column:
    """The text with every hit span cut out, from its first word to its last; other texts stay as they are."""
    text = F.col(text_column).cast("binary")
    begins = F.concat(F.array(F.lit(0)), F.col("hit_byte_ends"))
    ends = F.concat(F.col("hit_byte_starts"), F.array(F.octet_length(text)))
    parts = F.zip_with(begins, ends, lambda a, b: F.substr(text, a + 1, b - a))
    cut = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part)).cast("string")
    return F.when(F.size("hit_starts") > 0, cut).otherwise(F.col(text_column))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words found in benchmark items, and whether that is too many."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    found = find_benchmark_text(docs, read_documents(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
