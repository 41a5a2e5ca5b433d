"""Toxicity by a weighted finite-state grammar over clauses.

Five small transducers tag the words of a clause: insults, threats, targets
(whom it is said to), negations and reported speech.  Composed, they form one
automaton that reads a clause from left to right and emits a pattern each time
an insult or threat is reached: what it is, and whether it is aimed at someone,
negated, or only reported.  A document's score weighs the patterns it holds, so
"she said he is no fool" counts less than "you fool".

The weights, and the words and stems that insult in the corpus's own
languages, are learned from labelled documents; the word lists below are the
start.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.batches import append_columns, read_documents, texts_of

# Words that start each transducer's list: English, German, French, Spanish.
INSULTS = "idiot idiots moron scum stupid dumb trash loser worthless pathetic disgusting dummkopf abschaum crétin ordure imbécile escoria basura"
THREATS = "kill hurt destroy beat punish shoot töten umbringen vernichten tuer détruire frapper matar destruir golpear"
TARGETS = "you your he his she her they them their du dich ihr euch er sie tu te toi vous il elle ils usted ustedes él ella ellos"
NEGATIONS = "not no never nobody neither nor isn't aren't nicht kein keine nie ne pas jamais aucun nunca jamás ningún"
REPORTS = "said says told wrote called calls quoted reported claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó"

NEGATED_WORDS = 3  # a negation reaches over so many following words
SAMPLE_DOCUMENTS = 20_000  # most labelled documents to learn from
LEXICON_SIZE = 2_000  # most words and stems that are learned
EVIDENCE = 15.0  # least log-likelihood ratio of a learned word or stem
STEM_LETTERS = (4, 5, 6, 7, 8)

# A pattern is insult (0) or threat (8), plus 1 if aimed at someone, 2 if negated, 4 if reported.
# Log-odds that each pattern adds before anything is learned.
PRIOR = np.array([2.0, 3.0, 0.5, 1.0, 0.5, 1.0, 0.2, 0.4, 0.5, 3.0, 0.1, 0.5, 0.1, 1.0, 0.0, 0.2])
PRIOR_BIAS = -3.0

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or b == 39 else 32 for b in range(256))
_CLAUSES = re.compile(rb"[.!?;:\n]+")


def _tags(words: str) -> frozenset[bytes]:
    return frozenset(w.encode() for w in words.split())


@dataclass
class ClauseGrammar:
    """The composed transducers and the weights of their patterns."""

    learned: frozenset[bytes] = frozenset()  # whole words, and stems that end in "*"
    weights: np.ndarray = field(default_factory=lambda: PRIOR.copy())
    bias: float = PRIOR_BIAS

    def __post_init__(self):
        self.known: dict[bytes, str] = {w: "insult" for w in _tags(INSULTS)}
        for tag, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)):
            self.known |= dict.fromkeys(_tags(words), tag)
        self.strong = frozenset(w for w, tag in self.known.items() if tag in ("insult", "threat"))
        self.seen: dict[bytes, bool] = {}

    def is_insult(self, word: bytes) -> bool:
        return word in self.learned or any(word[:n] + b"*" in self.learned for n in STEM_LETTERS if len(word) > n)

    def _charged(self, words: list[bytes]) -> bool:
        """Whether any word is an insult or threat; each distinct word is judged once."""
        judged = list(map(self.seen.get, words))
        if None in judged:
            if len(self.seen) > 300_000:
                self.seen.clear()
            for word in {w for w, j in zip(words, judged, strict=True) if j is None}:
                self.seen[word] = word in self.strong or self.is_insult(word)
                if self.seen[word]:
                    return True
        return True in judged

    def clause_patterns(self, words: list[bytes]) -> Iterator[int]:
        """Run the automaton over one clause; its state is (aimed, negated words left, reported)."""
        aimed = any(self.known.get(w) == "target" for w in words)
        negated, reported = 0, False
        for word in words:
            tag = self.known.get(word)
            if tag in (None, "target") and self.is_insult(word):
                tag = "insult"
            if tag in ("insult", "threat"):
                yield 8 * (tag == "threat") + aimed + 2 * (negated > 0) + 4 * reported
            negated = NEGATED_WORDS if tag == "negation" else max(0, negated - 1)
            reported = reported or tag == "report"

    def patterns(self, text: bytes) -> np.ndarray:
        """How often each pattern occurs in a text."""
        counts = np.zeros(16)
        if self._charged(text.translate(_LETTERS).split()):
            for clause in _CLAUSES.split(text):
                for pattern in self.clause_patterns(clause.translate(_LETTERS).split()):
                    counts[pattern] += 1
        return counts

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Probability that a text is toxic, from its pattern counts (one row per text)."""
        return 1 / (1 + np.exp(-(np.log1p(counts) @ self.weights + self.bias)))


def _word_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word and stem: how many toxic and how many other texts of this task hold it."""
    found = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(texts_of(batch, "text"), batch.column("toxic").to_pylist(), strict=True):
            words = set(text.translate(_LETTERS).split())
            found[toxic].update(words | {w[:n] + b"*" for w in words for n in STEM_LETTERS if len(w) > n})
    units = list(found[0].keys() | found[1].keys())
    for i in range(0, len(units), 50_000):
        part = units[i:i + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.binary()), *[pa.array([found[k][u] for u in part], pa.int64()) for k in (1, 0)]],
            ["unit", "toxic", "clean"])


def _learn_words(sample: DataFrame, n_toxic: int, n_clean: int) -> frozenset[bytes]:
    """Words and stems that occur in toxic documents far more often than chance allows."""
    units = (sample.mapInArrow(_word_units, "unit binary, toxic bigint, clean bigint")
             .groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    share = n_toxic / (n_toxic + n_clean)
    inside = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = F.col("toxic") * F.log(inside / share) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - inside) / (1 - share))).otherwise(0)
    best = (units.where(F.col("toxic") > 0).withColumn("evidence", evidence)
            .where((F.col("evidence") > EVIDENCE) & (inside > 0.5 + share / 2))
            .orderBy(F.desc("evidence"), "unit").limit(LEXICON_SIZE).select("unit"))
    return frozenset(bytes(r.unit) for r in best.collect())


def _fit(counts: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method, drawn towards the prior weights."""
    x = np.column_stack([np.log1p(counts), np.ones(len(counts))])
    prior = np.append(PRIOR, PRIOR_BIAS)
    weights, pull = prior.copy(), np.append(np.full(16, 1.0), 0.01)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + pull * (weights - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
        weights = weights - step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
    return weights[:-1], float(weights[-1])


def learn_grammar(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "toxic", sample_documents: int = SAMPLE_DOCUMENTS) -> ClauseGrammar:
    """Learn insulting words and pattern weights from labelled documents.

    At most ``sample_documents`` labels are used, those with the smallest
    hashes of their identifiers.  Labels that are missing or not 0 or 1 are left out.  With no
    usable labels, or with only one kind, the grammar keeps its starting word lists and weights.
    """
    chosen = (labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("toxic"))
              .where(F.col("toxic").isin(0, 1) & F.col("_id").isNotNull())
              .orderBy(F.xxhash64("_id"), "_id", "toxic").limit(sample_documents))
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"))
    sample = texts.join(F.broadcast(chosen), "_id").select("text", "toxic")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ClauseGrammar()
    grammar = ClauseGrammar(_learn_words(sample, sizes[1], sizes[0]))
    counted = append_columns(sample, "text", [("patterns", "array<int>")], _pattern_counts(grammar))
    tallied = counted.groupBy("patterns", "toxic").count().collect()
    rows = np.repeat(np.arange(len(tallied)), [r["count"] for r in tallied])
    grammar.weights, grammar.bias = _fit(np.array([r.patterns for r in tallied], float)[rows],
                                         np.array([r.toxic for r in tallied])[rows])
    return grammar


def _pattern_counts(grammar: ClauseGrammar):
    return lambda: lambda texts: [[grammar.patterns(t).astype(int).tolist() for t in texts]]


def score_toxicity(docs: DataFrame, grammar: ClauseGrammar, text_column: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to each row.

    A text without insults or threats, also a missing or empty one, gets the
    score of no evidence.  Nothing is shuffled.
    """
    def prepare():
        return lambda texts: [grammar.score(np.array([grammar.patterns(t) for t in texts]).reshape(-1, 16))]
    return append_columns(docs, text_column, [("toxicity", "double")], prepare)


def held_out(folds: int, fold: int, id_column: str = "doc_id"):
    """Whether a row belongs to the fold that is never learned from."""
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(folds)) == fold


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents; every fifth document's label is held out for measuring accuracy."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    grammar = learn_grammar(docs, read_documents(spark, source_dir, "labels").where(~held_out(5, 0)))
    return score_toxicity(docs, grammar).select(
        "doc_id", held_out(5, 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
