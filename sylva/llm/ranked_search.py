"""Ranked lexical search with best positions.

Documents are reduced once to the terms that are asked for.  That table gives
the corpus statistics, and is then searched in shards of a few thousand
documents inside Spark tasks.  A shard keeps, for each term, its documents
ordered by what the term adds to their score, and the place of every document in
every list.

A query reads its lists from the top.  Each new document is looked up directly in
all lists, which completes its score and marks its places as seen.  The places
seen without a gap end deeper than the reading itself, so the impact at the first
gap of each list bounds all unseen documents more tightly than the last impact read.
Reading stops once that bound is strictly below the k-th best score; on equal
scores it goes on, since the smaller identifier wins.

Queries are taken in blocks of bounded size, each block against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from sylva.llm.batches import read_documents, stored

BLOCK_QUERIES = 2000     # queries, and different terms, that one pass over the documents serves
BLOCK_TERMS = 8192
SHARD_DOCUMENTS = 4096
_SHARD_PLACES = 1 << 25  # places held per shard, terms times documents
# Letters, digits and everything beyond ASCII make up terms; A-Z are lower-cased, the rest separates.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """Queries ``(identifier, counts of its terms)``; the driver holds one block at a time."""
    block, terms = [], set()
    for row in queries.toLocalIterator():
        counts = Counter(terms_of((row[1] or "").encode()))
        if block and (len(block) == BLOCK_QUERIES or len(terms | counts.keys()) > BLOCK_TERMS):
            yield block
            block, terms = [], set()
        block.append((row[0], counts))
        terms |= counts.keys()
    if block:
        yield block


def _term_counts(numbers: dict[bytes, int]):
    """Per document: its number of terms, and which of the numbered terms it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                lengths, sizes, terms, counts = [], [0], [], []
                for text in batch.column(1).cast(pa.binary()).to_pylist():
                    words = terms_of(text)
                    known = np.fromiter(filter(None, map(numbers.get, words)), np.int32)
                    term, count = np.unique(known, return_counts=True)
                    lengths.append(len(words))
                    sizes.append(sizes[-1] + len(term))
                    terms.append(term)
                    counts.append(count)
                offsets = pa.array(sizes, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(lengths, pa.int64()),
                     *[pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x).astype(np.int32)))
                       for x in (terms, counts)]], names=["_id", "length", "terms", "counts"])
    return run


class ImpactLists:
    """One shard: each term's documents by falling impact, and every document's place in every list."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((doc, -impact, term))
        self.docs, self.impacts, term = doc[order], impact[order], term[order]
        self.sizes = np.bincount(term, minlength=n_terms)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.places = np.full((n_terms, n_docs), -1, np.int16)
        self.places[term, self.docs] = np.arange(len(term)) - self.starts[term]

    def top(self, terms: np.ndarray, repeats: np.ndarray, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents and their scores (positive and at least ``floor``), best first."""
        held = self.sizes[terms] > 0
        terms, repeats = terms[held], repeats[held]
        starts, sizes = self.starts[terms], self.sizes[terms]
        edges = np.cumsum(sizes + 1) - sizes - 1   # one more place per list, never seen, ends it
        seen = np.zeros(int((sizes + 1).sum()), bool)
        gap = np.zeros(len(terms), np.int64)
        known = np.zeros(self.places.shape[1], bool)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        read, depth = 0, 8
        while len(terms):
            at = np.arange(read, depth)
            inside = at < sizes[:, None]
            fresh = self.docs[(starts[:, None] + at)[inside]]
            fresh = np.unique(fresh[~known[fresh]])
            known[fresh] = True
            place = self.places[terms[:, None], fresh]
            hit = place >= 0
            impact = np.where(hit, self.impacts[np.where(hit, starts[:, None] + place, 0)], 0)
            seen[(edges[:, None] + place)[hit]] = True
            docs = np.concatenate([docs, fresh])
            scores = np.concatenate([scores, repeats @ impact])
            for i, (edge, size, first) in enumerate(zip(edges.tolist(), sizes.tolist(), gap.tolist())):
                gap[i] += seen[edge + first:edge + size + 1].argmin()
            unread = gap < sizes
            bound = int(repeats[unread] @ self.impacts[(starts + gap)[unread]])
            kth = int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0
            if bound == 0 or bound < max(kth, floor):
                break
            read, depth = depth, 2 * depth
        best = np.lexsort((docs, -scores))[:k]
        best = best[scores[best] >= max(floor, 1)]
        return docs[best], scores[best]


def _search(queries: list[tuple[object, np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int,
            k: int, query_type: pa.DataType):
    shard_docs = max(1, min(SHARD_DOCUMENTS, _SHARD_PLACES // len(weights)))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, shard_docs - size)
                held.append(part)
                size += part.num_rows
                batch = batch.slice(part.num_rows)
                if size == shard_docs:
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def lists(shard: pa.Table) -> ImpactLists:
        terms, counts = (shard.column(c).combine_chunks() for c in ("terms", "counts"))
        sizes = pc.list_value_length(terms).to_numpy(zero_copy_only=False)
        term, count = (x.flatten().to_numpy().astype(np.int64) for x in (terms, counts))
        doc = np.repeat(np.arange(len(sizes)), sizes)
        damping = 25 + 75 * shard.column("length").to_numpy() * n_docs // n_terms
        impact = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * damping[doc]))
        some = impact > 0
        return ImpactLists(term[some], doc[some], impact[some], len(weights), len(sizes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = [[0] * k for _ in queries]  # each query's best scores in this task so far
        for shard in shards(batches):
            shard = shard.take(pc.sort_indices(shard, [("_id", "ascending")]))
            index = lists(shard)
            rows, scores, number = [], [], []
            for q, (_, terms, repeats) in enumerate(queries):
                docs, found = index.top(terms, repeats, k, reached[q][-1])
                if len(docs):
                    reached[q] = sorted([*reached[q], *found.tolist()], reverse=True)[:k]
                    rows.append(docs)
                    scores.append(found)
                    number.append(np.full(len(docs), q))
            if rows:
                number = np.concatenate(number)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number), pa.array([queries[q][0] for q in number.tolist()], query_type),
                     shard.column("_id").take(pa.array(np.concatenate(rows))).combine_chunks(),
                     pa.array(np.concatenate(scores))], names=["_query", "_query_id", "_id", "score"])
    return run


def _search_block(texts: DataFrame, block: list[tuple[object, Counter]], k: int, query_field: T.StructField) -> DataFrame | None:
    numbers = {t: i for i, t in enumerate(sorted(set().union(*[c for _, c in block])), 1)}
    id_field = T.StructField("_id", texts.schema[0].dataType)
    index = stored(texts.mapInArrow(_term_counts(numbers), T.StructType(
        [id_field, *T._parse_datatype_string("length bigint, terms array<int>, counts array<int>").fields])), "term-counts")
    n_docs, n_terms = index.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
    if not n_docs:
        return None
    weights = np.zeros(len(numbers) + 1, np.int64)
    # One row for each term of the block at most.
    for term, holders in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    queries = [(i, np.array([numbers[t] for t in c], np.int64), np.array(list(c.values()), np.int64)) for i, c in block]
    schema = T.StructType([T.StructField("_query", T.LongType()), T.StructField("_query_id", query_field.dataType),
                           id_field, T.StructField("score", T.LongType())])
    found = index.mapInArrow(_search(queries, weights, n_docs, n_terms, k, to_arrow_type(query_field.dataType)), schema)
    best = Window.partitionBy("_query").orderBy(F.desc("score"), F.asc_nulls_last("_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
                  query_id_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """Each query's ``k`` best documents: the query's identifier, ``rank`` from 1, the document's identifier, ``score``.

    A term adds the more, the rarer it is in the corpus and the more often it occurs in a text short
    for the corpus.  Repeated query terms count repeatedly.  Only scores above 0 are listed; equal
    scores go by ascending identifier, missing ones last.  Missing texts have no terms.  Repeated rows
    are ranked apart, in both tables; empty tables give an empty result.
    """
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    asked = queries.select(F.col(query_id_column).alias("_query_id"), F.col(query_text_column).alias("_text"))
    found = None
    for block in query_blocks(asked):
        part = _search_block(texts, block, k, asked.schema[0]) if any(c for _, c in block) else None
        if part is not None:
            found = part if found is None else found.union(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], T.StructType([
            asked.schema[0], T.StructField("rank", T.IntegerType()), texts.schema[0], T.StructField("score", T.LongType())]))
    return found.select(F.col("_query_id").alias(query_id_column), "rank", F.col("_id").alias(id_column), "score")


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item by their terms."""
    return ranked_search(read_documents(spark, source_dir), read_documents(spark, source_dir, "benchmark"))
