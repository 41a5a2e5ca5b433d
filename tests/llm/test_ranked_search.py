"""Ranked search against scoring every document, on made-up texts that include odd ones."""

import math
import random
import re
from collections import Counter

import pytest

from sylva.llm import ranked_search as rs


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t)
            for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def brute_ranking(docs, queries, k):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, all_terms = sum(1 for _, b in bags if b), sum(sum(b.values()) for _, b in bags)
    holders = Counter(t for _, b in bags for t in b)
    found = []
    for item, text in queries:
        scored = []
        for i, bag in bags:
            m = 100 - 75 + 75 * sum(bag.values()) * n_docs // max(all_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms(text))
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        found += [(item, r, i, -s) for r, (s, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return found


def made_up_rows():
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)] + ["Straße", "ÉTÉ", "été", "x-y", "A1", "a1"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 40, 300])))) for i in range(600)]
    docs += [(600 + i, docs[7][1]) for i in range(25)]  # ties
    docs += [(700, None), (701, ""), (702, " ,;"), (None, docs[3][1]), (5, docs[5][1]), (5, "a1 été")]
    queries = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for i in range(40)]
    queries += [(40, docs[7][1]), (41, None), (42, "nowhere"), (43, "A1 a1 A1"), (None, docs[9][1])]
    return docs, queries


@pytest.mark.parametrize("shard,block", [(4096, 2000), (50, 7)])
def test_ranking_equals_scoring_everything(spark, monkeypatch, shard, block):
    monkeypatch.setattr(rs, "BLOCK_QUERIES", block)
    monkeypatch.setattr(rs, "SHARD_DOCUMENTS", shard)
    docs, queries = made_up_rows()
    found = rs.ranked_search(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(3),
        spark.createDataFrame([(*q, "x") for q in queries], "item_id int, text string, score string"))
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(brute_ranking(docs, queries, 10), key=key)


def test_text_identifiers_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "red fox"), ("a", "red fox"), ("c", "blue")], "doc_id string, text string")
    asked = spark.createDataFrame([("q", "fox")], "item_id string, text string")
    assert [tuple(r)[:3] for r in rs.ranked_search(docs, asked).orderBy("rank").collect()] == [("q", 1, "a"), ("q", 2, "b")]
    for found in (rs.ranked_search(docs.limit(0), asked), rs.ranked_search(docs, asked.limit(0))):
        assert found.collect() == [] and found.columns == ["item_id", "rank", "doc_id", "score"]


def test_reading_stops_early():
    import numpy as np

    n = 4000
    doc = np.tile(np.arange(n), 2)
    impact = np.concatenate([np.arange(n, 0, -1), np.arange(n, 0, -1)])
    index = rs.ImpactLists(np.repeat([0, 1], n), doc, impact, 2, n)
    looked = []
    index.places = type("Counted", (np.ndarray,), {"__getitem__": lambda self, key: (
        looked.append(len(key[1])) or np.asarray(self)[key])})((2, n), np.int16, index.places.copy())
    docs, scores = index.top(np.array([0, 1]), np.array([1, 1]), 10)
    assert docs.tolist() == list(range(10)) and sum(looked) <= 32
