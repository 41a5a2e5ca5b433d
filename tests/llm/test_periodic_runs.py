"""Periodic runs against a brute-force search, on made-up texts that include odd ones."""

import random

import numpy as np
import pytest

from sylva.llm import periodic_runs as pr


def brute_runs(words):
    """Every run by its definition: for each period, stretches no neighbour extends, smallest period only."""
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i < n - q:
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q) and (i, j + q) not in found:
                found[i, j + q] = q
            i = j
    return sorted((s, e - s, q) for (s, e), q in found.items())


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n ", "a", "a " * 23, "a\t" * 24, "a " * 400, "a b " * 90 + "b a " * 90,
             " ".join("a" if bin(i).count("1") % 2 else "b" for i in range(1024))]
    for _ in range(60):
        words = []
        while len(words) < rng.choice([30, 200, 900]):
            period = [rng.choice("abcde"[:rng.randint(1, 5)]) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 40, 90]))]
            words += (period * 12)[:rng.randint(1, 8 * len(period))]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("top_octave", [8, 16, pr.TOP_OCTAVE])
def test_runs_equal_brute_force_for_any_tile_size(spark, top_octave):
    texts = made_up_texts()
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(2, "b " * 30, 1), (None, "c " * 30, 1), (6, texts[6], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, period int").repartition(3)
    found = pr.periodic_runs(docs, top_octave=top_octave).collect()
    assert len(found) == len(rows)
    for r in found:
        assert [tuple(x) for x in r.runs] == brute_runs((r.text or "").split()), r.text


def test_tiles_hold_every_stretch():
    for n in (23, 24, 100, 5000):
        for octave, start, end in pr.tiles_of(n, 8):
            assert 0 <= start < end <= n
        tiles = [t for t in pr.tiles_of(n, 8) if t[0] == 1]
        assert n < 3 or tiles[-1][2] == n
        assert all(b[1] <= a[2] - 3 * 16 for a, b in zip(tiles, tiles[1:]))


def test_fingerprints_that_collide_do_not_change_runs():
    words = np.array([bin(i).count("1") % 2 for i in range(1 << 13)], np.int32)  # defeats any fixed base
    z = pr.BoundaryZ(np.concatenate([words, words, words, 1 - words]))
    found = {r for o in (1, *(8 << k for k in range(12))) for r in pr.octave_runs(z, o)}
    assert all((z.words[s:e - q] == z.words[s + q:e]).all() for q, s, e in found)
    assert any(q == len(words) and e - s >= 3 * q for q, s, e in found)


def test_collapsed_text_keeps_one_period(spark):
    docs = spark.createDataFrame([(1, "x  " + "a b\n" * 20 + "c"), (2, "no loop  here"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r.collapsed for r in pr.collapse_runs(pr.periodic_runs(docs)).collect()}
    assert found == {1: "x a b c", 2: "no loop here", 3: ""}
    best = pr.run_summary(docs).where("doc_id = 1").first()
    assert (best.n_runs, best.start, best.length, best.period, best.exponent_milli) == (1, 1, 40, 2, 20000)
    assert pr.run_summary(docs.limit(0)).count() == 0


def test_a_very_long_loop(spark):
    docs = spark.createDataFrame([(1, "a b c " * 100_000)], "doc_id long, text string")
    assert [tuple(r) for r in pr.periodic_runs(docs).first().runs] == [(0, 300_000, 3)]
