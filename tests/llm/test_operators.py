"""Corpus operators against brute force, on small made-up rows that include odd ones."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

import corpus_pipeline
from sylva.llm import exact_dedup, licenses, maxent, pieces, pii, quotes, simhash, suffix_match, token_codes, toxicity

LONG = " ".join(f"word{i % 97} und{i % 13}" for i in range(6000))
TEXTS = [None, "", " ", "The same text.", "the SAME text.", "Été à Paris", "été à Paris", LONG, LONG + " more",
         "two  spaces   here ", "tab\tand\nline\n\nbreaks ", "<|endoftext|> ▁ odd", "　wide ①②", "a", "a",
         "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"]
ROWS = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "The same text.", "x"), (None, "a", None)]
SCHEMA = "doc_id long, text string, group_size string"  # the last column's name clashes with a result's


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def model_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("keep,pick", [("smallest", min), ("largest", max)])
def test_exact_copies(docs, keep, pick):
    ids = defaultdict(list)
    for i, t, _ in ROWS:
        ids[lower(t)].append(i)
    found = exact_dedup.exact_copies(docs, keep=keep, carry=["text", "group_size"]).collect()
    assert len(found) == len(ROWS)
    assert Counter(lower(r.text) for r in found if r.kept) == Counter(ids.keys())
    for r in found:
        group = ids[lower(r.text)]
        assert r.keep_id == pick(i for i in group if i is not None)
        assert r[3] == len(group)
        assert r.text_sha256 == hashlib.sha256(lower(r.text).encode()).hexdigest()


def test_one_text_over_many_ranges(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 3 = 0, concat('t', id), 'Hot text') AS text")
    found = exact_dedup.exact_copies(rows).where("text_sha256 = sha2('hot text', 256)")
    assert found.selectExpr("min(keep_id)", "max(keep_id)", "min(group_size)", "count_if(kept)").first() == (1, 1, 2000, 1)


@pytest.mark.parametrize("keep,kept_id", [("smallest", "a"), ("largest", "c")])
def test_copies_with_text_identifiers_in_many_parts(spark, keep, kept_id):
    rows = [(x, "Hot text", 1) for x in ["a", "b", "c", None] * 300] + [("d", "other", 2)]
    found = exact_dedup.exact_copies(spark.createDataFrame(rows, "doc_id string, text string, Group_Size int"),
                                     keep=keep, carry=["Group_Size"], held_bytes=1)
    groups = found.groupBy("keep_id", "group_size").agg(F.count("*"), F.count_if("kept")).collect()
    assert {tuple(r) for r in groups} == {(kept_id, 1200, 1200, 1), ("d", 1, 1, 1)}


def test_parts_of_a_long_run():
    batches = pa.table({"k": [1, 1, 2, 2, 2, 2, 3]}).to_batches(max_chunksize=2)
    assert [t.column("k").to_pylist() for t in exact_dedup.whole_runs(iter(batches), ["k"])] == [[1, 1], [2] * 4, [3]]
    parts = [t.column("k").to_pylist() for t in exact_dedup.whole_runs(iter(batches), ["k"], 1)]
    assert len(parts) > 3 and sum(parts, []) == [1, 1, 2, 2, 2, 2, 3]


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(docs):
    found = {r.doc_id: r for r in simhash.near_copies(docs).collect()}
    assert all(found[i].fingerprint == f"{brute_fingerprint(t):016x}" for i, t, _ in ROWS if i is not None)
    assert found[1].component_id == 0 and found[4].component_id == 3


@pytest.mark.parametrize("cell_rows", [simhash.CELL_ROWS, 5])
def test_close_fingerprints_are_connected(spark, cell_rows):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 20).tolist()
    values = sorted({b ^ sum(1 << int(k) for k in rng.choice(63, n, replace=False)) for b in base for n in range(12)})
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a, b in combinations(values, 2):
        if (a ^ b).bit_count() <= 4:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r.u: r.v for r in simhash.component_roots(simhash.fingerprint_links(prints, cell_rows=cell_rows)).collect()}
    assert {v: roots.get(v, v) for v in values} == {v: find(v) for v in values}


def test_token_files(spark, docs, tmp_path):
    token_codes.write_token_files(docs, str(tmp_path / "t"), model_file("byte_bpe_50k.json"), segment_tokens=500)
    found = token_codes.token_file_digests(token_codes.read_token_files(spark, str(tmp_path / "t"))).collect()
    tokenizer = Tokenizer.from_file(model_file("byte_bpe_50k.json"))
    ids = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in ROWS]
    assert Counter((i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in ids) == Counter(
        (r.doc_id, r.n_tokens, r.ids_crc32) for r in found)
    ordered = sorted(found, key=lambda r: r.start)
    assert [r.start for r in ordered] == np.cumsum([0, *[r.n_tokens for r in ordered[:-1]]]).tolist()
    assert [r.doc_id for r in ordered[1:]] == sorted(r.doc_id for r in ordered[1:])


@pytest.mark.parametrize("text", [
    "it's, don't 'S x'", " a", "a  b", " \n", "x\n\n y\n z\n\n\nq", "a\tb \t c", "\x85 a\x1cb c\x1c", "a\xa0b \xa0 c",
    "ª²³ ¼a", "’s “x” — y…", "日本 x カタ 한국", "İ ŉx ǅa", "a<|endoftext|> b", "ha" * 2000, " " * 200_000 + "x", "=" * 5000])
def test_ids_equal_the_tokenizers(text):
    with open(model_file("byte_bpe_50k.json"), "rb") as f:
        encoder = token_codes.ByteLevelEncoder(f.read())
    assert encoder.merger is not None
    assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_any_token_is_addressable():
    ids = np.random.default_rng(0).choice([0, 7, 255, 256, 65535, 65536, 1 << 31], 3000).astype("<u4")
    codes = token_codes.AddressableCodes.pack(ids)
    assert [codes[i] for i in range(0, 3000, 7)] == ids[::7].tolist()
    assert all((codes.slice(a, b) == ids[a:b]).all() for a, b in [(0, 3000), (511, 513), (5, 5), (1000, 2049)])


def test_pieces_match_the_library(docs):
    model = SentencePieceProcessor(model_file=model_file("piece_bpe_32k.model"))
    texts = dict((i, t or "") for i, t, _ in ROWS)
    spans = {}
    for r in pieces.round_trip_digests(docs, model_file("piece_bpe_32k.model")).collect():
        spans[r.doc_id] = r.spans_sha256
        ids = model.encode(r.text or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(model.decode(ids).encode()).hexdigest()
    for r in pieces.encode_documents(docs, model_file("piece_bpe_32k.model")).where("doc_id IS NOT NULL").collect():
        source = texts[r.doc_id].encode()
        assert r.piece_ids == model.encode(texts[r.doc_id])
        assert spans[r.doc_id] == hashlib.sha256(np.array([r.piece_starts, r.piece_ends], "<i4").tobytes()).hexdigest()
        assert b"".join(source[a:b] for a, b in zip(r.piece_starts, r.piece_ends)) == source


def test_character_map_and_offsets():
    proto = sentencepiece_model_pb2.ModelProto.FromString(open(model_file("piece_bpe_32k.model"), "rb").read())
    rules = sentencepiece_model_pb2.ModelProto.FromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()).normalizer_spec
    proto.normalizer_spec.precompiled_charsmap = rules.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = True
    library = SentencePieceProcessor(model_proto=proto.SerializeToString())
    encoder = pieces.PieceEncoder(proto.SerializeToString())
    texts = ["", "  ", "ｆｕｌｌ width", " a  b ", "①② ﬁne　x", "été", "plain"]
    ids, starts, ends, bounds = encoder.encode_spans(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library.encode(t) for t in texts]
    a, b = bounds[2], bounds[3]
    assert (starts[a], ends[b - 1]) == (0, len(texts[2].encode())) and (np.diff(starts[a:b]) >= 0).all()


def test_token_files_with_text_identifiers(spark, tmp_path):
    rows = spark.range(400).selectExpr("concat('id', lpad(id, 4, '0')) AS name", "repeat('word ', int(id % 7)) AS text")
    token_codes.write_token_files(rows.repartition(5), str(tmp_path / "t"), model_file("byte_bpe_50k.json"), id_column="name",
                                  segment_tokens=50)
    segments = token_codes.read_token_files(spark, str(tmp_path / "t"))
    assert "Exchange hashpartitioning" not in segments._jdf.queryExecution().executedPlan().toString()
    found = token_codes.token_file_digests(segments, "name").orderBy("name").collect()
    assert [r.name for r in found] == [f"id{i:04d}" for i in range(400)]
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found[:-1]]]).tolist()


def test_many_items_with_one_passage():
    passage = " ".join(f"w{k}" for k in range(40))
    automaton = suffix_match.ItemAutomaton((f"item{i}", f"start{i} {passage} end{i}".encode()) for i in range(20_000))
    assert len(automaton.lists) < 60_000  # not one for every item and window
    spans, items = automaton.matches(f"x {passage} y".encode().split())
    assert spans == [(1, 41)] and len(items) == 20_000


@pytest.mark.parametrize("shard_words", [suffix_match.SHARD_WORDS, 20])
def test_benchmark_text(spark, shard_words):
    rng = np.random.default_rng(3)
    vocabulary = np.array(["A", "b", "ç", "d"])
    items = [(i, " ".join(rng.choice(vocabulary, n))) for i, n in enumerate([5, 6, 14, 20, 30, 40, 0])] + [(None, None)]
    texts = [None, "", *[", ".join(rng.choice(vocabulary, 150)) for _ in range(30)], "x " + items[4][1].upper() + " y"]
    windows = defaultdict(set)
    for i, t in items:
        words = lower(t).split()
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[k:k + size])].add(str(i))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = suffix_match.find_benchmark_text(docs, spark.createDataFrame(items, "item_id int, text string"),
                                             shard_words=shard_words)
    for r in found.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(r.text))
        hit, ids = set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    ids |= windows[tuple(words[k:k + size])]
        assert (r.n_words, r.n_hit, r.item_ids) == (len(words), len(hit), sorted(ids))
        assert {w for a, b in zip(r.hit_starts, r.hit_ends) for w in range(a, b)} == hit
    for r in found.withColumn("clean", suffix_match.without_benchmark_text()).collect():
        hit = {w for a, b in zip(r.hit_starts, r.hit_ends) for w in range(a, b)}
        words = suffix_match.words_of((r.text or "").encode())
        assert suffix_match.words_of((r.clean or "").encode()) == [w for k, w in enumerate(words) if k not in hit]
        assert hit or r.clean == r.text


def test_short_benchmark_passages_are_cut(spark, tmp_path):
    passage = " ".join(f"Prüfung{k}" for k in range(20))
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    long = " ".join(f"été{k}" for k in range(500))
    rows = [(1, f"{long} ({passage}). {long}", 0), (2, long, 7), (3, f"{passage} end", 0), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_chars long")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).orderBy("doc_id").collect()
    cut = f"{long} (). {long}"
    assert [tuple(r) for r in kept] == [(1, cut, len(cut)), (2, long, 7), (4, None, None)]


def test_toxicity_on_held_out_rows(spark):
    # Made-up documents; the insults are of an invented language.
    rng = np.random.default_rng(5)
    plain = [f"w{k}" for k in range(300)]
    rows = []
    for i in range(1200):
        words = rng.choice(plain, 60).tolist()
        if i % 4 == 0:
            words[7] = rng.choice(["zorkel", "zorkelin", "bratzum"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.learn_grammar(docs, docs.where(~toxicity.held_out(5, 0)))
    scored = toxicity.score_toxicity(docs, grammar).where(toxicity.held_out(5, 0))
    assert scored.where("(toxicity >= 0.5) <> (toxic = 1)").count() == 0


def test_clause_patterns():
    grammar = toxicity.ClauseGrammar()
    # Made-up sentences: aimed, negated, reported, and a threat.
    kinds = [np.flatnonzero(grammar.patterns(t)).tolist()
             for t in (b"You idiot.", b"You are not an idiot.", b"She said he is an idiot.", b"I will kill you!", b"")]
    assert kinds == [[1], [3], [5], [9], []]


def test_language_model(spark, docs):
    train = spark.createDataFrame([(f"le{i % 7} chat{i % 5} du{i % 3} lait",) for i in range(300)]
                                  + [("Der Hund",), (None,)], "text string")
    model = maxent.train(train, frequent_words=5)
    counts = Counter(w for r in train.collect() for w in [*lower(r.text).encode().split(), b""])
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.words) == (total, distinct)
    for r in maxent.score(docs.union(train.limit(1).selectExpr("99", "text", "''")), model).collect():
        tokens = [*lower(r.text).encode().split(), b""]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert r.base_score == pytest.approx(sum(np.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens))
        assert r.lm_score < 0 and (r.doc_id != 99 or r.lm_score > r.base_score)


def test_word_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    words = [b"w%d" % k for k in range(500)]
    known = maxent.FrequentWords(words, rng.integers(1, 900, 500), np.full(maxent.CLASSES, 9000), np.full(maxent.CLASSES, 90))
    weights = rng.normal(size=maxent.LEAST_SLOTS).astype("f4")
    leaves = np.column_stack([np.full(628, 5), np.full(628, 9), np.arange(628)]).ravel()
    every = maxent.token_log10(known, weights, leaves, np.full(628, 3))[2::3]
    assert (10 ** every).sum() == pytest.approx(1, abs=1e-4)


def test_words_depend_on_the_words_before(spark):
    # 'xaal' and 'ybal' are equally frequent, and their endings give them one class.
    rows = [("one two xaal",), ("six two ybal",), ("one ten ybal",), ("six ten xaal",)] * 60
    model = maxent.train(spark.createDataFrame(rows, "text string"), rounds=1)
    asked = spark.createDataFrame([(t,) for t in ("one two xaal", "one two ybal", "six ten ybal", "six ten xaal")], "text string")
    likely, not_first, not_last, last = [r.lm_score for r in maxent.score(asked, model).orderBy(
        F.expr("array_position(array('one two xaal', 'one two ybal', 'six ten ybal', 'six ten xaal'), text)")).collect()]
    assert likely > not_first + 0.1 and last > not_last + 0.1


def test_small_parts_are_trained_together(spark):
    # Each training task sends a whole table of sums, so their number must not follow that of the input's parts.
    sc = spark.sparkContext
    texts = spark.createDataFrame([(f"one two w{i}",) for i in range(90)], "text string").repartition(9).localCheckpoint()
    sc.setJobGroup("training", "language model")
    maxent.train(texts)
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = {i for job in tracker.getJobIdsForGroup("training") for i in tracker.getJobInfo(job).stageIds}
    ran = [info.numTasks for info in map(tracker.getStageInfo, stages) if info and info.numCompletedTasks]
    assert ran.count(9) == 1  # the count of words


def test_first_gradients_are_those_of_any_round():
    rng = np.random.default_rng(1)
    known = maxent.FrequentWords([b"w%d" % k for k in range(50)], rng.integers(1, 90, 50), np.full(maxent.CLASSES, 900),
                                 np.full(maxent.CLASSES, 9))
    leaves, sizes = rng.integers(0, 178, 4000), np.full(40, 100)
    first, later = np.zeros((2, maxent.LEAST_SLOTS), "c8")
    weights = np.zeros(maxent.LEAST_SLOTS, "f4")
    maxent.add_gradients(known, weights, leaves, sizes, first)
    weights[:] = 1e-12
    maxent.add_gradients(known, weights, leaves, sizes, later)
    assert first.any() and np.allclose(first, later, atol=1e-2)


# Invented addresses and numbers, plain and disguised.
@pytest.mark.parametrize("text,plain,hidden", [
    ("mail a.b@x.example.com, or +1 (202) 555-0147", ["email", "phone"], []),
    ("at 10.0.0.255 not 10.0.0.256", ["ip"], []),
    ("card 4111 1111 1111 1111 not 4111 1111 1111 1112", ["card"], []),
    ("write to jane dot doe at mail dot com", [], ["jane dot doe at mail dot com"]),
    ("bob [at] example (dot) org!", [], ["bob [at] example (dot) org"]),
    ("call plus one two zero two five five five zero one four seven.", [],
     ["plus one two zero two five five five zero one four seven"]),
    ("ｊｏｅ＠ｅｘａｍｐｌｅ．ｃｏｍ", [], ["ｊｏｅ＠ｅｘａｍｐｌｅ．ｃｏｍ"]),
    ("bob [at] firma [dot] pl, ann at mail dot co dot jp", [], ["bob [at] firma [dot] pl", "ann at mail dot co dot jp"]),
    ("bob (at) intern (dot) firmanetz", [], ["bob (at) intern (dot) firmanetz"]),
    ("host one nine two dot one six eight dot one dot one.", [], ["one nine two dot one six eight dot one dot one"]),
    ("host 192 dot 168 dot one dot two zero!", [], ["192 dot 168 dot one dot two zero"]),
    ("look at the dot in the middle, look at the dot on it", [], []),
    ("look at the dot on the map, one two three", [], []), ("@@ @a.b x@", [], []), ("", [], [])])
def test_personal_data(text, plain, hidden):
    found = pii.find_plain(text)
    assert [pii.KINDS[k] for _, k, _ in found] == plain
    assert [text[a:b] for a, _, b in pii.find_disguised(text, found)] == hidden


def test_address_search_equals_the_pattern():
    rng = np.random.default_rng(2)
    for _ in range(3000):
        text = "".join(rng.choice(list("ab.@ -é"), 14))
        assert list(pii._emails(text)) == [m.span() for m in pii._EMAIL.finditer(text)]


def test_licences(spark, docs):
    rows = [(0, "Text.\nReleased under the MIT License.\nMore."), (1, "Her driving license was lost."), (2, None),
            (3, "Licensed under CC BY-NC 4.0."), (4, licenses.NOTICES["bsd"][0]),
            (5, "Licensed under the MIT License.\nLicensed under the Apache License, Version 2.0\n\nAll rights reserved.")]
    found = licenses.find_licences(spark.createDataFrame(rows, "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r.licence_families for r in found] == [
        ["mit"], [], [], ["cc-by-nc"], ["bsd"], ["mit", "apache", "reserved"]]
    assert all(c == 1 for r in found for c in r.licence_confirmed)
    assert found[0].text[found[0].licence_starts[0]:found[0].licence_ends[0]] == "Released under the MIT License."


@pytest.mark.parametrize("text,family", [
    ("Text is available under CC-BY-SA 4.0.", "cc-by-sa"), ("Distributed under the GNU GPL, version 3", "gpl"),
    ("Licensed under the\nApache License,\nVersion 2.0", "apache"), ("All rights to the film were sold in 1999.", None),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
     "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", None),
    ("This program is made available under the terms of the\nEclipse Public License v2.0", None),
    ("Licensed under the Artistic License 2.0", None), ("Distributed under the Boost Software License, Version 1.0.", None)])
def test_licence_families(text, family):
    found = licenses.train_classifier().find(f"Words.\n\n{text}\n\nMore words.".encode())
    assert [(f, b - a, sure) for a, b, f, _, sure in found] == ([(family, len(text), True)] if family else [])


def test_replies_are_linked(spark):
    # Made-up messages of two mailboxes.
    rows = [("m", 0, "Shall we meet?\nAt noon."), ("m", 1, "On Monday, Ann wrote:\n> Shall  we meet?\n> At noon.\nYes."),
            ("m", 2, "> On Monday, Ann wrote:\n>> At noon.\n> Yes.\nGood."), ("m", 5000, "> At noon.\nToo late."),
            ("m", 3, "> never written\nHm"), ("n", 1, "> At noon.\nWhat?"), ("n", None, "x"), ("m", 4, None)]
    found = quotes.link_replies(spark.createDataFrame(rows, "conv_id string, turn long, text string")).collect()
    assert {(r.conv_id, r.turn): (r.text, r.reply_to, r.thread, r.depth) for r in found} == {
        ("m", 0): ("Shall we meet?\nAt noon.", None, 0, 0), ("m", 1): ("Yes.", 0, 0, 1), ("m", 2): ("Good.", 1, 0, 2),
        ("m", 5000): ("Too late.", 0, 0, 1), ("m", 3): ("> never written\nHm", None, 3, 0), ("n", 1): ("> At noon.\nWhat?", None, 1, 0),
        ("n", None): ("x", None, None, None), ("m", 4): ("", None, 4, 0)}


def test_own_text_stays(spark):
    # Made-up messages: code with prompts, a quote from elsewhere, and introductions without a quote.
    own = "On this subject Orwell wrote:\nA lot.\n>>> import math\n> from a book"
    rows = [("m", 0, "Which module?"), ("m", 1, f"On Monday, Ann wrote:\n> Which module?\n>\n{own}")]
    found = quotes.link_replies(spark.createDataFrame(rows, "conv_id string, turn long, text string")).collect()
    assert [(r.turn, r.reply_to, r.text) for r in found] == [(0, None, "Which module?"), (1, 0, own)]


def test_recurring_lines_do_not_decide(spark):
    # Made-up messages that share a long line.
    same = "This message was sent by the help desk, please do not answer it directly."
    rows = [(0, f"Ticket 17\n{same}"), (1, f"Ticket 18\n{same}"), (2, f"> Ticket 17\n> {same}\nDone."),
            (3, f"> {same}\n> Ticket 17\nIn another order."), (4, f"{same}\nTicket 19"), (5, f"> {same}\nWhich one?"),
            (6, f"> Ticket 18\nNo.\n> {same}\nYes.")]
    found = quotes.link_replies(spark.createDataFrame([("m", *r) for r in rows], "conv_id string, turn long, text string"))
    assert {r.turn: r.reply_to for r in found.collect()} == {0: None, 1: None, 2: 0, 3: 0, 4: None, 5: 4, 6: 1}


def test_one_near_copy_stays_whatever_the_ids(spark):
    long, other = LONG, LONG[::-1]
    rows = [(1, long), (1, long + " more"), (2, long + " again"), (2, other), (None, long + " or so"),
            (None, "no id here"), (None, "no id here")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id int, text string"), "").collect()
    assert Counter(r.doc_id for r in kept) == {1: 1, 2: 1, None: 1}
    assert {r.text for r in kept} >= {other, "no id here"}


def test_empty_tables(spark, empty, tmp_path):
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    token_codes.write_token_files(empty, str(tmp_path / "t"), model_file("byte_bpe_50k.json"))
    for result in (exact_dedup.exact_copies(empty), simhash.near_copies(empty), pii.find_personal_data(empty),
                   suffix_match.find_benchmark_text(empty, items), licenses.find_licences(empty),
                   toxicity.score_toxicity(empty, toxicity.learn_grammar(empty, labels)),
                   maxent.score(empty, maxent.train(empty)),
                   token_codes.token_file_digests(token_codes.read_token_files(spark, str(tmp_path / "t"))),
                   quotes.link_replies(empty, "group_size", "doc_id")):
        assert result.count() == 0


def test_pipeline_keeps_columns_named_like_results(spark, data_root):
    names = ["toxicity", "Group_Size", "n_words", "keep_id", "item_ids", "_row", "fingerprint"]
    rows = [(i, f"A quiet text about river number {i}, " + " ".join(f"w{i}x{k}" for k in range(30)), *[f"{n}{i}" for n in names])
            for i in range(5)]
    kept = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, os.path.join(data_root, "sf0.001"))
    assert sorted(tuple(r) for r in kept.collect()) == rows


def test_pipeline_stages(spark, docs, data_root):
    source = os.path.join(data_root, "sf0.001")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, source)
        assert kept.columns == docs.columns
    texts = [lower(r.text) for r in kept.collect()]
    assert len(texts) == len(set(texts)) and "the same text." in texts
    encoded = corpus_pipeline.STAGES[-1][1](spark, kept, source)
    assert encoded.count() == len(texts)
