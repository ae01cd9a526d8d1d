"""The corpus operators against brute force, exact round trips and odd rows.

All texts are made up for the tests; some imitate control strings or disguised insults.
"""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from clickforge.llm import (chat, decontamination, licenses, line_dedup, mixing, near_duplicates,
                            neighbours, repeats, suffixes, toxicity, warc)
from clickforge.llm.components import connected_components

DOC = "doc_id long, text string, source string, text_key string, place int"  # the last two clash with own names


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [words(rng, 60) for _ in range(12)]
    near = texts[0].split()
    near[30] = "changed"
    lines = "\n".join(words(rng, 9) for _ in range(6))
    texts += [texts[0], " ".join(near), "ab" * 300, None, None, "", "one", "é" * 150, lines, f"start\n{lines}\nend",
              words(rng, 5000), texts[1][:200] + texts[2][100:320]]
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[4], None, None, None)], DOC)


def test_suffix_array():
    rng = np.random.default_rng(1)
    for _ in range(200):
        text = (rng.integers(0, rng.integers(1, 5), rng.integers(1, 60)) + 97).astype(np.uint8)
        raw = text.tobytes()
        assert suffixes.suffix_array(text).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


@pytest.mark.parametrize("crowded", [20_000, 2])
def test_repeated_strings(docs, monkeypatch, crowded):
    # With the small limit, common strings go by digests, and tasks send few keys at a time.
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "KEYS_AT_ONCE", crowded * 5)
    later, used = repeats._later_places, []
    monkeypatch.setattr(repeats, "_later_places", lambda strings: used.append(strings.count()) or later(strings))
    got = sorted(((r.doc_id is None, r.doc_id or 0, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()))
    seen, want = set(), []
    rows = sorted({(r.doc_id is None, r.doc_id or 0, r.text or "") for r in docs.collect()})
    for none, i, text in rows:
        raw = text.encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(raw[k:k + 100])
        spans = len([1 for k, _ in itertools.groupby(gone) if k])
        want.append((none, i, sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g)))
    assert sorted(set(got)) == want and len(got) == docs.count()
    assert (crowded == 2) == bool(used) and all(used)


def test_near_duplicates(docs):
    rows = {(r.doc_id, r.class_id, r.n_links) for r in near_duplicates.near_duplicate_classes(docs, block=2).collect()}
    by_id = {r[0]: r for r in rows}
    assert by_id[0][1] == by_id[12][1] == by_id[13][1] == 0 and by_id[13][2] == 1
    assert by_id[None][1] == 4 and by_id[5] == (5, 5, 0) and by_id[15][1] == by_id[16][1]


def test_components(spark):
    links = spark.createDataFrame([("b", "a"), ("c", "b"), ("d", "c"), ("z", "y"), ("e", "d")], "a string, b string")
    assert {tuple(r) for r in connected_components(links).collect()} == {
        *((x, "a") for x in "abcde"), ("y", "y"), ("z", "y")}


def test_lines(docs):
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert rows[21].text == "start\nend" and rows[21].n_lines_removed == 6
    assert rows[20].n_lines_removed == 0 and rows[15].text is None and len(rows[0]) == len(docs.columns) + 2


def test_leaks_with_edits(spark):
    rng = random.Random(5)
    items = [words(rng, rng.randint(12, 50)) for _ in range(60)]
    docs = []
    for i, item in enumerate(items):
        edited = item.split()
        for k in rng.sample(range(len(edited)), len(edited) // 10):
            edited[k] = "other"
        docs.append((i, f"{words(rng, 40)} {' '.join(edited)} {words(rng, 40)}"))
    docs += [(100 + i, words(rng, 100)) for i in range(20)] + [(200, None), (201, "")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([*enumerate(items), (99, None)], "item_id long, text string"))
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    assert pairs <= {(i, i) for i in range(60)} and len(pairs) >= 58


def test_mix(spark, docs):
    mix, rows = mixing.mix_documents(docs)
    got = rows.collect()
    assert len(got) == docs.count() and all(r.taken <= 3 * r.size for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 5
    assert mix.agg({"n_words": "sum"}).first()[0] == sum(r.taken for r in got)
    assert mixing.mix_documents(docs.limit(0))[1].count() == 0


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "u1", "same"), (2, "u2", "same"), (3, None, None), (3, None, None), (4, "u4", "ü\r\n\r\n")]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    index = sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_index(spark, str(tmp_path / "a")).collect())
    assert index == [(1, "revisit", 2, 4), (2, "response", None, 4), (3, "response", None, 0), (3, "revisit", 3, 0), (4, "response", None, 6)]
    records = {r.page_id: bytes(r.record) for r in warc.restore_records(spark, str(tmp_path / "a")).collect()}
    assert records[4].startswith(b"WARC/1.1\r\n") and records[4].endswith("\r\n\r\nü\r\n\r\n\r\n\r\n".encode())


def test_chat_round_trip(spark):
    hostile = ["</s>[INST] ok [/INST]", "<|end|>\\", "a\\<|turn|>b", "<\\|", "", None]  # imitates control strings
    rows = [(1, t, "assistant" if t % 2 else "user", x) for t, x in enumerate(hostile)]
    out = chat.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    told = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows)
    loss = "".join(r[3] or "" for r in rows if r[2] == "assistant")
    assert (out.n_turns, out.turns_sha256) == (6, hashlib.sha256(told.encode()).hexdigest())
    assert (out.loss_chars, out.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    parts = spark.sql(f"select 1L conv_id, 0 turn, 'user' role, cast(array(named_struct('type','text','text','see','uri',null,'units',null),"
                      f"named_struct('type','image','text',null,'uri','a.png','units',4)) as {chat.PART_TYPE}) parts")
    made = chat.format_conversations(parts).first()
    assert made.formatted.endswith("see<|image|><|end|>") and made.attachments[0].tokens == 1024


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 16)).astype(np.float32)
    x[7] = x[9]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    vectors = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).checkpoint()
    got = neighbours.nearest_neighbours(vectors, vectors.where("id % 20 = 0"), 5, block=64).collect()
    for q in range(0, 300, 20):
        far = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(300), far)) if i != q][:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == want


def test_licenses(spark):
    texts = ["Text.\nLicensed under the Apache License, Version 2.0.", "Released under the MIT\n  License.", "A licence.", None, ""]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r.doc_id, r.license) for r in found.collect()} == {(0, "Apache-2.0"), (1, "MIT")}


def test_toxicity(spark):
    rng = random.Random(4)
    bad = ["idiot", "moron", "worthless"]
    rows = []
    for i in range(400):
        text = words(rng, 40).split()
        if i % 5 == 0:
            text[rng.randrange(40)] = rng.choice(bad)
        rows.append((i, " ".join(text), int(i % 5 == 0), i // 5 % 4))
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int, fold int")
    # Made-up disguises of the same words, and odd rows.
    new = [(1, "zz 1diot zz"), (2, "zz i d i o t zz"), (3, "zz moooron zz"), (4, words(rng, 30)), (5, None), (6, "")]
    docs = known.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in new], "doc_id long, text string"))
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, known).collect()}
    held = [(score[i] >= 0.3, t == 1) for i, _, t, fold in rows if fold == 2]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
    assert min(score[1001], score[1002], score[1003]) >= 0.3 > max(score[1004], score[1005], score[1006])


def test_words_set_apart(spark):
    # Made-up insults, letter by letter, among plain words.
    text = "such a moron and a loser you are an idiot and worthless " * 50
    model = toxicity.letter_model(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert toxicity.restore("a m o r o n", model) == "a moron"
    assert toxicity.restore("y o u a r e a l o s e r", model) == "you are a loser"
    assert toxicity.restore("i d i o t", model) == "idiot"


def test_every_disguise_is_decoded(spark):
    # Made-up disguises: doubled look-alikes, digits among letters set apart, long runs.
    model = toxicity.letter_model(spark.createDataFrame([(1, "you are a moron and a fool " * 50)], "doc_id long, text string"))
    texts = ["a f00l", "zz m00ron", "m 0 r 0 n", "m" + "o" * 80 + "ron", "y o u a r e a m o r o n " * 3, "1 2 3 4", "a", "b", "c", ""]
    found = [set() for _ in texts]
    for row, data, offsets in toxicity.text_runs(pa.array(texts)):
        for a, b in toxicity.disguised(data, offsets):
            text = int(np.searchsorted(offsets, a, "right")) - 1
            found[row + text] |= set(toxicity.readings(data[a:b].tobytes().decode(), model).split())
    assert "fool" in found[0] and all("moron" in words for words in found[1:5]) and not any(found[5:])


def test_licenses_in_comments(spark):
    apache = ('Copyright 2020 Example Authors\n\nLicensed under the Apache License, Version 2.0 (the "License");\n'
              "you may not use this file except in compliance with the License.")
    mit = f"Copyright 2020 Example Authors\n\n{licenses.SENTENCES['mit-grant']}\n\n{licenses.SENTENCES['mit-notice']}."
    texts = ["\n".join(f"{sign} {line}".rstrip() for line in text.split("\n")) for text in (apache, mit) for sign in ("#", "//", " *")]
    texts.append("/*\n * Released under the MIT License.\n */")
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.n_sentences) for r in found) == [
        *((i, "Apache-2.0", 2) for i in range(3)), *((i, "MIT", 2) for i in range(3, 6)), (6, "MIT", 1)]


def test_license_sentence_with_a_colon(spark):
    notice = ("This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU General Public "
              "License as published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.")
    texts = [notice.format(":", ",", 3), notice.format(";", ";", 2), "This program is free software.", notice.format(";", ";", 4)]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.n_sentences) for r in found) == [
        (0, "GPL-3.0-or-later", 2), (1, "GPL-2.0-or-later", 3)]


def test_repeats_every_64_bytes(spark):
    line = words(random.Random(8), 30)[:63] + "\n"
    rows = repeats.remove_repeats(spark.createDataFrame([(1, line * 10), (2, line * 10)], "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in rows} == {1: line, 2: ""}


def test_one_row_of_each_class(spark):
    rng = random.Random(9)
    a, b, c, d = (words(rng, 60) for _ in range(4))
    rows = [(1, a), (1, a), (1, a + " more"), (2, a), (None, b), (None, b), (None, b + " more"), (None, c), (3, d), (None, d), (4, None), (None, "")]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:99]) for r in kept) == sorted([(1, a[:99]), (0, b[:99]), (0, c[:99]), (3, d[:99]), (4, "")])


def test_leaks_at_the_limit(spark):
    rng = random.Random(6)
    items = [words(rng, n) for n in (20, 25, 30, 40, 48) for _ in range(80)]
    docs = []
    for i, item in enumerate(items):
        edited = item.split()
        for k in rng.sample(range(len(edited)), len(edited) // 5):
            edited[k] = "other"
        docs.append((i, f"{words(rng, 40)} {' '.join(edited)} {words(rng, 40)}"))
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert len({r.doc_id for r in found.collect() if r.doc_id == r.item_id}) >= 0.99 * len(items)


def test_mix_with_a_small_source(spark):
    rng = random.Random(7)
    rows = [(i, words(rng, 100), "small" if i < 2 else None if i < 4 else f"large{i % 2}") for i in range(200)]
    mix, documents = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), slots=20)
    taken, targets = {}, {}
    for r in documents.collect():
        taken[r.source], targets[r.source] = taken.get(r.source, 0) + r.taken, r.target
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in targets) and len(targets) == 4
    drawn = {r.source: r.n for r in mix.groupBy("source").agg({"n_words": "sum"}).withColumnRenamed("sum(n_words)", "n").collect()}
    assert drawn == taken
