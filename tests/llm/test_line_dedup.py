"""Removal of repeated lines against a plain scan, archive headers, and the whole pipeline on a
small folder. All texts are made up for the tests; some imitate insults."""

from __future__ import annotations

import base64
import hashlib
import random

import corpus_pipeline
from clickforge.llm import line_dedup, warc


def plain_scan(rows: list[tuple]) -> dict:
    """The text left of each id; ids are unique and no line has blanks around it."""
    places = {}
    texts = {i: (t or "").split("\n") for i, t in rows}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 2):
            if any(texts[i][k:k + 3]):
                places.setdefault(tuple(texts[i][k:k + 3]), []).append((i, k))
    stay, gone = set(), set()
    for found in places.values():
        for n, (i, k) in enumerate(found if len(found) > 1 else []):
            (gone if n else stay).update((i, k + j) for j in range(3))
    return {i: "\n".join(x for k, x in enumerate(t) if (i, k) in stay or (i, k) not in gone) for i, t in texts.items()}


def test_equals_plain_scan(spark):
    rng = random.Random(12)
    rows = [(i, "\n".join(rng.choice("abcd") if rng.random() < 0.5 else rng.choice(["", "x", "yy", str(rng.random())])
                          for _ in range(rng.randint(0, 14)))) for i in range(300)]
    rows += [(-1, "a\na\na\na"), (1000, "a\na\na\na"), (1001, None), (1002, "")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = plain_scan(rows)
    assert {r.doc_id: r.text or "" for r in got} == want and want[-1] == "a\na\na" and want[1000] == ""
    assert all(r.n_lines - r.n_lines_removed == len(r.text.split("\n")) for r in got if r.text)


def test_archive_headers(spark, tmp_path):
    pages = [(1, "u1", "same é"), (2, "u2", "same é"), (3, "u3", "x" * 300_000)]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    for r in warc.restore_records(spark, str(tmp_path / "a")).collect():
        head, payload = bytes(r.record)[:-4].split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert fields.keys() >= {"WARC-Record-ID", "WARC-Date", "WARC-Type", "Content-Length", "WARC-Target-URI"}
        assert int(fields["Content-Length"]) == len(payload) and payload.decode() == pages[r.page_id - 1][2]
        assert fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (fields["WARC-Type"] == "revisit") == (r.page_id == 1) == ("WARC-Profile" in fields)


def test_pipeline(spark, tmp_path):
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))
    lines = "\n".join(text(12) for _ in range(5))
    rows = [(i, text(80) + (" you worthless idiot" if i % 5 == 0 else "")) for i in range(200)]
    leaked, copied = text(30), text(90)
    rows += [(300, copied), (301, copied + " more"), (302, f"{text(50)}\n{lines}"), (303, f"{text(50)}\n{lines}\n{text(9)}"),
             (304, f"{text(40)} {leaked} {text(40)}"), (305, None)]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or ""), 0) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, __top int")
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, leaked)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {r.doc_id: r.taken for r in corpus_pipeline.run(spark, folder).collect()}
    toxic = {i for i in range(0, 200, 5)}
    assert len(kept.keys() & toxic) <= 2 and len(kept.keys() & set(range(200)) - toxic) >= 158
    assert {300, 302, 303} <= kept.keys() and not {301, 304} & kept.keys()
