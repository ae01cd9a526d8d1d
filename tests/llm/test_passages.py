"""Removal of passages that occur in earlier documents. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from clickforge.llm import passages


def brute_force(rows: list[tuple], length: int) -> dict:
    """(kept, words, removed) by (id, text)."""
    out, seen = {}, set()
    by_id = {}
    for i, text in rows:
        by_id.setdefault((i is None, i or 0), set()).add(text)
    for place in sorted(by_id):
        new = set()
        for text in by_id[place]:
            own = (text or "").encode().split()
            windows = [tuple(own[k:k + length]) for k in range(len(own) - length + 1)]
            gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(length)}
            new.update(windows)
            kept = b" ".join(w for k, w in enumerate(own) if k not in gone).decode()
            out[None if place[0] else place[1], text] = (kept, len(own), len(gone))
        seen |= new
    return out


@pytest.mark.parametrize("length", [50, 7])
def test_equals_brute_force(spark, monkeypatch, length):
    monkeypatch.setattr(passages, "SHORTEST", max(2, length // 5))
    rng = random.Random(length)
    text = lambda n, letters="abcd": [rng.choice(letters) * rng.randint(1, 3) for _ in range(n)]
    shared = [text(rng.randint(length - 2, 4 * length)) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [text(rng.randint(0, 60)), rng.choice(shared), text(rng.randint(0, 9)), rng.choice(shared)]
        rows.append((i * 3 % 60, rng.choice([" ", "\n", "\t "]).join(sum(parts, []))))
    rows += [(100 + i, rows[i % 3][1]) for i in range(9)]                                  # whole copies
    rows += [(200, None), (201, ""), (202, "one"), (203, "a " * 300), (204, "a " * 200), (205, "é b c " * 80),
             (206, "é b c " * 70), (None, rows[0][1]), (None, " ".join(shared[0])), (5, rows[1][1]), rows[7]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, low int").repartition(5)
    got = passages.remove_passages(docs, length).collect()
    want = brute_force(rows, length)
    assert sorted(map(str, ((r.doc_id, r.kept, r.n_words, r.n_removed) for r in got))) == \
        sorted(map(str, ((i, *want[i, t]) for i, t in rows)))


def test_no_rows(spark):
    assert passages.remove_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_text_in_blocks(monkeypatch, spark):
    monkeypatch.setattr(passages, "_RUN_BYTES", 64)
    rng = random.Random(1)
    own = [str(rng.randint(0, 10 ** rng.randint(1, 90))) for _ in range(400)]
    raw = " ".join(own).encode()
    assert sum(passages.word_blocks(raw), []) == raw.split()
    runs = list(passages._text_hashes(["x", raw.decode(), "y z"]))
    assert sum(len(h) for _, h, _ in runs) == 403
