"""Ranked lexical search against a plain scan. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from clickforge.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_scan(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(i, Counter(split(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n_all, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in sorted(set(items), key=str):
        scores = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * n_all // total
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in split(text) if c[t])
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1)]
    return out


@pytest.mark.parametrize("shard, first_read", [(2_000_000, 64), (300, 1)])
def test_equals_plain_scan(spark, monkeypatch, shard, first_read):
    monkeypatch.setattr(lexical, "SHARD_POSTINGS", shard)
    monkeypatch.setattr(lexical, "FIRST_READ", first_read)
    rng = random.Random(shard)
    common, rare = ["the", "And", "of", "é", "7"], [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(rng.choice(common if rng.random() < 0.6 else rare) for _ in range(n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(400)]
    docs += [(500 + i, docs[3][1]) for i in range(30)] + [(600, None), (601, "?!"), (None, docs[5][1]), docs[9], (700, "Ärger_ärger À à the")]
    items = [(i, text(rng.randint(1, 40))) for i in range(25)] + [(30, None), (31, ""), (32, "unheard"), (33, "the the w1 w1"), (33, "the the w1 w1"),
                                                                  (34, "À à ärger")]
    got = lexical.search_documents(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n int").repartition(3),
                                   spark.createDataFrame(items, "item_id long, text string"), 20).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_scan(docs, items, 20)))


def test_blocks_of_items(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "d")], "doc_id long, text string")
    items = spark.createDataFrame([(i, t) for i, t in enumerate("abcd")], "item_id long, text string")
    whole = sorted(map(tuple, lexical.search_documents(docs, items).collect()))
    monkeypatch.setattr(lexical, "BLOCK_BYTES", 2)
    assert sorted(map(tuple, lexical.search_documents(docs, items).collect())) == whole and len(whole) == 5
    assert lexical.search_documents(docs.limit(0), items).count() == lexical.search_documents(docs, items.limit(0)).count() == 0
