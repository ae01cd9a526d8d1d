"""Spelling variants against all pairs. All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from clickforge.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def all_pairs(texts: list) -> set[tuple]:
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    n = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_equals_all_pairs(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(150):
        word = "".join(rng.choice("aé÷") for _ in range(rng.randint(4, 6)))
        texts.append(" ".join([word.title() if rng.random() < 0.3 else word] * rng.choice([1, 2, 3, 5, 9, 17, 40, 90])))
    texts += [None, "", "12 ?!", "ABCDE_ABCDE abcdeĀabcdf abcdf,ABCDF €", "x" * 3000 + " ", *["y" * 3000 + " " + "y" * 2999] * 4]
    for k in range(2, 9):  # a chain of forms
        texts.append(" ".join(["m" * k + "n" * (12 - k)] * 3 * 2 ** k))
    got = spelling.spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)).collect()
    assert len(got) == len({r.word for r in got}) and {tuple(r) for r in got} == all_pairs(texts)
    assert max(r.n_near for r in got) > 2 and len({r.root for r in got if "m" in r.word}) == 1


def test_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_long_words_next_to_the_limit(spark):
    rng = random.Random(5)
    words = set()
    for size in (63, 64, 65, 66, 67):
        word = "".join(rng.choice("ab") for _ in range(size))
        for k in (0, 1, size // 2 - 1, size // 2, size // 2 + 1, size - 1):
            words |= {word, word[:k] + word[k + 1:], word[:k] + "c" + word[k:], word[:k] + "c" + word[k + 1:]}
    texts = [" ".join([w] * rng.choice([3, 4, 9])) for w in sorted(words)]
    got = spelling.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len(got) == len(words) and {tuple(r) for r in got} == all_pairs(texts)


def test_vocabulary_stays_off_the_driver(spark, monkeypatch):
    kind = type(spark.range(1))
    for name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
        monkeypatch.setattr(kind, name, lambda *_, name=name, **__: pytest.fail(f"{name} gathers words"))
    assert spelling.near_words(spark.createDataFrame([("abcde", 3), ("abcdf", 9)], "word string, n long")).count() == 2
