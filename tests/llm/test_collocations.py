"""Collocations against counts in plain Python, over texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from sitemod.llm.collocations import find_collocations, sorted_runs

SCHEMA = "doc_id long, text string, lang string, rank string, phrase string"


def _rows() -> list[tuple]:
    rng = random.Random(12)
    words = "New york City city über café a b c d-e 42 中文 x y".split(" ")
    parts = [" ", " ", " ", " ", "  ", "\t", " \t ", ", ", ".", "\n", "\r\n", "; ", "\x1f"]
    texts = ["".join(rng.choice(words[:4] if rng.random() < 0.5 else words) + rng.choice(parts) for _ in range(rng.randrange(80))) for _ in range(60)]
    texts += [" lead and trail ", "the same words here " * 200, "tick tock " * 5000, "", None, " \t\n", "...", texts[0], texts[0]]
    return [(i, t, ["en", "fr", None, "und", ""][i % 5], "clash", "clash") for i, t in enumerate(texts)]


def _expected(rows: list[tuple], most: int) -> set[tuple]:
    counts, total, found = defaultdict(Counter), Counter(), set()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        absorbed = {part for p, a in known.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        rows = []
        for p, a in known.items():
            score, cut = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in absorbed:
                rows.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        found |= {(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:most], 1)}
    return found


def test_collocations_equal_plain_counts(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for most in (2000, 3):
        assert {tuple(r) for r in find_collocations(docs, most=most).collect()} == _expected(rows, most)
    assert find_collocations(docs.where("false")).count() == 0


def test_runs_of_codes_are_counted():
    rng = np.random.default_rng(3)
    codes = rng.choice(np.array([3, 9, 2**63 + 5, 2**64 - 1], dtype=np.uint64), 3000)
    for depth in (1, 2, 4):
        first, sizes = sorted_runs(codes, np.arange(len(codes) - depth + 1), depth)
        got = {tuple(codes[p : p + depth].tolist()): n for p, n in zip(first, sizes.tolist())}
        assert len(got) == len(first)
        assert got == Counter(tuple(codes[i : i + depth].tolist()) for i in range(len(codes) - depth + 1))
