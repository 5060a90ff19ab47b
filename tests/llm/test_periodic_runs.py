"""Periodic runs against a direct search over all periods. The word sequences are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from rentroll.llm import periodic_runs as pr


def brute_runs(words):
    """``start, period, length`` of every run, by trying each period on the whole text."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                shorter = (d for d in range(1, period) if period % d == 0)
                if not any(all(words[i] == words[i + d] for i in range(start, end + period - d)) for d in shorter):
                    found.append((start, period, length))
            start = end + 1
    return sorted(found)


def stitched(words):
    """The runs that the fragments of one document join to."""
    by_period = {}
    for period, low, high in sorted(pr.find_fragments([words])[0], key=lambda f: f[1:]):
        runs = by_period.setdefault(period, [])
        if runs and low <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], high)
        else:
            runs.append([low, high])
    return sorted((a, p, b - a + p) for p, runs in by_period.items() for a, b in runs if b - a + p >= max(6, 4 * p))


def random_words(rng):
    """Few different words, with planted repeats of random period and place."""
    words = rng.choices([b"a", b"b", b"c"][: rng.randint(1, 3)], k=rng.randint(0, 40))
    for _ in range(rng.randint(0, 3)):
        unit = rng.choices([b"a", b"b", b"c", b"d"], k=rng.randint(1, 12))
        words += (unit * 9)[: rng.randint(0, 9 * len(unit))] + rng.choices([b"a", b"x"], k=rng.randint(0, 9))
    return words


def test_fragments_join_to_the_runs_of_a_direct_search():
    rng = random.Random(5)
    for _ in range(3000):
        words = random_words(rng)
        assert stitched(words) == brute_runs(words), words


def test_documents_solved_together_do_not_mix():
    rng = random.Random(6)
    texts = [random_words(rng) for _ in range(200)]
    together = pr.find_fragments(texts)
    for words, own in zip(texts, together):
        alone = {p for p, _, _ in pr.find_fragments([words])[0]}
        assert {p for _, p, _ in brute_runs(words)} <= alone and {p for _, p, _ in brute_runs(words)} <= {p for p, _, _ in own}


def test_runs_of_a_table(spark):
    rng = random.Random(7)
    texts = [None, "", " \t ", "no no", "word " * 30_000, "x\x0by\x1cz"] + [b" \n".join(random_words(rng)).decode() for _ in range(300)]
    rows = [(i // 2, text, "kept", "other") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, period string")
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.run_lines, r.collapsed_sha256) for r in pr.periodic_runs(docs).collect())
    expected = []
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        runs = [(0, 1, 30_000)] if text and len(text) > 9999 else brute_runs(words)
        dropped = {k for start, period, length in runs for k in range(start + period, start + length)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        lines = "".join(f"{s},{n},{p}\n" for s, p, n in runs)
        expected.append((i, runs, lines, hashlib.sha256(kept).hexdigest()))
    assert got == sorted(expected)
    assert pr.periodic_runs(docs.limit(0)).count() == 0


def test_fragments_that_touch_are_one_run(spark):
    rows = [(1, 2, 0, 8), (1, 2, 8, 12), (1, 2, 13, 30), (1, 3, 0, 4), (2, 2, 12, 20)]
    runs = pr.stitch(spark.createDataFrame(rows, "row long, period int, low int, high int"))
    assert sorted(map(tuple, runs.select("row", "period", "start", "length").collect())) == [(1, 2, 0, 14), (1, 2, 13, 19), (2, 2, 12, 10)]
