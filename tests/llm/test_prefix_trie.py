"""The trie of conversations against a direct enumeration of all prefixes. The chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from rentroll.llm import prefix_trie as pt


def brute_nodes(conversations):
    """Every prefix with its figures, from ``{id: [(role, text), ...]}``."""
    members, ends = defaultdict(set), defaultdict(set)
    for conv, turns in conversations.items():
        ends[tuple(turns)].add(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    out = []
    for prefix, own in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        parent = min(members[prefix[:-1]]) if prefix else None
        with_more = {p[:-1] for p in members if p}
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        out.append((
            min(own), len(prefix), parent, len(own), sum(len(p) == len(prefix) + 1 for p in below),
            sum(p not in with_more for p in below), saved,
            hashlib.sha256(",".join(map(str, sorted(ends[prefix]))).encode()).hexdigest(),
        ))
    return sorted(out, key=lambda r: r[:2])


def random_turns(rng, most=9):
    return [(rng.choice(["user", "assistant"]), rng.choice(["hi", "", "é"])) for _ in range(rng.randint(0, most))]


def found(spark, conversations, rows=None):
    rows = rows or [(c, i, role, text, 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in pt.prefix_trie(turns, ids).collect()), key=lambda r: r[:2])


def test_two_fattest_depths():
    for low in range(40):
        for high in range(low + 1, 41):
            assert pt.two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


def test_trie_counts_every_prefix():
    rng = random.Random(2)
    for _ in range(300):
        sequences = [tuple(rng.choices("ab", k=rng.randint(0, 12))) for _ in range(rng.randint(1, 30))]
        trie, counts, smallest = pt.ZFastTrie(), defaultdict(int), {}
        for conv, letters in enumerate(sequences):
            keys = [pt.ROOT, *("".join(letters[: d + 1]).encode() for d in range(len(letters)))]
            trie.insert(keys, [0] * len(keys), conv, 1)
            for key in keys:
                counts[key] += 1
                smallest.setdefault(key, conv)
        rows = list(trie.expand())
        assert {r[0]: r[5] for r in rows} == counts and {r[0]: r[4] for r in rows} == smallest and len(rows) == len(counts)


def test_figures_of_every_prefix(spark):
    rng = random.Random(3)
    starts = [random_turns(rng, 5) for _ in range(4)]
    conversations = {c: rng.choice(starts) + random_turns(rng, 4) for c in range(150)}
    conversations |= {1000 + c: [("user", "hello")] for c in range(60)} | {70_000: [("user", "hello")], 2000: [], 2001: []}
    conversations[3000] = [("user", "again")] * 700
    assert found(spark, conversations) == brute_nodes(conversations)


def test_a_full_trie_is_given_out_and_begun_anew(spark, monkeypatch):
    import pandas as pd

    monkeypatch.setattr(pt, "TRIE_TURNS", 3)
    frame = pd.DataFrame({"conversation": [2, 1], "keys": [[pt.ROOT, b"a", b"b", b"c"]] * 2, "sizes": [[0, 1, 1, 1]] * 2})
    parts = list(pt._tries(iter([frame, frame])))
    assert [(p["members"].max(), p["conversation"].min(), len(p)) for p in parts] == [(2, 1, 4), (2, 1, 4)]


def test_odd_rows(spark):
    rows = [(1, None, None, "x", 1), (1, 5, "user", None, 1), (1, 5, "user", None, 1), (None, 1, "user", "lost", 1), (2, 3, "", "x", 1)]
    same = {1: [("", "x"), ("user", ""), ("user", "")], 2: [("", "x")]}
    assert found(spark, same, rows) == brute_nodes(same)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    assert pt.prefix_trie(turns.limit(0)).count() == 0
