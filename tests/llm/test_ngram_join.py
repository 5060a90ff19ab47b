"""Near duplicates against a comparison of all pairs. The word sequences are made up for the tests."""

import random

from rentroll.llm import ngram_join


def edited(rng, words, share):
    """A copy with that share of its words replaced by new ones."""
    return [f"new{rng.random()}" if rng.random() < share else w for w in words]


def all_pairs(rows):
    """The smallest id of every row's component, by comparing each row with each other."""
    sets = []
    for _, text in rows:
        own = text.split()
        sets.append({hash(tuple(own[k : k + 5])) for k in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)) and 100 * len(a & b) >= 75 * len(a | b):
                group[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return [least[root(i)] for i in range(len(rows))]


def found(spark, rows):
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, kept string")
    return ngram_join.near_duplicates(docs).collect()


def families(rng):
    """Families of copies, most of them edited too much to link with one another."""
    texts = []
    for length, copies in ((40, 60), (150, 120), (230, 120), (700, 60)):
        base = [f"w{rng.randint(0, 3000)}" for _ in range(length)]
        texts += [edited(rng, base, rng.choice([0.01, 0.02, 0.03, 0.05, 0.08, 0.1])) for _ in range(copies)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_large_families_match_all_pairs(spark):
    rows = list(enumerate(families(random.Random(8))))
    expected = all_pairs(rows)
    assert 20 < len(set(expected)) < len(rows) - 40
    assert {r.doc_id: r.component_id for r in found(spark, rows)} == dict(zip(range(len(rows)), expected))


def test_rows_that_repeat_an_id_are_judged_by_their_own_texts(spark):
    rng = random.Random(9)
    texts = families(rng)[:150]
    rows = [(rng.randint(0, 60), text) for text in texts] + [(7, texts[0]), (7, texts[0]), (8, ""), (8, "")]
    expected = sorted(zip((i for i, _ in rows), all_pairs(rows)))
    rows_found = found(spark, rows)
    assert sorted((r.doc_id, r.component_id) for r in rows_found) == expected
    kept = [r for r in rows_found if r.kept]
    assert all(r.doc_id == r.component_id for r in kept)
    # With ids of their own, as many rows are the smallest of their component.
    assert len(kept) == len(set(all_pairs([(i, text) for i, (_, text) in enumerate(rows)])))


def test_unrelated_text_under_the_id_of_a_near_copy_stays(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(2, " ".join(words)), (5, " ".join([*words, "more"])), (5, "something else altogether, of its own")]
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found(spark, rows)) == [(2, 2, True), (5, 2, False), (5, 5, True)]
