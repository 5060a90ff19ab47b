"""Operators on single texts. Identifiers and insults in the rows are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentroll.llm import fingerprints, language_id, pii, token_counts, toxicity

ODD = [None, "", "   ", "1 2 3", "word " * 30_000]


def odd_docs(spark):
    """Null, empty, blank and very long texts, a repeated row, and a column that clashes with results."""
    rows = [(i, text, "kept", 0.5) for i, text in enumerate(ODD)] + [(3, "1 2 3", "kept", 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, extra string, score double")


def brute_identifiers(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and pii.luhn(digits):
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found)


def test_plain_identifiers_match_a_direct_search():
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choices("a1b.@-+% 2()5\n_", k=60))
        assert sorted(pii.plain_spans(text)) == brute_identifiers(text), text


@pytest.mark.parametrize("text, kind, found", [
    ("write to jane [at] mail (dot) example (dot) com now", "email", "jane [at] mail (dot) example (dot) com"),
    ("ask john at example dot com today", "email", "john at example dot com"),
    ("call plus four nine one five one two three four five six", "phone", "plus four nine one five one two three four five six"),
    ("j\u0430ne@example.com", "email", "j\u0430ne@example.com"),
    ("ask jane [at] example dot com", "email", "jane [at] example dot com"),
    ("ask jane @ example.com today", "email", "jane @ example.com"),
    ("ask jane at example (dot) com", "email", "jane at example (dot) com"),
    ("ask john dot smith at example dot com", "email", "john dot smith at example dot com"),
    ("mail me at john dot smith at example dot co.uk.", "email", "john dot smith at example dot co.uk"),
    ("host 192 dot 168 dot 1 dot 1 is up", "ip", "192 dot 168 dot 1 dot 1"),
    ("host one nine two dot 168 dot zero dot 17 is up", "ip", "one nine two dot 168 dot zero dot 17"),
])
def test_disguised_identifiers_map_back_to_the_source(text, kind, found):
    plain, hidden = pii.find_identifiers(text)
    assert (kind, found) in [(k, text[a:b]) for k, a, b in plain + hidden]


def test_ordinary_words_are_no_disguise():
    assert pii.find_identifiers("we met at noon, one two three, connect the dot to the line") == ([], [])
    assert pii.find_identifiers("look at example.com for a polka dot dress at shop.example.com, size 2 dot 5") == ([], [])


def test_identifiers_of_odd_rows(spark):
    found = pii.personal_data(odd_docs(spark)).select("identifiers.*").collect()
    assert len(found) == 6 and all(r.spans == "" and r.n_email == 0 for r in found)
    assert pii.personal_data(odd_docs(spark).limit(0)).count() == 0


def test_token_counts_match_a_search_over_all_segmentations():
    counter = token_counts.UnigramCounter(["\u2581", "\u2581ab", "a", "b", "abc", "bc", "\u2581abcb", "c"])

    def best(path):
        options = [(0.0, 0)]
        for end in range(1, len(path) + 1):
            size = len(path[end - 1].encode())
            found = [(options[end - 1][0] + size * token_counts.BYTE_SCORE, options[end - 1][1] + size)]
            found += [
                (options[start][0] + counter.scores[path[start:end]], options[start][1] + 1)
                for start in range(end) if path[start:end] in counter.scores
            ]
            options.append(max(found, key=lambda f: f[0]))
        return options[-1][1]

    rng = random.Random(5)
    words = ["".join(rng.choices("abc\u00e9", k=rng.randint(1, 9))) for _ in range(400)]
    assert counter.count(words) == [best("\u2581" + word) for word in words]
    assert counter.count([None, "", "ab ab"]) == [0, 0, 2]


def test_token_counts_of_odd_rows(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(odd_docs(spark), model).collect()}
    assert counts[0] == counts[1] == counts[2] == 0 < counts[3] < counts[4]


def test_network_gradient_matches_differences():
    tagger = language_id.ByteTagger(["a", "b"])
    steps = np.random.default_rng(1).integers(97, 100, (5, 3))
    error = np.random.default_rng(2).standard_normal((5, 2, 3)).astype(np.float32)
    kept = []
    tagger._run(tagger.forward, steps, kept)
    gradient = tagger._gradient(tagger.forward, steps, kept, error)
    for name, at in (("input", (0, 98, 1)), ("input", (2, 97, 0)), ("state", (1, 2, 3)), ("state", (2, 0, 1)), ("out", (1, 4))):
        value, sums = tagger.forward[name][at], []
        for shift in (0.01, -0.01):
            tagger.forward[name][at] = value + shift
            sums.append(float((tagger._run(tagger.forward, steps) * error).sum()))
        tagger.forward[name][at] = value
        assert gradient[name][at] == pytest.approx((sums[0] - sums[1]) / 0.02, abs=2e-3)


def test_languages_are_learned_from_labels(spark):
    rng = random.Random(2)
    make = lambda syllables: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(30))
    kinds = {"x": ["the", "ing", "on"], "y": ["sch", "ung", "ei"]}
    rows = [(i, make(kinds[k]), k) for i in range(150) for k in kinds]
    tagger = language_id.train_tagger(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert all(tagger.predict([make(kinds[k])])[0][0] == k for k in kinds for _ in range(20))
    found = {r.doc_id: r for r in language_id.identify_languages(odd_docs(spark), tagger).collect()}
    assert [found[i].lang_pred for i in range(4)] == ["und"] * 4 and found[4].lang_pred in kinds
    assert language_id.train_tagger(spark.createDataFrame([], "text string, lang string")) is None


def test_copies_of_a_text_do_not_weigh_in_training(spark):
    rows = [(f"{word} {i} was here", word[0], i % 2) for i in range(20) for word in ("grumbler", "stone")]
    once, often = (spark.createDataFrame(r, "text string, lang string, toxic int") for r in (rows, rows + rows[:1] * 300))
    assert np.array_equal(language_id.train_tagger(once).bias, language_id.train_tagger(often).bias)
    assert toxicity.learn_grammar(once).weights == pytest.approx(toxicity.learn_grammar(often).weights)


def test_clauses_are_weighed_by_their_path():
    grammar = toxicity.ClauseGrammar({"fool": 2.0, "brute*": 1.0})
    path = lambda text: toxicity.PATHS[int(np.argmax(grammar.paths(text)))] if grammar.paths(text).any() else None
    assert path("what a fool") == "plain" and path("you are brutes") == "aimed" and path("you brutesque fool") == "aimed"
    assert path("nobody is a fool") == "negated" and path("she wrote: fine. she wrote fool") == "reported"
    assert path("kill the lights") is None and path("I will hunt you and kill you") == "aimed"
    assert grammar.score("you fool, you fool") > 0.5 > grammar.score("nice day") == grammar.score(None)


def test_toxicity_is_learned_from_labels(spark):
    rng = random.Random(4)
    plain = lambda: [rng.choice("river stone cloud table window garden".split()) for _ in range(20)]
    rows = [(i, " ".join(plain() + (["grumblers"] if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(90)]
    grammar = toxicity.learn_grammar(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert grammar.score("the grumbler sat there") > toxicity.THRESHOLD > 0.3 > grammar.score("river stone")
    scored = toxicity.score_toxicity(odd_docs(spark), grammar).collect()
    assert len(scored) == 6 and all(r.predicted == 0 and r.extra == "kept" for r in scored)


def test_negated_and_reported_insults_count_less_after_learning(spark):
    rng = random.Random(5)
    plain = lambda: " ".join(rng.choice("river stone cloud table window garden".split()) for _ in range(9))
    forms = ["you are a grumbler", "what a grumbler", "he is no grumbler", "she wrote grumbler"]
    rows = [(i, f"{plain()}. {forms[i % 40 % 4] if i % 3 == 0 else plain()}.", int(i % 3 == 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    sample = toxicity.sample_labelled(docs.drop("toxic"), docs.drop("text"))
    assert sorted(map(tuple, sample.collect())) == sorted({(text, toxic) for _, text, toxic in rows})
    score = toxicity.learn_grammar(sample).score
    assert score("you are a grumbler") > score("what a grumbler") > 0.7 > max(score("nobody is a grumbler"), score("she wrote grumbler"))


def test_threats_match_in_any_form():
    grammar = toxicity.ClauseGrammar()
    assert all(grammar.score(f"you will be {word}") > grammar.score("you will be early") for word in ("killed", "stabbed", "beaten"))


def test_fingerprints_estimate_similarity_and_containment():
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=7))
    long, other = " ".join(word() for _ in range(20_000)), " ".join(word() for _ in range(3000))
    a, b, part = map(fingerprints.sketch, (long, other, long[: len(long) // 4]))
    assert fingerprints.likeness(a, a) == 1 and fingerprints.likeness(a, b) < 0.01
    assert fingerprints.containment(part, a) > 0.95 and abs(fingerprints.likeness(part, a) - 0.25) < 0.05
    assert abs(fingerprints.containment(b, fingerprints.merge(a, b)) - 1) < 0.01
    assert (fingerprints.decode(fingerprints.encode(a)) == a).all()


def test_fingerprint_stability_follows_the_order_of_ids(spark):
    texts = {5: "five " * 9, 1: None, 9: "nine " * 40, 3: "three" * 500}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints.fingerprint_stability(docs).collect()}
    following = {1: 3, 3: 5, 5: 9, 9: 1}
    import hashlib

    for i, text in texts.items():
        changed = fingerprints.edited(text or "", texts[following[i]] or "")
        assert found[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest() and found[i].n_chars == len(text or "")
    assert fingerprints.fingerprint_stability(docs.limit(0)).count() == 0
    assert fingerprints.fingerprint_stability(docs.where("doc_id = 5")).count() == 1
