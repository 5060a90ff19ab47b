"""Operators on whole corpora, against direct computations on small rows."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rentroll.functions.components import connected_components
from rentroll.llm import exact_dedup, mixing, ngram_join, packing, url_rules

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(seed=1, n=60):
    """Random texts with exact and near copies, and null, empty, short and very long ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 8, 40, 150, 400]))) for _ in range(n)]
    texts += texts[:10]
    for text in texts[10:40]:
        own = text.split()
        for _ in range(rng.choice([1, 1, 3, 8])):
            own[rng.randrange(len(own))] = "changed"
        texts.append(" ".join(own))
    texts += [None, "", " \n ", "x " * 50_000, texts[4].upper()]
    return [(i, t, "en", rng.choice(["a", "a", "a", "b", None]), len(t or "")) for i, t in enumerate(texts)]


def test_exact_duplicates(spark):
    rows = corpus() + [(500, "p" * 70 + "x", "en", "a", 71), (501, "p" * 70 + "y", "en", "a", 71), (500, "p" * 70 + "x", "en", "a", 71)]
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, SCHEMA).withColumn("kept", F.lit("old"))).collect()
    assert len(found) == len(rows)
    for r in found:
        own = groups[r.text or ""]
        assert (r.keep_id, r.group_size) == (max(own), len(own))
        assert r.kept == (r.doc_id == max(own)) or own.count(r.doc_id) > 1
    assert sorted((r.doc_id, r.text or "") for r in found if r.kept) == sorted((max(own), text) for text, own in groups.items())
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_stays_of_a_delivery_appended_twice(spark):
    rows = [(i if i % 3 else None, *rest) for i, *rest in corpus()]
    docs = spark.createDataFrame(rows + rows, SCHEMA)
    found = corpus_pipeline.drop_exact_duplicates(spark, docs, "").collect()
    assert sorted(r.text or "" for r in found) == sorted({text or "" for _, text, *_ in rows})


def test_connected_components(spark):
    edges = [(i + 1, i) for i in range(20)] + [(100, 90), (95, 100), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {90: 90, 95: 90, 100: 90}


def test_near_duplicates_match_all_pairs(spark):
    rows = corpus(2, 80)
    sets = {}
    for i, text, *_ in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert ngram_join.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_source_targets_stop_at_their_limit(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 900), (None, 90)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(totals).collect()}
    # The weights are 5, 2 and 1. "a" and null would get more than three times their size; "b" takes the rest.
    assert found == {"a": 30.0, "b": pytest.approx(700.0), None: 270.0}


def test_mixed_sources_reach_their_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 60), "en", rng.choice(["a", "b", "b", "b", None]), 0) for i in range(600)] + [(900, None, "en", "c", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs)
    assert mixed.count() == len(rows) and mixed.where("copies < 0 or copies > 3").isEmpty()
    for r in mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.expr("copies * size")).alias("n")).collect():
        assert abs(r.n - r.t) <= 30  # half of the largest document
    assert sorted(mixing.mix_sources(docs).select("doc_id", "copies").collect()) == sorted(mixed.select("doc_id", "copies").collect())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_url_rules_match_a_direct_search(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/es/a/b"), ("allow", "com/fr/"), ("block", "shop.com/")]
    rng = random.Random(4)
    urls = [None, "", "no scheme", "http://ORG", "http://organic.com/fr/", "https://a.example.org/es/a/b?x://y", "s://"] + [
        f"http://{rng.choice(['', 'a.', 'b.a.'])}{rng.choice(['example.org', 'shop.com', 'org', 'xshop.com'])}{rng.choice(['', '/', '/es/', '/es/a/b/c', '/fr/x', '/fr'])}{rng.choice(['', '?q=/es/', '#f'])}"
        for _ in range(200)
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).collect():
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(rule), rule, verdict) for verdict, rule in rules
                if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_sparse_lengths_fill_as_much_as_any_choice():
    counts = np.bincount([367, 433, 543, 678, 785, 857, 894, 906, 918, 940], minlength=4001)
    assert sum(packing.complete(counts, 4000, 4000)) == 4000
    rng = random.Random(1)
    for _ in range(300):
        lengths, room, largest = rng.choices(range(1, 200), k=rng.choice([0, 2, 12])), rng.randrange(400), rng.randrange(1, 200)
        found = packing.complete(np.bincount(lengths, minlength=401), room, largest)
        sums = {0}
        for length in lengths:
            sums |= {s + length for s in sums if length <= largest and s + length <= room}
        assert sum(found) == max(sums) and max(found, default=0) <= largest
        assert all(found.count(length) <= lengths.count(length) for length in found)


def test_packing_fills_sequences_without_gaps(spark):
    from tokenizers import Tokenizer

    rows = corpus(5)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    sizes = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t, *_ in rows}
    found = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), TOKENIZER).toPandas()
    assert found.groupby("doc_id")["length"].sum().to_dict() == sizes
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]] and own["length"].sum() <= packing.CAPACITY
    assert found["sequence_id"].nunique() <= -(-sum(sizes.values()) // packing.CAPACITY) + 1
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), TOKENIZER).count() == 0


def fewest_sequences(lengths, capacity):
    """By trying every sequence for every piece."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k in range(len(rooms)):
            if rooms[k] >= lengths[i]:
                place(i + 1, [*rooms[:k], rooms[k] - lengths[i], *rooms[k + 1:]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_few_pieces_take_the_fewest_sequences():
    rng = random.Random(2)
    for _ in range(300):
        lengths = sorted(rng.choices(range(1, 101), k=rng.randint(0, 9)), reverse=True)
        counts = np.bincount(lengths, minlength=101)
        packed = packing.pack_lengths(counts, 100)
        used = [k for own, times in packed for k in own * times]
        assert sorted(used, reverse=True) == lengths and all(sum(own) <= 100 for own, _ in packed)
        assert sum(times for _, times in packed) == fewest_sequences(lengths, 100)


def test_large_packings_are_searched_like_small_ones():
    lengths = [12, 14, 17, 17, 18, 19, 22, 24]
    counts = np.bincount(lengths, minlength=51)
    for copies in (1, 20, 300):
        packed = packing.pack_lengths(counts * copies, 50)
        assert (sum(np.bincount(own, minlength=51) * times for own, times in packed) == counts * copies).all()
        assert sum(times for _, times in packed) <= copies * fewest_sequences(lengths, 50)


def test_a_full_memory_still_knows_common_words(monkeypatch):
    monkeypatch.setattr(packing, "WORDS_KEPT", 8)
    encoder = packing.WordEncoder(TOKENIZER)
    learned, learn = [], encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (learned.extend(words), learn(words)))
    for word in "one two three four five six seven eight nine ten".split():
        ids = encoder.tokenizer.encode(f"the {word}", add_special_tokens=False).ids
        assert encoder.encode(f"the {word}") == np.array(ids, "<u4").tobytes()
        assert len(encoder.known) + len(encoder.older) <= 8
    assert learned.count(b"the") == 1


def test_pieces_carry_their_place_and_checksum(spark):
    import zlib

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    docs = spark.createDataFrame([(1, "some words " * 40), (2, None)], "doc_id long, text string")
    ids = {d: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for d, t in docs.collect()}
    for r in packing.pack_documents(docs, TOKENIZER, capacity=32).collect():
        assert r.start == 32 * r.piece and r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())


def test_encoded_words_equal_whole_texts():
    from tokenizers import Tokenizer

    tokenizer, encoder = Tokenizer.from_file(TOKENIZER), packing.WordEncoder(TOKENIZER)
    for text in ["It's A test, isn't it?", "a\x01b \x01 c", "e\u0301 \u0301x \u03a3\u0391\u03a3 \u0130", "<|endoftext|> <|ENDOFTEXT|> x", "\u65e5\u672c \x1cq 12 34", "..., a\u00a0b"]:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_plain_words_skip_the_normalising_of_whole_texts(monkeypatch):
    encoder = packing.WordEncoder(TOKENIZER)
    # Made-up words with signs and digits in every place.
    text = "strangely,unheardof*** ##thw3r3ou. (a-b) [12,345] x=y; $$$ ~q~ under_score a<b|c> \\n 50%"
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    whole, ids = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda part: (whole.append(part), ids(part))[1])
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected
    assert whole == []
    encoder.encode("isn't d\u00e9j\u00e0")
    assert len(whole) == 1


def test_documents_without_any_language_label_stay(spark):
    docs = spark.createDataFrame([(i, t, None, s, n) for i, t, _, s, n in [*corpus(), (900, "1 2 3", "", "a", 5)]], SCHEMA)
    found = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(r.doc_id for r in found.collect()) == [i for i, t, *_ in corpus() if t and t.strip()]


def test_rounding_over_very_many_sizes(spark):
    rows = spark.range(1, 15_001).selectExpr("id as doc_id", "repeat('w ', cast(id % 8000 as int)) as text", "if(id % 3 = 0, 'a', 'b') as source")
    mixed = mixing.mix_sources(rows.repartition(8))
    for r in mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.expr("copies * size")).alias("n")).collect():
        assert abs(r.n - r.t) <= 4000
