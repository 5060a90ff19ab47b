"""The stages from raw documents to packed sequences. The texts are made up for the tests."""

import os
import random
import tempfile

import corpus_pipeline
from rentroll.llm.ngram_join import near_duplicates

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, size string, kept string, copy string, _document string"


def rows():
    """Texts of two invented languages with copies, near copies, a repeated id, junk and columns named like results."""
    rng = random.Random(5)
    alphabets = {"aa": ["ba", "ka", "na", "da"], "zz": ["xol", "zup", "wyz", "qro"]}
    out = []
    for i in range(400):
        lang = rng.choice(["aa", "aa", "zz"])
        words = ["".join(rng.choices(alphabets[lang], k=3)) for _ in range(rng.randint(30, 90))]
        out.append([i, " ".join(words), lang if rng.random() < 0.7 else None])
    near = [[1000 + i, text + " banana", None] for i, text, _ in out[:20]]
    copies = [[2000 + i, text, None] for i, text, _ in out[30:50]]
    other = [[1000, "kana dana baka nada " * 9, None]]  # shares the id of a near copy
    junk = [[3000, None, None], [3001, "", None], [3002, "12 34 ½ ...", None]]
    return [(i, t, lang, rng.choice(["a", "b", None]), len(t or ""), "s", "z", "k", "c", "d") for i, t, lang in out + near + copies + other + junk]


def test_every_stage_takes_effect_and_keeps_the_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows(), COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, seen = docs.columns, {"start": docs.count()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        seen[name] = docs.count()
        assert docs.columns == columns, name
        assert {tuple(r) for r in docs.select("score", "size", "kept", "copy", "_document").distinct().collect()} == {("s", "z", "k", "c", "d")}
        if name == "near_duplicates":
            kept = {(r.doc_id, r.text[:4]) for r in docs.collect()}
    assert seen["start"] == 444 and seen["language"] == 441 and seen["exact_duplicates"] == 421 and seen["near_duplicates"] == 401
    assert (1000, "kana") in kept and {i for i, _ in kept if 1000 < i < 2000} == set()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.where("piece = 0").count() == seen["mixing"]


def test_an_empty_corpus_packs_to_nothing(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
    assert docs.count() == 0


def test_a_large_corpus_takes_as_few_sequences_as_its_parts(spark):
    # Eight texts fill three sequences of 50 times 81 tokens; 70 copies need 210.
    sizes = [81 * n for n in (12, 14, 17, 17, 18, 19, 22, 24)] * 70
    docs = spark.createDataFrame([(i, " ".join(["the"] * (n - 1))) for i, n in enumerate(sizes)], "doc_id long, text string")
    packed = corpus_pipeline.pack(spark, docs, "").toPandas()
    assert sorted(packed["length"]) == sorted(sizes)
    assert packed["sequence_id"].nunique() == 210


def test_whole_texts_reach_python_in_small_batches(spark):
    def within_limit(batches):
        for batch in batches:
            assert batch.nbytes < 8_000_000
            yield batch

    texts = spark.range(0, 6000, 1, 1).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 400) AS text")
    docs = texts.mapInArrow(within_limit, texts.schema)
    assert near_duplicates(docs).count() == 6000
    assert corpus_pipeline.pack(spark, docs, "").where("piece = 0").count() == 6000
