"""Jobs over a folder of corpus tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.llm.exact_dedup import exact_duplicates
from rentroll.llm.fingerprints import fingerprint_stability
from rentroll.llm.language_id import identify_languages, train_tagger
from rentroll.llm.mixing import mix_sources
from rentroll.llm.ngram_join import near_duplicates
from rentroll.llm.packing import pack_documents
from rentroll.llm.pii import personal_data
from rentroll.llm.pivot_search import nearest_vectors
from rentroll.llm.token_counts import count_tokens
from rentroll.llm.toxicity import learn_grammar, sample_labelled, score_toxicity
from rentroll.llm.url_rules import judge_urls, rule_table

URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the identifiers in every document."""
    found = personal_data(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "identifiers.*")
    digest = F.sha2(F.col("plain"), 256).alias("base_sha256")
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", digest, "spans")


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a third of the labels is held out for evaluation."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", F.coalesce(_fold(3) == 1, F.lit(False)))
    labels = _table(spark, folder, "labels").where(_fold(3) != 1).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    grammar = learn_grammar(sample_labelled(docs.where(~F.col("held_out")), labels))
    return score_toxicity(docs, grammar).select("doc_id", "held_out", "score", "predicted")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, _tokenizer("piece_bpe_32k.model")).select("doc_id", "n_tokens")


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources at their target weights takes from every document."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the labelled ones is held out for evaluation."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", F.coalesce(_fold(4) == 2, F.lit(False)))
    found = identify_languages(docs.select("doc_id", "text", "held_out"), train_tagger(docs.where(~F.col("held_out"))))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The allow or block verdict of every page's URL."""
    judged = judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rule_table(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of its group of equal texts."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    docs = _table(spark, folder, "documents").select("doc_id", "text", digest)
    return exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def measure_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited version and with the next document."""
    return fingerprint_stability(_table(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in training sequences."""
    return pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def search_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
