"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents of the same
columns; the last one returns the packed pieces. Operators see a document's id, text and source only, so columns
of any name pass through unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.llm.exact_dedup import exact_duplicates
from rentroll.llm.language_id import UNKNOWN, identify_languages, train_tagger
from rentroll.llm.mixing import mix_sources
from rentroll.llm.ngram_join import near_duplicates
from rentroll.llm.packing import pack_documents
from rentroll.sources.sink import fresh_folder


# A text is kept if the network finds one language more likely than all others together.
LEAST_LIKELY = 0.5


def _bare(docs: DataFrame) -> DataFrame:
    """The columns that the operators work on, all others packed into one."""
    others = [F.lit(True).alias("_"), *[c for c in docs.columns if c != "text"]]
    return docs.select("doc_id", "text", "source", F.struct(*others).alias("_document"))


def _whole(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents of ``found`` with the columns of ``docs``."""
    return found.select(*[F.col("text") if c == "text" else F.col("_document")[c].alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those in which no language is more likely than all others together.

    Without any labelled document there is nothing to learn from: all texts with a letter stay then.
    """
    tagger = train_tagger(docs)
    if tagger is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(_bare(docs), tagger)
    return _whole(found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") > LEAST_LIKELY)), docs)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return _whole(exact_duplicates(_bare(docs)).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, with the smallest id.

    Documents are dropped by id and text, so another text under the same id stays.
    """
    dropped = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    return docs.join(dropped, (F.col("doc_id") == F.col("_id")) & (text_hash == F.col("_hash")), "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source reaches its target weight."""
    mixed = mix_sources(_bare(docs)).where("copies > 0")
    return _whole(mixed.select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Each stage's result is written below the checkpoint folder, which all machines share, and
    read again, so that later stages start from files.
    """
    base = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
