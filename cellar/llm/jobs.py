"""The operators of this package over the named tables of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.jobs.context import output, table
from cellar.llm import (
    byte_bpe,
    chat,
    language,
    line_quality,
    mixing,
    simhash,
    sphere,
    stream_bpe,
    token_counts,
    token_files,
    toxicity,
)


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files, read them back and report each one's place and checksum."""
    path = output(spark, "token-files", uuid.uuid4().hex)
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """Encode all documents, decode the ids and report digests of both."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    docs = table(spark, folder, "documents") if docs is None else docs
    return byte_bpe.encode(docs, ranks, decoded=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256")
    )


def word_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents word by word, decode the ids and report digests of both."""
    coded = stream_bpe.round_trip(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings of one label that point almost the same way; the first of each group is kept."""
    return sphere.near_duplicates(table(spark, folder, "embeddings")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, with a text model fitted on documents of known language."""
    return language.identify_pages(table(spark, folder, "pages"), language.fit(table(spark, folder, "documents")))


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document, to size a training run."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A mix in which no source is read more than four times as often as another."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"), max_repeats=4.0)
    return mixed.select("doc_id", "source", "mix_epoch", "mix_place")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether it keeps enough besides its host's common lines."""
    return line_quality.judge_documents(table(spark, folder, "documents")).drop("own_text")


def text_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def held_out() -> Column:
    """Every fifth label by checksum of the id is never learned from, so that scores can be tested on it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document would be labelled toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, table(spark, folder, "labels"), usable=~held_out())
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text from each speaker's side."""
    return chat.rotate_perspectives(table(spark, folder, "conversations"))
