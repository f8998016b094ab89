"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept and is stored before the next
begins, so a run that stops can be looked at, and nothing is computed twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.jobs.context import output, table
from cellar.llm import jobs, language, mixing, simhash, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is more likely clean than toxic; all of them if the labels teach no toxic words."""
    model = toxicity.learn(docs, table(spark, folder, "labels"), usable=~jobs.held_out())
    if not model.lexicon:
        return docs
    return toxicity.score(docs, model, score_col="toxic_score").where("toxic_score < 0.5").drop("toxic_score")


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in one of the collection's languages, whichever was declared."""
    model = language.fit(docs)
    found = language.identify(docs, model, "doc_id", F.col("text"), declared=F.col("lang"), host=F.col("source"))
    unknown = found.where((F.col("language") == language.UNKNOWN) & F.col("doc_id").isNotNull())
    return docs.join(unknown.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of small sources up to twice as often as those of the largest."""
    return mixing.mix_sources(docs, max_repeats=2.0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts, and digests of the ids and of what they decode to."""
    return jobs.byte_bpe_round_trip(spark, folder, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return what the last one gives."""
    docs, base = table(spark, folder, "documents"), output(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        path = f"{base}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
