"""Language identification that weighs a text against what is known about its origin.

Four kinds of evidence are combined by Bayes' rule, each as a log likelihood per language:

* the text, by a naive Bayes model of letter trigrams that is fitted on labelled texts;
* the language that the markup declares, weighed by how often it has been right;
* the last part of the address;
* the host's other texts, as a prior. A host with few texts leans on its parent domain,
  and that on the whole collection.

How far to trust the last three is counted over all rows, grouped by the language that
the text alone suggests. A row's own vote is left out of its host's prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.jobs.context import materialize
from cellar.llm.batches import parts

#: Labelled texts of each language that the trigram model is fitted on, chosen by a hash.
TRAINING_ROWS = 20_000
BUCKETS = 1 << 18
#: Neighbouring trigrams overlap, so each counts for a third.
OVERLAP = 3
#: Rows' worth of weight that a parent has in the prior of what stands below it.
PRIOR_ROWS = 5.0
#: A text with a smaller share of trigrams that the model has seen is in none of its languages.
KNOWN_SHARE = 0.5
UNKNOWN = "und"
#: The model has about a megabyte for each language.
MAX_LANGUAGES = 500


@dataclass(frozen=True)
class TrigramModel:
    languages: tuple[str, ...]
    log_likelihood: np.ndarray
    seen: np.ndarray


def trigrams(text: str) -> np.ndarray:
    """Hashed trigrams of the lower-cased text; those without a letter are left out."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = (codes >= 97) & (codes <= 122) | (codes >= 0xC0)
    c = np.where(letter, codes, 32)
    mixed = (c[:-2] * np.uint32(0x9E3779B1)) ^ (c[1:-1] * np.uint32(0x85EBCA6B)) ^ (c[2:] * np.uint32(0xC2B2AE35))
    return ((mixed ^ mixed >> 15) % BUCKETS)[letter[:-2] | letter[1:-1] | letter[2:]]


def fit(
    texts: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    training_rows: int = TRAINING_ROWS,
) -> TrigramModel:
    """Fit on all rows that have a language and a text, or on about ``training_rows`` of a language that has more."""
    rows = texts.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).cast("string").alias("language")
    ).where("text is not null and language is not null")
    sizes = rows.groupBy("language").agg(F.count("*").alias("of_language"))
    if sizes.limit(MAX_LANGUAGES + 1).count() > MAX_LANGUAGES:
        raise ValueError(f"{language_col} has over {MAX_LANGUAGES} values, so it is no column of languages")
    place = F.shiftrightunsigned(F.xxhash64("id", "text"), 1) / F.lit(2.0**63)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(batch.column(0), batch.column(1).to_pylist()):
                total = counts.setdefault(language, np.zeros(BUCKETS, dtype=np.int64))
                kinds, n = np.unique(trigrams(text.as_py()), return_counts=True)
                total[kinds] += n
        for language, total in counts.items():
            kinds = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(kinds), pa.string()), pa.array(kinds), pa.array(total[kinds])],
                names=["language", "bucket", "n"],
            )

    found = (
        rows.join(F.broadcast(sizes), "language")
        .where(place * F.col("of_language") < training_rows)
        .select("text", "language")
        .mapInArrow(counted, "language string, bucket long, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = tuple(sorted(set(found.column("language").to_pylist())))
    at = np.array([languages.index(x) for x in found.column("language").to_pylist()], dtype=np.int64)
    counts = np.zeros((len(languages), BUCKETS))
    counts[at, found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    smooth = counts + 0.1
    likelihood = np.log(smooth / smooth.sum(axis=1, keepdims=True)) / OVERLAP
    return TrigramModel(languages, likelihood.astype(np.float32), counts.sum(axis=0) > 0)


def _text_evidence(rows: DataFrame, model: TrigramModel) -> DataFrame:
    """``rows`` without their last column, ``text``, but with its log likelihoods.

    A text without letters says nothing, so all its likelihoods are even (zero); those of a
    text in no known language are null.
    """

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            out = []
            for text in batch.column(batch.num_columns - 1):
                grams = trigrams(unescape(text.as_py() or ""))
                known = grams[model.seen[grams]]
                enough = len(known) >= KNOWN_SHARE * len(grams)
                out.append([float(x[known].sum(dtype=np.float64)) for x in model.log_likelihood] if enough else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(out, pa.list_(pa.float64()))], names=[*batch.schema.names[:-1], "likelihood"]
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]) + ", likelihood array<double>"
    return rows.mapInArrow(weighed, schema)


def _votes(rows: DataFrame, key: str, languages: tuple[str, ...]) -> DataFrame:
    """``key``, and how many of its rows' texts suggest each language, as ``<key>_votes``."""
    counts = F.array(*(F.sum((F.col("guess") == i).cast("double")) for i in range(len(languages))))
    return rows.where(F.col(key).isNotNull() & F.col("guess").isNotNull()).groupBy(key).agg(counts.alias(f"{key}_votes"))


def identify(
    rows: DataFrame,
    model: TrigramModel,
    id_col: str,
    text: Column,
    declared: Column | None = None,
    suffix: Column | None = None,
    host: Column | None = None,
) -> DataFrame:
    """``id_col, language, probability`` for every row of ``rows``.

    ``declared``, ``suffix`` and ``host`` may be missing or null and then say nothing. Of a
    declared language tag the first part counts. A text that is null or has no letters says
    nothing either, and the other evidence decides. Without any evidence, and for a text in
    none of the model's languages, wherever it comes from, the language is ``und`` with
    probability 0. Repeated rows give rows.
    """
    n = len(model.languages)
    missing = F.lit(None).cast("string")
    host = missing if host is None else F.lower(host)
    named = rows.select(
        F.col(id_col).alias("id"),
        (missing if declared is None else F.lower(F.regexp_substr(declared, F.lit("^[A-Za-z]+")))).alias("declared"),
        (missing if suffix is None else F.lower(suffix)).alias("suffix"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        text.alias("text"),
    )
    if not n:
        return named.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("probability"))
    seen = materialize(_text_evidence(named, model))
    guess = (F.array_position("likelihood", F.array_max("likelihood")) - 1).cast("int")
    seen = seen.withColumn("guess", F.when(F.array_max("likelihood") < 0, guess))
    all_votes = seen.agg(*(F.sum((F.col("guess") == i).cast("double")) for i in range(n))).first()
    total = np.array([x or 0.0 for x in all_votes]) + 1
    share = total / total.sum()
    for key in ("declared", "suffix", "host", "domain"):
        seen = seen.join(_votes(seen, key, model.languages), key, "left")

    def votes(key: str, i: int) -> Column:
        """Votes for language ``i`` below ``key``, without the row's own."""
        own = F.when(F.col("guess") == i, 1.0).otherwise(0.0)
        return F.coalesce(F.get(f"{key}_votes", F.lit(i)) - own, F.lit(0.0))

    def under(key: str, i: int, parent: Column) -> Column:
        of_all = sum((votes(key, j) for j in range(n)), F.lit(0.0))
        return (votes(key, i) + PRIOR_ROWS * parent) / (of_all + PRIOR_ROWS)

    def log_posterior(i: int) -> Column:
        even = F.lit(float(share[i]))
        prior = under("host", i, under("domain", i, even))
        evidence = F.get("likelihood", F.lit(i)) + F.log(prior)
        for key in ("declared", "suffix"):  # P(value | language) up to a factor that all languages share
            evidence += F.log(under(key, i, even) / even)
        return evidence

    scored = seen.withColumn("scores", F.array(*(log_posterior(i) for i in range(n)))).withColumn("top", F.array_max("scores"))
    mass = F.aggregate(F.transform("scores", lambda s: F.exp(s - F.col("top"))), F.lit(0.0), lambda a, x: a + x)
    best = F.get(F.array(*map(F.lit, model.languages)), (F.array_position("scores", F.col("top")) - 1).cast("int"))
    told = F.coalesce("guess", *(F.get(f"{key}_votes", F.lit(0)) for key in ("declared", "suffix", "host", "domain")))
    known = F.col("likelihood").isNotNull() & told.isNotNull()
    return scored.select(
        F.col("id").alias(id_col),
        F.when(known, best).otherwise(UNKNOWN).alias("language"),
        F.when(known, 1 / mass).otherwise(0.0).alias("probability"),
    )


def page_text(html: Column) -> Column:
    """Visible text of a page: no scripts, styles, comments or tags. Character references stay as they are."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")


def identify_pages(pages: DataFrame, model: TrigramModel) -> DataFrame:
    """``page_id, language, probability`` of web pages (``page_id, url, html``)."""
    host = F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1)
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1)
    filled = lambda c: F.when(c != "", c)
    suffix = F.regexp_extract(host, r"\.([^.]+)$", 1)
    return identify(pages, model, "page_id", page_text(F.col("html")), filled(declared), filled(suffix), filled(host))
