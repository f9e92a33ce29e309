"""Language of web pages from several kinds of evidence.

A page's text, the language its markup declares, the suffix of its host and the habits of
its host each say something about its language. The text likelihoods come from byte
trigrams counted over labelled documents. How far declarations and suffixes can be trusted,
and what each host usually serves, is counted over the pages themselves in grouped
aggregations; a host with few pages leans on its parent domain, and that on all pages.
The posterior is the normalised product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlog.llm.batches import per_slice, slices
from courtlog.llm.scratch import Scratch
from courtlog.llm.urls import host

#: Buckets that trigrams are hashed to.
BUCKETS = 1 << 15

#: Neighbouring trigrams share bytes, so each counts as this much evidence.
WEIGHT = 1 / 3

_TAG = re.compile(r"(?s)<!--.*?(?:-->|\Z)|</?([A-Za-z]*)[^<>]*>?")
_ENDS = {name: re.compile(rf"(?i)</{name}\s*>") for name in ("script", "style", "nav", "noscript")}
_DECLARED = re.compile(r"""(?is)<html\b[^<>]*?\slang\s*=\s*["']?\s*([a-z]{2,3})\b""")


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of the letters of a text, lower-cased; other characters part words."""
    data = np.frombuffer((" " + text.lower() + " ").encode("utf-8", "replace"), np.uint8).astype(np.int64)
    data = np.where((data >= 97) & (data <= 122) | (data >= 128), data, 32)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    blank = (data[1:-1] == 32)
    return (codes[~blank] * 2654435761 >> 12) % BUCKETS


def page_text(html: str) -> str:
    """The text of a page without markup, scripts, styles and navigation.

    Takes time in proportion to the page, also where elements are never closed.
    """
    ends, parts, at = dict(_ENDS), [], 0
    while tag := _TAG.search(html, at):
        parts.append(html[at : tag.start()])
        at, name = tag.end(), (tag[1] or "").lower()
        if name in ends and html[tag.start() + 1] != "/":
            if end := ends[name].search(html, at):
                at = end.end()
            else:
                del ends[name]  # none of the following ones ends either
    return unescape(" ".join([*parts, html[at:]]))


def text_model(labelled: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Log likelihood of each trigram bucket by language, from all rows of ``labelled(text, lang)``.

    Rows of other languages and without a text are left out. What comes back is one number
    per language and bucket, however many rows there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in slices(batches):
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                seen[languages.index(lang)] += np.bincount(trigrams(text), minlength=BUCKETS)
        which, bucket = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(which), pa.array(bucket), pa.array(seen[which, bucket])], ["which", "bucket", "n"])

    known = labelled.where(F.col("lang").isin(*languages) & F.col("text").isNotNull()).select("text", "lang")
    counts = np.ones((len(languages), BUCKETS))
    totals = known.mapInArrow(count, "which long, bucket long, n long").groupBy("which", "bucket").agg(F.sum("n"))
    for which, bucket, n in totals.toLocalIterator():
        counts[which, bucket] += n
    return np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def text_evidence(pages: DataFrame, model: np.ndarray) -> DataFrame:
    """``page_id, url, declared, evidence``: declared language and log likelihoods of the text."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        declared, evidence = [], []
        for html in batch.column("html").to_pylist():
            found = _DECLARED.search(html or "")
            declared.append(found[1].lower() if found else None)
            evidence.append((model[:, trigrams(page_text(html or ""))].sum(1, dtype=np.float64) * WEIGHT).tolist())
        columns = [batch.column("page_id"), batch.column("url"), pa.array(declared, pa.string()), pa.array(evidence, pa.list_(pa.float64()))]
        return pa.RecordBatch.from_arrays(columns, ["page_id", "url", "declared", "evidence"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        per_slice(run), f"page_id {kind}, url string, declared string, evidence array<double>"
    )


def _counts(pages: DataFrame, key: str, n: int) -> DataFrame:
    """Pages of each language by ``key``, as an array column named after it."""
    each = [F.count_if(F.col("likeliest") == i).alias(f"n{i}") for i in range(n)]
    counted = pages.groupBy(key).agg(*each)
    return counted.select(key, F.array(*[F.col(f"n{i}").cast("double") for i in range(n)]).alias(f"by_{key}"))


def _smoothed(counts: Column, prior: Column, strength: float) -> Column:
    """Shares of each language, drawn to ``prior`` as by ``strength`` further pages."""
    own = F.coalesce(counts, F.transform(prior, lambda _: F.lit(0.0)))
    total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(own, prior, lambda n, p: (n + strength * p) / (total + strength))


def identify(
    pages: DataFrame,
    labelled: DataFrame,
    scratch: Scratch,
    languages: tuple[str, ...] = ("de", "en", "es", "fr"),
    strength: float = 5.0,
) -> DataFrame:
    """``page_id, language, probability, text_language, declared`` for every row of ``pages``.

    ``pages`` has ``page_id, url, html``; ``labelled`` has ``text, lang`` to learn from.
    ``strength`` says with how many pages' weight a parent speaks for a host. A page without
    text gets its language from the other evidence, one without any the commonest language.
    Ties go to the first of ``languages``.
    """
    n = len(languages)
    seen = text_evidence(pages, text_model(labelled, languages))
    site = host(F.col("url"))
    flat = F.array_max("evidence") == F.array_min("evidence")
    likeliest = F.when(~flat, F.array_position("evidence", F.array_max("evidence")) - 1)
    saved = scratch.save(
        seen.select(
            "page_id",
            F.coalesce("declared", F.lit("")).alias("declared"),
            "evidence",
            site.alias("host"),
            F.regexp_extract(site, r"([^.]*\.[^.]*)$", 1).alias("domain"),
            F.regexp_extract(site, r"\.([^.]*)$", 1).alias("suffix"),
            likeliest.alias("likeliest"),
        )
    )
    totals = saved.groupBy("likeliest").count().where("likeliest is not null").collect()
    overall = np.ones(n)
    for language, count in totals:
        overall[language] += count
    shares = F.array(*[F.lit(float(x)) for x in overall / overall.sum()])
    sizes = F.array(*[F.lit(float(x)) for x in overall])

    domains = _counts(saved, "domain", n).select("domain", _smoothed(F.col("by_domain"), shares, strength).alias("of_domain"))
    hosts = _counts(saved.withColumn("host", F.struct("domain", "host")), "host", n)
    hosts = hosts.join(domains, F.col("host.domain") == F.col("domain")).select(
        F.col("host.host").alias("host"), _smoothed(F.col("by_host"), F.col("of_domain"), strength).alias("prior")
    )
    joined = saved.join(scratch.save(hosts), "host")  # stored, so that Spark splits a very large host
    for key in ("declared", "suffix"):  # how often pages of a language carry this value
        share = F.zip_with(F.col(f"by_{key}"), sizes, lambda a, b: (a + 0.1) / (b + 1.0))
        joined = joined.join(scratch.save(_counts(saved, key, n).select(key, share.alias(f"of_{key}"))), key)
    log = lambda name: F.transform(name, lambda x: F.log(x))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    given = F.when(F.col("declared") != "", log("of_declared")).otherwise(F.transform("of_declared", lambda _: F.lit(0.0)))
    score = add(add(F.col("evidence"), log("prior")), add(given, log("of_suffix")))
    scored = joined.select("page_id", "declared", "likeliest", score.alias("score"))
    best = F.array_max("score")
    parts = F.aggregate(F.transform("score", lambda x: F.exp(x - best)), F.lit(0.0), lambda a, b: a + b)
    names = F.array(*map(F.lit, languages))
    return scored.select(
        "page_id",
        F.element_at(names, F.array_position("score", best).cast("int")).alias("language"),
        (1 / parts).alias("probability"),
        F.element_at(names, (F.col("likeliest") + 1).cast("int")).alias("text_language"),
        F.nullif("declared", F.lit("")).alias("declared"),
    )
