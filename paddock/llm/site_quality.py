"""Quality and toxicity of documents from their words and from the site they come from.

Words that labelled documents of one kind have far more often than others give each document's own evidence.  How often labelled documents of its site, and of
its section there, are bad gives the rest: a section's share is drawn towards its site's and a site's towards the
overall one, the more so the fewer labels it has and the less sites differ (empirical Bayes).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.plans.storage import ensure_checkpoint_dir

#: Words and runs of marks.
TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")
KINDS = ("low_quality", "toxic")
LEAST, MOST = 1.0, 10_000.0


def _tokens(text: str | None) -> set[str]:
    return set(TOKEN.findall((text or "").lower()))


def word_evidence(labelled: DataFrame, most_words: int = 20_000, least_gain: float = 30.0, least_odds: float = 2.0) -> dict[str, tuple[float, float]]:
    """For words that tell a kind of documents from others: how much each adds to its log-odds, per kind.

    Takes text, low_quality and toxic of labelled documents, of which only counts per word are gathered.  A word
    counts if its share among a kind's documents differs clearly (``least_gain`` as a likelihood ratio) and much
    (``least_odds``); the ``most_words`` clearest are kept, which bounds the model."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [Counter() for _ in range(3)]
            for text, *bad in zip(*(c.to_pylist() for c in batch.columns)):
                words = _tokens(text)
                n[2].update(words)
                for k in (0, 1):
                    if bad[k]:
                        n[k].update(words)
            words = list(n[2])
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in n)],
                                             ["word", "b0", "b1", "n"])

    totals = labelled.agg(F.sum("low_quality"), F.sum("toxic"), F.count("*")).first()
    table = (labelled.select("text", *KINDS).mapInArrow(count, "word string, b0 bigint, b1 bigint, n bigint")
             .groupBy("word").agg(*(F.sum(c).alias(c) for c in ("b0", "b1", "n"))).where("n > 2"))
    gains = []
    for k in (0, 1):
        bad, rest = totals[k] or 0.0, (totals[2] or 0) - (totals[k] or 0.0)
        if not bad or not rest:
            table = table.withColumn(f"w{k}", F.lit(0.0))
            continue
        b, g = F.col(f"b{k}"), F.col("n") - F.col(f"b{k}")
        share = bad / (bad + rest)
        gain = 2 * (b * F.log((b + 1e-9) / (F.col("n") * share)) + g * F.log((g + 1e-9) / (F.col("n") * (1 - share))))
        odds = F.log((b + 0.5) / (bad + 1)) - F.log((g + 0.5) / (rest + 1))
        clear = (gain >= least_gain) & (F.abs(odds) >= least_odds)
        table = table.withColumn(f"w{k}", F.when(clear, odds).otherwise(0.0)).withColumn(f"g{k}", F.when(clear, gain).otherwise(0.0))
        gains.append(F.col(f"g{k}"))
    if not gains:
        return {}
    best = table.where("w0 != 0 or w1 != 0").orderBy(-sum(gains, F.lit(0.0)), "word").limit(most_words)
    return {r["word"]: (r["w0"], r["w1"]) for r in best.select("word", "w0", "w1").collect()}


def own_evidence(text: Column, words: dict[str, tuple[float, float]]) -> Column:
    """What a text's words add up to for each kind."""
    @F.arrow_udf("struct<low_quality: double, toxic: double>")
    def add(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sums = np.array([np.sum([words[w] for w in _tokens(t.as_py()) & words.keys()] or [(0.0, 0.0)], axis=0) for t in texts]).reshape(-1, 2)
            yield pa.StructArray.from_arrays([pa.array(sums[:, k].copy()) for k in (0, 1)], list(KINDS))

    return add(text.cast("string"))


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, bad: str) -> float:
    """How many labels the common share is worth, from how much the groups' shares differ beyond chance."""
    r = groups.agg(F.sum(bad).alias("b"), F.sum("n").alias("n"), F.count("*").alias("g"),
                   F.sum(F.col(bad) * F.col(bad) / F.col("n")).alias("s"), F.sum(F.col("n") * F.col("n")).alias("nn")).first()
    if not r["n"] or r["g"] < 2 or not 0 < r["b"] < r["n"]:
        return MOST
    p, spread = r["b"] / r["n"], r["n"] - r["nn"] / r["n"]
    between = (r["s"] - r["n"] * p * p - (r["g"] - 1) * p * (1 - p)) / spread if spread > 0 else 0.0
    return MOST if between <= 0 else min(MOST, max(LEAST, p * (1 - p) / between - 1))


def site_shares(labelled: DataFrame, bad: str) -> tuple[DataFrame, DataFrame, float]:
    """Share of bad documents by (site, section) and by site, each drawn towards the level above, and overall.

    Takes site, section and ``bad`` (0 or 1) for each labelled document; a null site or section is one of its own."""
    sections = labelled.groupBy("site", "section").agg(F.sum(bad).cast("double").alias(bad), F.count("*").alias("n")).checkpoint()
    sites = sections.groupBy("site").agg(F.sum(bad).alias(bad), F.sum("n").alias("n"))
    r = sites.agg(F.sum(bad), F.sum("n")).first()
    overall = (r[0] + 0.5) / (r[1] + 1) if r[1] else 0.5
    m = _strength(sites, bad)
    sites = sites.select("site", ((F.col(bad) + m * overall) / (F.col("n") + m)).alias("site_share"))
    m = _strength(sections, bad)
    theirs = sites.withColumnRenamed("site", "_site")
    sections = (sections.join(theirs, F.col("site").eqNullSafe(F.col("_site")))
                .select("site", "section", ((F.col(bad) + m * F.col("site_share")) / (F.col("n") + m)).alias("share")))
    return sections, sites, overall


def classify(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source",
             section: str = "lang", fit_rows: int = 20_000) -> DataFrame:
    """One row for each row of ``docs``: its key, low_quality and toxic (chances) and kept (both below a half).

    Labels have the key, quality (0: low) and toxic (1: toxic).  Words are weighed on about ``fit_rows``
    labelled documents, chosen by a hash of the key; shares of sites come from all labels.  A null or empty text has
    no words and is judged by its site; a site or section without labels takes the share of the level above.
    Without labels of both kinds words don't count.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = docs.select(F.col(key).alias("k"), F.col(site).cast("string").alias("site"), F.col(section).cast("string").alias("section"),
                      F.col(text).alias("text"))
    known = (labels.where(F.col(key).isNotNull()).select(
        F.col(key).alias("k"), (F.col("quality") == 0).cast("double").alias("low_quality"), (F.col("toxic") == 1).cast("double").alias("toxic"))
        .where("low_quality is not null and toxic is not null"))
    part = min(1.0, fit_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("k"), F.lit(1_000_000)) < int(part * 1_000_000))
    sample = own.select("k", "text").join(F.broadcast(chosen), "k")
    words = word_evidence(sample)
    labelled = own.select("k", "site", "section").join(known, "k")
    scored = own.select("k", "site", "section", own_evidence(F.col("text"), words).alias("own")).checkpoint()
    for bad in KINDS:
        sections, sites, overall = site_shares(labelled, bad)
        sections = sections.select(F.col("site").alias("s1"), F.col("section").alias("s2"), "share")
        sites = sites.select(F.col("site").alias("s3"), "site_share")
        prior = F.coalesce("share", "site_share", F.lit(overall))
        scored = (scored.join(sections, F.col("site").eqNullSafe(F.col("s1")) & F.col("section").eqNullSafe(F.col("s2")), "left")
                  .join(sites, F.col("site").eqNullSafe(F.col("s3")), "left")
                  .withColumn(bad, 1 / (1 + F.exp(-(F.col("own")[bad] + _log_odds(prior))))).drop("s1", "s2", "s3", "share", "site_share"))
    return scored.select(F.col("k").alias(key), *KINDS, ((F.col("low_quality") < 0.5) & (F.col("toxic") < 0.5)).alias("kept"))
