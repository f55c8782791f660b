"""Ranks documents for short passages by the terms they share, straight from the texts.

Nothing is indexed.  The terms of all passages form one Aho-Corasick automaton, each between two spaces so that only
whole terms match, and every text runs through it twice: once to count in how many documents each term stands, once
to score.  A document's score is worked out for all passages at once from the terms found in it, and each task hands
on no more than the best documents of each passage.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.storage import ensure_checkpoint_dir

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The same rule for bytes: a space for what parts terms, small letters for A-Z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Terms of passages searched together, which bounds the automaton.
BLOCK_TERMS = 1_000_000
#: Scores (documents x passages) worked out together in a task.
BLOCK_SCORES = 1 << 20
SCALE = 1_000_000_000

#: The ten best documents of each passage (tables documents and benchmark).
RANKED_SEARCH_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n) AS terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term, docs),
items AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::BIGINT AS score
    FROM items JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def _spaced(text: bytes | None) -> str:
    """A UTF-8 text with each byte as one character, spaces for all that parts terms, and a space at either end."""
    return f" {(text or b'').translate(TERM_BYTES).decode('latin-1')} "


def _n_terms(spaced: str) -> int:
    letters = np.frombuffer(spaced.encode("latin-1"), np.uint8) != 32
    return int(np.count_nonzero(letters[1:] & ~letters[:-1]))


def automaton(words: list[str]) -> ahocorasick.Automaton:
    """Finds whole terms in spaced texts, also where two share a space; each is reported by its place in ``words``."""
    found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for k, word in enumerate(words):
        found.add_word(_spaced(word.encode()), k)
    if words:
        found.make_automaton()
    return found


def _term_counts(docs: DataFrame, search, n_words: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each searched term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_docs, n_terms = np.zeros(n_words, np.int64), 0, 0
        for batch in batches:
            for text in batch.column(0):
                spaced = _spaced(text.as_py())
                if n := _n_terms(spaced):
                    n_docs, n_terms = n_docs + 1, n_terms + n
                    held[list(set(map(itemgetter(1), search.value.iter(spaced))))] += 1
        places = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(places, [-2, -1])), pa.array(np.append(held[places], [n_docs, n_terms]))],
                                         ["term", "n"])

    held, totals = np.zeros(n_words, np.int64), {-2: 0, -1: 0}
    for term, n in docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():
        if term < 0:
            totals[term] = n
        else:
            held[term] = n
    return totals[-2], totals[-1], held


def _best(rows: pa.Table, most: int) -> pa.Table:
    """The ``most`` best rows of each item, sorted."""
    rows = rows.sort_by([("item", "ascending"), ("score", "descending"), ("key", "ascending")])
    items = rows["item"].to_numpy()
    return rows.filter(pa.array(np.arange(len(items)) - np.searchsorted(items, items) < most))


def _scorer(search, weights: np.ndarray, owners: list[list[int]], n_items: int, n_docs: int, n_terms: int, most: int) -> Callable:
    """Scores texts (key, text) for all items and gives the best of a task (item, key, score)."""
    starts = np.cumsum([0, *map(len, owners)])
    items, many = np.fromiter(chain.from_iterable(owners), np.int64, starts[-1]), np.diff(starts)

    def scores(texts: list[bytes | None]) -> np.ndarray:
        docs, found, gains = [], [], []
        for k, text in enumerate(texts):
            spaced = _spaced(text)
            counts = Counter(map(itemgetter(1), search.value.iter(spaced)))
            if counts:
                m = 10 + 90 * _n_terms(spaced) * n_docs // n_terms
                docs += [k] * len(counts)
                found += counts
                gains += [SCALE * tf // (1000 * tf + 8 * m) for tf in counts.values()]
        out = np.zeros(len(texts) * n_items, np.int64)
        if docs:
            place = np.array(found)
            n = many[place]
            first = np.repeat(starts[place] - np.cumsum(n) + n, n)
            owner = items[first + np.arange(len(first))]
            np.add.at(out, np.repeat(np.array(docs) * n_items, n) + owner, np.repeat(np.array(gains) * weights[place], n))
        return out.reshape(len(texts), n_items)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, floor = None, np.zeros(n_items, np.int64)
        size = max(1, BLOCK_SCORES // n_items)
        for batch in batches:
            for at in range(0, len(batch), size):
                keys, texts = batch.column(0).slice(at, size), batch.column(1).slice(at, size)
                found = scores([t.as_py() for t in texts])
                doc, item = np.nonzero((found > 0) & (found >= floor))
                rows = pa.table({"item": item, "key": keys.take(pa.array(doc)), "score": found[doc, item]})
                best = _best(rows if best is None else pa.concat_tables([best, rows]), most)
                items, places = np.unique(best["item"].to_numpy(), return_index=True)
                ends = np.append(places[1:], len(best))
                full = ends - places == most
                floor[items[full]] = best["score"].to_numpy()[ends[full] - 1]
        if best is not None:
            yield from best.to_batches()

    return score


def rank_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", most: int = 10) -> DataFrame:
    """The ``most`` best documents of each item: its id, rank (from 1), the document's key and score.

    A term weighs more the fewer documents hold it, and counts more the more often it stands in a short document.
    Equal scores are ranked by key, null last.  Documents without a term, nulls included, are never found and count
    for nothing; an item without terms, or whose terms stand nowhere, has no rows.  Rows of one item id are one item.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    own_terms = F.regexp_extract_all(F.translate(F.col(text).cast("string"), CAPITALS, CAPITALS.lower()), F.lit(TERM), 0)
    items = items.select(F.col(item).alias("item"), F.explode(own_terms).alias("term")).distinct().checkpoint()
    blocks = -(-items.count() // BLOCK_TERMS)
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").cast("binary").alias("text"))
    item_type, key_type = items.schema["item"].dataType, texts.schema["key"].dataType
    found = [texts.limit(0).select(F.lit(None).cast(item_type).alias(item), F.lit(0).alias("rank"), F.col("key").alias(key),
                                   F.lit(0).cast("bigint").alias("score"))] if not blocks else []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        names = list(dict.fromkeys(r["item"] for r in own))
        place, owners = {name: k for k, name in enumerate(names)}, {}
        for r in own:
            owners.setdefault(r["term"], []).append(place[r["item"]])
        search = spark.sparkContext.broadcast(automaton(list(owners)))
        n_docs, n_terms, held = _term_counts(texts.select("text"), search, len(owners))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
        score = _scorer(search, weights, list(owners.values()), len(names), n_docs, n_terms, most)
        best = texts.mapInArrow(score, f"item bigint, key {key_type.simpleString()}, score bigint")
        ids = spark.createDataFrame(list(enumerate(names)), f"item bigint, name {item_type.simpleString()}")
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key"))))
        found.append(best.where(F.col("rank") <= most).join(F.broadcast(ids), "item").select(
            F.col("name").alias(item), "rank", F.col("key").alias(key), "score"))
    return reduce(DataFrame.unionByName, found)
