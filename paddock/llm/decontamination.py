"""Passages of benchmark items in documents, by a prefix-filtered join on word shingles.

Every run of ``window`` consecutive words of an item is a set of three-word shingles.  A document that holds the
whole run holds all of them, so one is enough to find it: its rarest, counted over all documents.  The rarest
shingle of each run is joined with the shingles of the documents; a partner must leave room for the whole run
before and after it, and then all words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.quality_rules import unused_name
from paddock.plans.storage import ensure_checkpoint_dir

#: Keeps digits, lower-cased letters and every byte of characters outside ASCII; all else parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
SHINGLE = 3
#: Runs that are held in memory at once; a larger benchmark is compared in blocks of this size.
BLOCK_RUNS = 250_000
CHUNK_WORDS = 400_000


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


@dataclass
class RunIndex:
    """One block of benchmark runs: words by number from 1 (0: no such word), runs as rows padded with 0."""

    vocabulary: dict[bytes, int]
    runs: np.ndarray
    sizes: np.ndarray
    items: list[list[str]]

    def keys(self, numbers: np.ndarray, size: int) -> np.ndarray:
        """A key for the ``size`` words from each position on; 0 where one isn't in the vocabulary."""
        n = max(0, len(numbers) - size + 1)
        key, known = np.zeros(n, np.int64), np.ones(n, bool)
        for k in range(size):
            part = numbers[k:k + n]
            known &= part > 0
            key = key * (len(self.vocabulary) + 1) + part
        return np.where(known, key, 0)

    def run_keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every shingle of every run: its key, the run and its place there.  Shorter runs are one shingle."""
        out = []
        for size in range(1, self.runs.shape[1] + 1):
            of = np.flatnonzero(self.sizes == size)
            for k in range(max(1, size - SHINGLE + 1) if len(of) else 0):
                key = np.zeros(len(of), np.int64)
                for j in range(min(SHINGLE, size)):
                    key = key * (len(self.vocabulary) + 1) + self.runs[of, k + j]
                out.append((key * 4 + min(SHINGLE, size), of, np.full(len(of), k)))
        return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def _chunks(texts: pa.Array, vocabulary: dict[bytes, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers of several texts in a row, a 0 after each, and where each text begins (and the last ends)."""
    words, starts = [], [0]
    for text in texts.cast(pa.binary()):
        words += words_of(text.as_py() or b"")
        words.append(None)
        starts.append(len(words))
        if len(words) > CHUNK_WORDS:
            yield np.fromiter(map(vocabulary.get, words, repeat(0)), np.int64, len(words)), np.array(starts)
            words, starts = [], [0]
    if words:
        yield np.fromiter(map(vocabulary.get, words, repeat(0)), np.int64, len(words)), np.array(starts)


def _found(index: RunIndex, numbers: np.ndarray, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose shingle is among the keys, and its place among them."""
    at, which = [], []
    for size in np.unique(sorted_keys % 4).tolist():
        keys = index.keys(numbers, size)
        where = np.flatnonzero(keys)
        keys = keys[where] * 4 + size
        place = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
        hit = sorted_keys[place] == keys
        at.append(where[hit])
        which.append(place[hit])
    return (np.concatenate(at), np.concatenate(which)) if at else (np.zeros(0, np.int64),) * 2


def _run_table(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """Distinct runs with the items that have them and a number for the block each belongs to."""
    @F.arrow_udf("array<binary>")
    def runs(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.cast(pa.binary()):
            words = words_of(t.as_py() or b"")
            out.append([b" ".join(words[k:k + window]) for k in range(max(1, len(words) - window + 1))] if words else [])
        return pa.array(out, pa.list_(pa.binary()))

    return (benchmark.select(F.col(item).cast("string").alias("item"), F.explode(runs(F.col(text).cast("string"))).alias("run"))
            .groupBy("run").agg(F.collect_set("item").alias("items")))


def _index(rows: pd.DataFrame, window: int) -> RunIndex:
    split = [r.split(b" ") for r in map(bytes, rows["run"])]
    vocabulary = {w: k for k, w in enumerate(sorted({w for r in split for w in r}), 1)}
    table = np.zeros((len(split), window), np.int64)
    for k, r in enumerate(split):
        table[k, :len(r)] = [vocabulary[w] for w in r]
    return RunIndex(vocabulary, table, np.array([len(r) for r in split], np.int64), [sorted(x) for x in rows["items"]])


def _shingle_counts(docs: DataFrame, text: str, index, keys) -> dict[int, int]:
    """How often each benchmark shingle occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(keys.value), np.int64)
        for batch in batches:
            for numbers, _ in _chunks(batch.column(0), index.value.vocabulary):
                total += np.bincount(_found(index.value, numbers, keys.value)[1], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(keys.value[some]), pa.array(total[some])], ["key", "n"])

    rows = (docs.select(F.col(text).cast("string")).mapInArrow(count, "key bigint, n bigint")
            .groupBy("key").agg(F.sum("n").alias("n")).toPandas())
    return dict(zip(rows["key"], rows["n"]))


def _marker(index, prefix):
    """A function on texts that marks the words inside runs of this block."""
    @F.arrow_udf("struct<n_words:bigint, spans:array<bigint>, items:array<string>>")
    def mark(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (keys, first, runs, places), own = prefix.value, index.value
        for texts in batches:
            n_words, spans, items = [], [], []
            for numbers, starts in _chunks(texts, own.vocabulary):
                at, which = _found(own, numbers, keys)
                n = first[which + 1] - first[which]  # runs whose rarest shingle this is
                at = np.repeat(at, n)
                entry = np.repeat(first[which], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                run = runs[entry]
                begin = at - places[entry]
                doc = np.searchsorted(starts, at, "right") - 1
                fits = (begin >= starts[doc]) & (begin + own.sizes[run] < starts[doc + 1])
                begin, run, doc = begin[fits], run[fits], doc[fits]
                same = np.ones(len(run), bool)
                for k in range(own.runs.shape[1]):
                    inside = k < own.sizes[run]
                    same &= ~inside | (numbers[np.minimum(begin + k, len(numbers) - 1)] == own.runs[run, k])
                begin, run, doc = begin[same], run[same], doc[same]
                order = np.lexsort((begin, doc))
                cut = np.searchsorted(doc[order], np.arange(len(starts)))
                for d in range(len(starts) - 1):
                    n_words.append(int(starts[d + 1] - starts[d] - 1))
                    mine = order[cut[d]:cut[d + 1]]
                    spans.append(_joined(begin[mine] - starts[d], own.sizes[run[mine]]) if len(mine) else [])
                    items.append(sorted({i for r in np.unique(run[mine]) for i in own.items[r]}) if len(mine) else [])
            yield pa.StructArray.from_arrays(
                [pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
                ["n_words", "spans", "items"])

    return mark


def _joined(begins: np.ndarray, sizes: np.ndarray) -> list[int]:
    """Begin and end of each stretch that the sorted runs cover together, one after the other."""
    out: list[int] = []
    for b, e in zip(begins.tolist(), (begins + sizes).tolist()):
        if out and b <= out[-1]:
            out[-1] = max(out[-1], e)
        else:
            out += [b, e]
    return out


@F.arrow_udf(T.ArrayType(T.LongType()))
def _merged(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a, b):
        s = np.array(sorted(zip(*[iter(x.as_py() + y.as_py())] * 2)), np.int64).reshape(-1, 2)
        out.append(_joined(s[:, 0], s[:, 1] - s[:, 0]))
    return pa.array(out, pa.list_(pa.int64()))


def with_contamination(docs: DataFrame, benchmark: DataFrame, into: str, text: str = "text", item: str = "item_id",
                       item_text: str = "text", window: int = 13, block_runs: int = BLOCK_RUNS) -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, spans (begin and end of each stretch of words inside runs of
    the benchmark, one after the other) and items (sorted ids, as strings, of the items with such runs).

    An item with fewer words than ``window`` is one run; one without words has none, and an item without an id
    marks words but isn't listed.  A null or empty text has no words.  Rows are judged one by one, so repeated rows
    get the same result.  The benchmark is the query set: its runs are compared with all documents in blocks of
    ``block_runs``, the most that is held in memory or broadcast at a time.
    """
    spark = docs.sparkSession
    table = _run_table(benchmark, item, item_text, window)
    ensure_checkpoint_dir(spark)
    table = table.checkpoint()
    blocks = max(1, -(-table.count() // block_runs))
    text_col = F.col(text).cast("string")
    for k in range(blocks):
        rows = table if blocks == 1 else table.where(F.pmod(F.xxhash64("run"), F.lit(blocks)) == k)
        index = _index(rows.toPandas(), window)
        keys, run, place = index.run_keys()
        shared_index = spark.sparkContext.broadcast(index)
        counts = _shingle_counts(docs, text, shared_index, spark.sparkContext.broadcast(np.unique(keys))) if len(keys) else {}
        often = np.array([counts.get(x, 0) for x in keys.tolist()], np.int64)
        order = np.lexsort((place, keys, often, run))  # the rarest of each run comes first
        rarest = order[np.unique(run[order], return_index=True)[1]] if len(order) else order
        rarest = rarest[often[rarest] > 0]
        rarest = rarest[np.argsort(keys[rarest], kind="stable")]
        prefix, first = np.unique(keys[rarest], return_index=True)
        mark = _marker(shared_index, spark.sparkContext.broadcast((prefix, np.append(first, len(rarest)), run[rarest], place[rarest])))
        if k == 0:
            docs = docs.withColumn(into, mark(text_col))
        else:
            old, name = F.col(into), unused_name(docs, "more")
            more = F.col(name)
            docs = docs.checkpoint().withColumn(name, mark(text_col)).withColumn(into, F.struct(
                old["n_words"].alias("n_words"), _merged(old["spans"], more["spans"]).alias("spans"),
                F.array_sort(F.array_union(old["items"], more["items"])).alias("items"))).drop(name)
    return docs


def n_hit(contamination: Column) -> Column:
    """Words inside runs of the benchmark."""
    ends = F.aggregate(contamination["spans"], F.struct(F.lit(0).cast("bigint").alias("sum"), F.lit(-1).alias("sign")),
                       lambda a, x: F.struct((a["sum"] + a["sign"] * x).alias("sum"), (-a["sign"]).alias("sign")))
    return ends["sum"]


def is_contaminated(contamination: Column, share: int = 20) -> Column:
    """Whether at least one in ``share`` of a document's words is inside runs of the benchmark."""
    return (n_hit(contamination) > 0) & (share * n_hit(contamination) >= contamination["n_words"])
