"""Mines phrases whose words stand together far more often than apart, from a graph of overlapping word runs.

Only the longest runs are counted in the texts.  Each is an edge between two nodes, the run without its last and the one
without its first word.  All shorter counts follow from the graph: a node occurs as often as edges leave it, plus the
times it ends a piece of text, where nothing follows.  Counts are added up per task before each shuffle, so that a very
common word or pair is no burden to one task.

Edges that can only follow each other lie on one path, such as a sentence that all copies of a notice share.  Paths are
compacted into one run each, which tells a phrase of the language from a piece of repeated text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.plans.storage import ensure_checkpoint_dir

#: What ends a piece: . , ; : ! ? and line breaks.  It becomes a word of its own that no UTF-8 text has.
ENDS = b".,;:!?\n\x0b\x0c\r"
END = b"\xff"
PIECE_BYTES = bytes.maketrans(ENDS + b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ", END * len(ENDS) + b" abcdefghijklmnopqrstuvwxyz")
#: Bytes of text whose runs are added up together in a task.
BLOCK = 1 << 23
#: Rows of runs that are added up together where they arrive, and more if they leave one node.
ROWS = 1 << 19
#: Parts in which the phrases of a language are ranked first.
PARTS = 64
#: Texts in which busy nodes are looked for.
SAMPLE = 5000
#: Number of words of a language, counted beside its runs under this name.
ALL = ""

#: The 2000 best phrases of two or three words of each language (table documents).
PHRASES_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece FROM documents),
runs AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
grams AS (
    SELECT lang, k, array_to_string(w[i:i + k - 1], ' ') AS gram, count(*) AS f
    FROM (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM runs), (SELECT unnest([1, 2, 3]) AS k)
    WHERE i + k - 1 <= len(w) GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM grams WHERE k = 1 GROUP BY lang),
cuts AS (
    SELECT lang, k, gram, f, c, array_to_string(string_split(gram, ' ')[:c], ' ') AS lhs, array_to_string(string_split(gram, ' ')[c + 1:], ' ') AS rhs
    FROM grams, (SELECT unnest([1, 2]) AS c) WHERE k > c AND f >= 10),
scored AS (
    SELECT t.*, a.f AS l, b.f AS r, ((1000000::HUGEINT * t.f * t.f) // (a.f::HUGEINT * b.f))::BIGINT AS score
    FROM cuts t JOIN grams a ON a.lang = t.lang AND a.gram = lhs JOIN grams b ON b.lang = t.lang AND b.gram = rhs
    QUALIFY row_number() OVER (PARTITION BY t.lang, t.gram ORDER BY score, c) = 1),
longer AS (
    SELECT lang, gram AS inner_gram, max(f) AS most FROM (
        SELECT lang, f, unnest([array_to_string(string_split(gram, ' ')[:2], ' '), array_to_string(string_split(gram, ' ')[2:], ' ')]) AS gram
        FROM grams WHERE k = 3 AND f >= 10) GROUP BY ALL)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, f DESC, encode(gram))::BIGINT AS rank, gram AS phrase, f AS a, l, r, n, score
FROM scored JOIN totals USING (lang) LEFT JOIN longer ON longer.lang = scored.lang AND inner_gram = gram
WHERE most IS NULL OR 100 * most < 50 * f QUALIFY rank <= 2000
"""


def _slices(text: bytes) -> Iterator[bytes]:
    """A text in slices of about BLOCK bytes that end with a piece."""
    text = text.translate(PIECE_BYTES) + END
    at = 0
    while at < len(text):
        end = text.find(END, at + BLOCK) + 1 or len(text)
        yield text[at:end]
        at = end


def count_runs(texts: list[bytes], longest: int) -> tuple[pa.Array, np.ndarray]:
    """Runs of ``longest`` words in texts cut by ``_slices``, and the shorter ones that end their pieces, with their numbers.

    A run is its words with spaces between; the number of all words stands under ALL."""
    places: defaultdict[bytes, int] = defaultdict()
    places.default_factory = places.__len__
    places[END]
    words = np.array([places[w] for w in b"".join(texts).replace(END, b" " + END + b" ").split(b" ") if w], np.int64)
    names = pa.array(list(places), pa.binary())
    runs, counts = [pa.array([ALL], pa.string())], [np.array([np.count_nonzero(words)])]
    inside = words > 0
    for size in range(1, longest + 1):
        n = len(words) - size + 1
        if n < 1:
            break
        # within a piece, and at its end unless the run is one of the longest
        whole = np.logical_and.reduce([inside[k:n + k] for k in range(size)])
        if size < longest:
            whole[:-1] &= ~inside[size:]
        starts = np.flatnonzero(whole)
        key, values = words[starts], len(places)
        for k in range(1, size):
            if values * len(places) >= 1 << 63:
                seen, key = np.unique(key, return_inverse=True)
                values = len(seen)
            key, values = key * len(places) + words[starts + k], values * len(places)
        _, first, count = np.unique(key, return_index=True, return_counts=True)
        parts = [names.take(pa.array(words[starts[first] + k])).cast(pa.string()) for k in range(size)]
        runs.append(pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0])
        counts.append(count)
    return pa.concat_arrays(runs), np.concatenate(counts)


def _runs(docs: DataFrame, longest: int) -> DataFrame:
    """(lang, run, n) from (lang, text), added up per block of a task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0

        def found() -> Iterator[pa.RecordBatch]:
            for lang, texts in held.items():
                runs, n = count_runs(texts, longest)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), runs, pa.array(n, pa.int64())], ["lang", "run", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                for some in _slices(text.as_py() or b""):
                    held[lang.as_py()].append(some)
                    size += len(some)
                    if size >= BLOCK:
                        yield from found()
                        held, size = defaultdict(list), 0
        yield from found()

    return docs.mapInArrow(count, "lang string, run string, n bigint")


def _n_words(run: Column) -> Column:
    """Words of a run; a word has no space."""
    return F.when(run == ALL, 0).otherwise(F.length(run) - F.length(F.replace(run, F.lit(" "), F.lit(""))) + 1)


def _first(run: Column, words: Column | int) -> Column:
    return F.call_function("substring_index", run, F.lit(" "), words if isinstance(words, Column) else F.lit(words))


def _after(run: Column, words: Column) -> Column:
    """A run without its first words."""
    return F.substring(run, F.length(_first(run, words)) + 2, F.length(run))


def _busy_nodes(docs: DataFrame, longest: int) -> list[str]:
    """Nodes (after their language) that over a thousandth of the runs leave, in some SAMPLE texts; so at most a thousand."""
    part = min(1.0, SAMPLE / max(1, docs.count()))
    leaving = (_runs(docs.sample(part, seed=1), longest).where(_n_words(F.col("run")) == longest)
               .groupBy(F.concat("lang", F.lit(" "), _first(F.col("run"), longest - 1)).alias("node")).agg(F.sum("n").alias("n")).checkpoint())
    total = leaving.agg(F.sum("n")).first()[0] or 0
    return [r["node"] for r in leaving.where(F.col("n") * 1000 > total).select("node").collect()]


def flow(runs: pa.Table, longest: int, least: int, busy: list[str]) -> pa.Table:
    """(lang, run, n) of all edges that leave some nodes, added up, with the nodes they leave and what those leave in turn.

    Edges and nodes that are found less than ``least`` times go, but for the busy nodes, which other tasks count too."""
    runs, done = runs.group_by(["lang", "run"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["lang", "run", "n"]), []
    for size in range(longest, max(longest - 2, 1), -1):
        here = pc.equal(pc.count_substring(runs["run"], " "), size - 1)
        edges, others = runs.filter(here), runs.filter(pc.invert(here))
        stays = pc.greater_equal(edges["n"], least)
        if size < longest and busy:
            stays = pc.or_(stays, pc.is_in(pc.binary_join_element_wise(edges["lang"], edges["run"], " "), pa.array(busy)))
        done.append(edges.filter(stays))
        halves = pc.list_flatten(pc.split_pattern(edges["run"], " ", max_splits=1, reverse=True))
        left = edges.set_column(1, "run", halves.take(pa.array(np.arange(0, len(halves), 2))))
        runs = (pa.concat_tables([others, left]).group_by(["lang", "run"], use_threads=False).aggregate([("n", "sum")])
                .rename_columns(["lang", "run", "n"]))
    return pa.concat_tables([*done, runs])


def _through_nodes(dealt: DataFrame, longest: int, least: int, busy: list[str]) -> DataFrame:
    """``flow`` over runs sorted by node, some nodes at a time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, last = [], 0, None

        def found() -> Iterator[pa.RecordBatch]:
            return flow(pa.Table.from_batches(held).drop("node"), longest, least, busy).to_batches() if held else []

        for batch in batches:
            node = batch.column("node").to_numpy()
            same = int(np.searchsorted(node, last, "right")) if rows >= ROWS else len(node)
            if same < len(node):
                held.append(batch[:same])
                yield from found()
                held, rows, batch = [], 0, batch[same:]
            if len(batch):
                held.append(batch)
                rows, last = rows + len(batch), node[-1]
        yield from found()

    return dealt.select("node", "lang", "run", "n").mapInArrow(count, "lang string, run string, n bigint")


def run_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, run, size, n): how often each run of up to ``longest`` words stands in texts (lang, text), if ``least`` times.

    The row with size 0 has the number of all words.  All edges that leave a node go to one task, which adds up the edges
    and the node, so that rare ones are never shuffled again.  The edges of busy nodes are spread over all tasks."""
    nodes = _busy_nodes(docs, longest)
    busy = F.concat("lang", F.lit(" "), _first(F.col("run"), longest - 1)).isin(nodes) if nodes else F.lit(False)
    node = F.xxhash64("lang", _first(F.col("run"), longest - 1))
    # Dealt by the expression and named afterwards, so that no hash travels with each run
    dealt = _runs(docs, longest).repartition(F.when(busy, F.xxhash64("lang", "run")).otherwise(node)).withColumn("node", node).sortWithinPartitions("node")
    keys = ["lang", "run", "size"]
    runs = (_through_nodes(dealt, longest, least, nodes).withColumn("size", _n_words(F.col("run")))
            .groupBy(*keys).agg(F.sum("n").alias("n")))
    for size in range(longest - 2, 1, -1):
        node = F.struct(_first(F.col("run"), size - 1).alias("run"), F.lit(size - 1).alias("size"))
        own = F.struct("run", "size")
        to = F.when(F.col("size") != size, F.array(own)).when(F.col("n") >= least, F.array(own, node)).otherwise(F.array(node))
        runs = runs.select("lang", F.inline(to), "n").groupBy(*keys).agg(F.sum("n").alias("n"))
    return runs.where((F.col("n") >= least) | (F.col("size") == 0))


def common_paths(edges: DataFrame) -> DataFrame:
    """(lang, run, path_words): for edges (lang, run, n), how long the path is that each lies on.

    Two edges are on one path if they occur equally often and, of all edges given, only they meet in the node between."""
    size = _n_words(F.col("run"))
    key = F.xxhash64("lang", "run")
    ends = (edges.select("lang", _first(F.col("run"), size - 1).alias("node"), "n", F.lit(None).cast("bigint").alias("into"), key.alias("out"))
            .union(edges.select("lang", _after(F.col("run"), F.lit(1)), "n", key, F.lit(None))))
    inner = (ends.groupBy("lang", "node").agg(F.count("into").alias("i"), F.count("out").alias("o"), F.max("into").alias("u"), F.max("out").alias("v"),
                                              F.min("n").alias("a"), F.max("n").alias("b")).where("i = 1 and o = 1 and a = b"))
    paths = connected_components(inner.select("u", "v"))
    lengths = paths.groupBy("root").agg(F.count("*").alias("edges"))
    known = paths.join(lengths, "root").select("node", "edges")
    return (edges.withColumn("node", key).join(known, "node", "left")
            .select("lang", "run", (size + F.coalesce("edges", F.lit(1)) - 1).alias("path_words")))


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language, by how much more often their words stand together than apart.

    Columns: lang, rank, phrase (2 to ``longest`` words), a (its occurrences, at least ``least``), l and r (those of its
    two parts), n (words of the language), score (a * a / (l * r), in millionths) and path_words (the length of the
    repeated text that it is bound to).  The parts are those of the cut with the lowest score.  A phrase goes if a longer
    one holds at least half of its occurrences.  A null language is ``und``; null and empty texts have no words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").cast("binary").alias("text"))
    counts = run_counts(texts, longest, least).checkpoint()
    phrases = counts.where("size > 1")

    # Both parts of each cut, and the longer phrases around each phrase
    size, run = F.col("size"), F.col("run")
    cuts = F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(k.alias("k"), _first(run, k).alias("left"), _after(run, k).alias("right")))
    parts = phrases.select("lang", "run", "n", F.inline(cuts))
    for side, name in (("left", "l"), ("right", "r")):
        parts = parts.join(counts.select("lang", F.col("run").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in ("n", "l", "r")}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * exact["n"] * exact["n"], exact["l"] * exact["r"])
    worst = parts.groupBy("lang", "run").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    around = (phrases.where("size > 2").select("lang", F.explode(F.array(_first(run, size - 1), _after(run, F.lit(1)))).alias("run"), "n")
              .groupBy("lang", "run").agg(F.max("n").alias("longer")))
    paths = common_paths(phrases.where(size == longest).select("lang", "run", "n"))
    best = phrases.join(worst, ["lang", "run"]).join(around, ["lang", "run"], "left").where("longer is null or 100 * longer < 50 * n")
    # The best of each of many parts first, so that no task ranks all phrases of a language
    for part in ([F.pmod(F.xxhash64("run"), F.lit(PARTS))], []):
        order = Window.partitionBy("lang", *part).orderBy(F.desc("cut.score"), F.desc("n"), "run")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    best = best.join(paths, ["lang", "run"], "left")
    words = counts.where("size = 0").select("lang", F.col("n").alias("words"))
    return best.join(words, "lang").select(
        F.col("lang").alias(lang), F.col("rank").cast("bigint").alias("rank"), F.col("run").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r",
        F.col("words").alias("n"), "cut.score", F.coalesce("path_words", "size").cast("bigint").alias("path_words"))
