"""Quality rules for documents: measures of a text in SQL functions, and a decision list learned from labels.

The list is learned by sequential covering.  A rule is a conjunction of thresholds that takes in many low-quality
documents and few others; it grows on one part of the labelled documents and is pruned on the other.  What it covers
is set aside, and the next rule is learned on the rest.  Each step reads one small table of counts per measure and
threshold, so labelled documents are only ever aggregated.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.plans.storage import ensure_checkpoint_dir

SPACE = r"[\x20\x09-\x0D]+"
#: What the rules look at, each a ratio of two counts.
RATIOS = {
    "words": ("n_words", None), "word_length": ("word_chars", "n_words"), "symbols": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"), "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
}

#: Labelled documents that one task counts in a step of learning; each is a handful of small numbers.
ROWS_A_TASK = 10_000


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores until no column has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _shifted(items: Column, by: int) -> Column:
    """An array from its element ``by`` (from 0) on."""
    return F.slice(items, F.lit(by + 1), F.size(items))


def _covered(places: Column, width: int) -> Column:
    """How many words lie in windows of ``width`` that begin at the given places, in order."""
    steps = F.zip_with(places, _shifted(places, 1), lambda a, b: F.coalesce(F.least(b - a, F.lit(width)), F.lit(width)))
    return F.aggregate(steps, F.lit(0), lambda total, x: total + x)


def with_text_counts(docs: DataFrame, into: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct column of counts over whole texts: n_words, word_chars (code points in words),
    n_symbols, n_lines (with a word), n_dup_lines (equal to an earlier one), n_repeat_words (words in three-word
    windows that the text has twice or more) and n_capitals (A-Z).  All are 0 for a null, empty or blank text.

    Windows are compared by 64-bit hashes within one text.
    """
    base = docs.columns
    body, words, lines, keys, order, after, places = (
        unused_name(docs, f"_{n}") for n in ("body", "words", "lines", "keys", "order", "after", "places"))

    def only(others: str) -> Column:
        return F.length(F.regexp_replace(body, others, "")).cast("bigint")

    # each step is a column of its own, so that what several later ones read is computed once
    docs = docs.withColumn(body, F.coalesce(F.col(text).cast("string"), F.lit("")))
    docs = docs.withColumn(words, F.array_remove(F.split(body, SPACE), "")).withColumn(
        lines, F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    three = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    docs = docs.withColumn(keys, F.slice(three, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))))
    docs = docs.withColumn(order, F.when(
        F.size(F.array_distinct(keys)) < F.size(keys),
        F.array_sort(F.transform(keys, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    docs = docs.withColumn(after, F.zip_with(F.col(order), _shifted(F.col(order), 1),
                                             lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))))
    twice = F.zip_with(F.col(after), F.concat(F.array(F.lit(False)), after), lambda a, b: a | b)
    docs = docs.withColumn(places, F.sort_array(F.filter(
        F.zip_with(F.col(order), twice, lambda x, y: F.when(y, x["i"])), lambda i: i.isNotNull())))
    # a generated row: a filter on counts is otherwise moved below the steps, each of which it would repeat
    return docs.select(*base, F.explode(F.array(F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        only(r"[^#*$%&|<>]+").alias("n_symbols"),
        F.size(lines).cast("bigint").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(_covered(F.col(places), 3), F.lit(0)).cast("bigint").alias("n_repeat_words"),
        only("[^A-Z]+").alias("n_capitals")))).alias(into))


def ratio(counts: Column, measure: str) -> Column:
    over, under = RATIOS[measure]
    value = counts[over].cast("double")
    return F.coalesce(F.try_divide(value, counts[under]), F.lit(0.0)) if under else value


def base_failed(counts: Column) -> Column:
    """Too short, or mostly made of repeated windows."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


@dataclass(frozen=True)
class Threshold:
    measure: str
    above: bool
    cut: float

    def holds(self, counts: Column) -> Column:
        value = ratio(counts, self.measure)
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.cut:g}"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order, each a conjunction of thresholds that rejects a document."""

    rules: tuple[tuple[Threshold, ...], ...]

    def verdict(self, counts: Column) -> Column:
        """The first rule that rejects a document, in words; null if none does."""
        out = F.lit(None).cast("string")
        for rule in reversed(self.rules):
            holds = rule[0].holds(counts)
            for t in rule[1:]:
                holds &= t.holds(counts)
            out = F.when(holds, F.lit(" and ".join(map(str, rule)))).otherwise(out)
        return out


def _all(rule: list[Threshold], bins: dict[str, Column], cuts: dict[str, list[float]]) -> Column:
    out = F.lit(True)
    for t in rule:
        k = cuts[t.measure].index(t.cut)
        out &= bins[t.measure] > k if t.above else bins[t.measure] <= k
    return out


def learn_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                fit_rows: int = 10_000, cuts_per_measure: int = 24, most_thresholds: int = 3,
                precision: float = 0.95, least_share: float = 0.002) -> DecisionList:
    """A decision list for documents whose ``label`` is 0 against those with another one.

    Learned from about ``fit_rows`` labelled documents, chosen by a hash of their key; that bounds what is broadcast.
    A rule is kept if at least
    ``precision`` of what it covers in the pruning part is low-quality.  Rows with a null key or label are left out;
    without labelled documents of both kinds the list is empty and rejects nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(F.col(key).alias("k"), (F.col(label) == 0).alias("bad"))
    share = min(1.0, fit_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("k"), F.lit(1_000_000)) < int(share * 1_000_000))
    counted = with_text_counts(docs.select(F.col(key).alias("k"), F.col(text).alias("text")).join(F.broadcast(known), "k"), "counts")
    rows = counted.select("k", "bad", *(ratio(F.col("counts"), m).alias(m) for m in RATIOS)).checkpoint()
    found = rows.agg(*(F.percentile_approx(m, [(i + 0.5) / cuts_per_measure for i in range(cuts_per_measure)], 1000).alias(m)
                       for m in RATIOS)).first()
    values = {m: sorted(set(found[m] or ())) for m in RATIOS}
    cuts = {m: [(a + b) / 2 for a, b in zip(v, v[1:])] for m, v in values.items()}
    bins = {m: F.col(f"{m}_bin") for m in RATIOS}
    rows = rows.select("bad", (F.pmod(F.xxhash64("k", F.lit(1)), F.lit(3)) > 0).alias("grow"), *(
        sum(((F.col(m) > c).cast("int") for c in cuts[m]), F.lit(0)).alias(f"{m}_bin") for m in RATIOS))
    # A few small numbers for each of some fit_rows documents: each of the many steps below then takes few tasks, however
    # many files the documents came in.
    rows = rows.coalesce(max(1, fit_rows // ROWS_A_TASK)).checkpoint()
    total = rows.count()
    rules: list[list[Threshold]] = []
    left, refused = F.lit(True), set()  # measures with which no good rule began since the last one
    while len(refused) < len(RATIOS):
        rule: list[Threshold] = []
        while len(rule) < most_thresholds:
            best = _best_threshold(rows.where(left & F.col("grow") & _all(rule, bins, cuts)),
                                   {m: c for m, c in cuts.items() if rule or m not in refused})
            if best is None:
                break
            rule.append(best)
        if not rule:
            break
        good = _pruned(rows.where(left & ~F.col("grow")), rule, bins, cuts, precision, least_share * total / 3)
        if good:
            rules.append(good)
            left, refused = left & ~_all(good, bins, cuts), set()
        else:
            refused.add(rule[0].measure)
    return DecisionList(tuple(map(tuple, rules)))


def _best_threshold(rows: DataFrame, cuts: dict[str, list[float]]) -> Threshold | None:
    """The threshold that gains most: covered low-quality documents times what it adds to their share in bits."""
    per_bin = (rows.select("bad", F.explode(F.create_map(*(x for m in cuts for x in (F.lit(m), F.col(f"{m}_bin"))))).alias("m", "bin"))
               .groupBy("m", "bin").agg(F.sum(F.col("bad").cast("int")).alias("bad"), F.count("*").alias("n")).collect())
    best, gain = None, 1e-9
    for m, at in cuts.items():
        mine = {r["bin"]: (r["bad"], r["n"]) for r in per_bin if r["m"] == m}
        bad, n = (sum(x[i] for x in mine.values()) for i in (0, 1))
        if not bad or bad == n:
            return None
        low_bad = low = 0
        for k, cut in enumerate(at):
            low_bad, low = low_bad + mine.get(k, (0, 0))[0], low + mine.get(k, (0, 0))[1]
            for above, b, t in ((False, low_bad, low), (True, bad - low_bad, n - low)):
                if b and (g := b * (log2(b / t) - log2(bad / n))) > gain:
                    best, gain = Threshold(m, above, cut), g
    return best


def _pruned(rows: DataFrame, rule: list[Threshold], bins: dict[str, Column], cuts: dict[str, list[float]],
            precision: float, least: float) -> list[Threshold]:
    """The shortest beginning of the rule that is precise enough on rows it wasn't grown on; empty if none is."""
    begins = [_all(rule[:k + 1], bins, cuts) for k in range(len(rule))]
    sums = rows.agg(*(F.sum((b & w).cast("int")) for b in begins for w in (F.col("bad"), F.lit(True)))).first()
    for k in range(len(rule)):
        bad, n = sums[2 * k] or 0, sums[2 * k + 1] or 0
        if n >= max(1, least) and bad >= precision * n:
            return rule[:k + 1]
    return []
