"""Removes every passage of texts that also starts somewhere else, found with sorted suffixes.

Sorting the suffixes of a whole corpus in one place is out of reach, so the corpus is first cut where its own
bytes say so.  Every window of ``length`` bytes has an anchor: the stretch of 64 bytes in it with the smallest hash.
Equal windows have equal anchors, so only windows around the same anchor have to be compared, and neighbouring
windows with one anchor form a unit of text.

* An anchor that occurs once has no repeats.  One whose units are all equal has nothing but repeats.
* Where the units around an anchor differ, as at the edges of a shared passage, the distinct ones are brought
  together and their suffixes sorted: equal windows are then neighbours.
* A group too large for that is halved by where the anchor lies in a window, and parted by the bytes that all windows
  of a half have.  Equal windows stay together.

The sorting is the linear construction by groups: suffixes are grouped by their longest Lyndon prefix, in descending
order and with pointers to the previous smaller suffix; the groups then give the order in one ascending pass.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.plans.storage import ensure_checkpoint_dir, shared_dir, write_small

ANCHOR = 64
PLACE_BITS = 22
BLOCK = 1 << 20  # bytes looked at together
MANY_UNITS = 1000  # distinct units sorted together; larger groups are parted first
SORT_BYTES = 1 << 18  # units sorted together, so that small groups share one call
MIX = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB]
UNIT = "k1 bigint, k2 bigint, start bigint, n int, lead int, anchor bigint, rest bigint"


def suffix_order(data: bytes) -> list[int]:
    """Start places of all suffixes of ``data`` in ascending order."""
    n = len(data)
    by_byte: dict[int, list[int]] = {}
    for i, b in enumerate(data):
        by_byte.setdefault(b, []).append(i)
    # A group is named by its first rank; ``begin`` finds it by the rank after its last.
    members, group, size, begin, rank = {}, [0] * n, [0] * n, [0] * (n + 1), 0
    for b in sorted(by_byte):
        members[rank] = places = by_byte[b]
        for i in places:
            group[i] = rank
        size[rank], begin[rank + len(places)] = len(places), rank
        rank += len(places)

    smaller, end = [-1] * n, n
    while end:
        end = g = begin[end]
        followed: dict[int, int] = {}
        for s in sorted([i for i in members.pop(g) if group[i] == g]):
            p = s - 1
            while p >= 0 and group[p] >= g:
                p = smaller[p]
            smaller[s] = p
            if p >= 0:
                followed[p] = followed.get(p, 0) + 1
        # The more copies of this group's prefix follow a place, the higher it goes within its own group.
        moves: dict[tuple[int, int], list[int]] = {}
        for p, copies in followed.items():
            moves.setdefault((-copies, group[p]), []).append(p)
        for move in sorted(moves):
            places, old = moves[move], move[1]
            size[old] -= len(places)
            if not size[old]:
                size[old] = len(places)
                continue
            new = old + size[old]
            members[new], size[new], begin[new + len(places)], begin[new] = places, len(places), new, old
            for p in places:
                group[p] = new

    order, placed = [n] * (n + 1), [0] * n
    for k in range(n + 1):
        s = order[k] - 1
        while s >= 0 and group[s] >= 0:
            g = group[s]
            order[1 + g + placed[g]] = s
            placed[g] += 1
            group[s] = -1
            s = smaller[s]
    return order[1:]


def repeated_starts(units: list[bytes], length: int, copies: list[bool] | None = None) -> list[list[int]]:
    """For each unit, where windows start that also start elsewhere in the units; all do in a unit with copies."""
    data = b"\xff".join(units) + b"\xff"  # a byte that UTF-8 never has
    copies = copies or [False] * len(units)
    owner = np.repeat(np.arange(len(units)), [len(u) + 1 for u in units]).tolist()
    begins = np.cumsum([0] + [len(u) + 1 for u in units]).tolist()
    out: list[list[int]] = [[] for _ in units]
    window, same = b"", []

    def tell() -> None:
        if len(same) > 1 or same and copies[owner[same[0]]]:
            for s in same:
                out[owner[s]].append(s - begins[owner[s]])

    for s in suffix_order(data):
        if s + length < begins[owner[s] + 1]:
            here = data[s:s + length]
            if here != window:
                tell()
                window, same = here, []
            same.append(s)
    tell()
    return out


def _shared(parts: list[bytes]) -> list[int]:
    """How many first bytes each part has in common with the other part most like it."""
    order, out = sorted(range(len(parts)), key=parts.__getitem__), [0] * len(parts)
    for i, j in pairwise(order):
        n = min(len(parts[i]), len(parts[j]))
        differing = int.from_bytes(parts[i][:n]) ^ int.from_bytes(parts[j][:n])
        n -= (differing.bit_length() + 7) // 8
        out[i], out[j] = max(out[i], n), n
    return out


def _comparable(units: list[tuple[bytes, int]], length: int) -> Iterator[tuple[int, int, bytes]]:
    """Of units (bytes, place of their common anchor), what can hold repeats: number, place and the stretch itself.

    A repeated window reaches no further to either side of the anchor than some other unit agrees."""
    after = _shared([u[lead:] for u, lead in units])
    before = _shared([u[:lead][::-1] for u, lead in units])
    for k, (u, lead) in enumerate(units):
        if before[k] + after[k] >= length:
            yield k, lead - before[k], u[lead - before[k]:lead + after[k]]


def _anchored(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each stretch of 64 bytes, and for each window of ``length`` bytes where its anchor starts."""
    h = data.astype(np.uint64) + np.uint64(1)
    for j, c in enumerate(MIX):
        h = h[:-(1 << j)] * np.uint64(c) + h[1 << j:]
        h ^= h >> np.uint64(29)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, span, reach = (h & ~low) | np.arange(len(h), dtype=np.uint64), 1, length - ANCHOR + 1
    while span * 2 <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < reach:
        least = np.minimum(least[:span - reach], least[reach - span:])
    return h, (least & low).astype(np.int64)


def _units(blocks: list[tuple[int, int, int, bytes]], length: int) -> pa.RecordBatch:
    """Units of some blocks (two keys, place in the text, bytes), each at least ``length`` long."""
    joined = b"".join(b[3] for b in blocks)
    hashes, anchors = _anchored(np.frombuffer(joined, np.uint8), length)
    begins = np.cumsum([0] + [len(b[3]) for b in blocks])
    whole = np.ones(len(joined), bool)
    for end in begins[1:].tolist():
        whole[end - length + 1:end] = False
    starts = np.flatnonzero(whole)
    at = anchors[starts]
    cuts = np.flatnonzero((np.diff(at) != 0) | (np.diff(starts) != 1)) + 1
    a, b = starts[np.append(0, cuts)], starts[np.append(cuts - 1, len(starts) - 1)]
    k = np.searchsorted(begins, a, "right") - 1
    digest, view = xxhash.xxh3_64_intdigest, memoryview(joined)
    rest = np.fromiter((digest(view[i:j]) for i, j in zip(a.tolist(), (b + length).tolist())), np.uint64, len(a))
    k1, k2, offset = (np.array([x[c] for x in blocks], np.int64)[k] for c in range(3))
    return pa.RecordBatch.from_arrays(
        [pa.array(k1), pa.array(k2), pa.array(a - begins[k] + offset), pa.array((b - a + 1).astype(np.int32)),
         pa.array((at[np.append(0, cuts)] - a).astype(np.int32)),
         pa.array(hashes[at[np.append(0, cuts)]].view(np.int64)), pa.array(rest.view(np.int64))],
        ["k1", "k2", "start", "n", "lead", "anchor", "rest"])


def text_units(texts: DataFrame, length: int) -> DataFrame:
    """All units of texts (k1, k2, text as bytes): where their windows start, how many, the anchor and a content hash."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for k1, k2, text in zip(*(batch.column(k) for k in range(3))):
                text = text.as_py()
                for at in range(0, len(text) - length + 1, BLOCK):
                    block = text[at:at + BLOCK + length - 1]
                    held.append((k1.as_py(), k2.as_py(), at, block))
                    size += len(block)
                    if size >= BLOCK:
                        yield _units(held, length)
                        held, size = [], 0
        if held:
            yield _units(held, length)

    return texts.select("k1", "k2", "text").where(F.length("text") >= length).mapInArrow(cut, UNIT)


def compare_units(rows: list[tuple[int, int, int, int, bool, int, bytes]], length: int) -> Iterator[tuple[int, int, int, int]]:
    """Runs of repeated windows (anchor, rest, at, n) in units (group, anchor, rest, first, single, lead, unit), sorted by group."""
    stretches: dict[bytes, list[tuple[int, int]]] = {}
    for _, group in groupby(range(len(rows)), lambda k: rows[k][0]):
        numbers = list(group)
        for k, at, stretch in _comparable([(rows[k][6], rows[k][5]) for k in numbers], length):
            stretches.setdefault(stretch, []).append((numbers[k], at))
    found = repeated_starts(list(stretches), length, [len(places) > 1 for places in stretches.values()]) if stretches else []
    for starts, places in zip(found, stretches.values()):
        starts.sort()
        firsts = [i for i, s in enumerate(starts) if not i or s != starts[i - 1] + 1]
        for i, j in pairwise([*firsts, len(starts)]):
            yield from ((*rows[k][1:3], rows[k][3] + at + starts[i], j - i) for k, at in places if rows[k][4])


def _compared(units: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows (anchor, rest, at, n) in the units of each group."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def found() -> pa.RecordBatch:
            runs = list(compare_units(held, length))
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in runs], pa.int64()) for k in range(4)], ["anchor", "rest", "at", "n"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SORT_BYTES and row[0] != held[-1][0]:
                    yield found()
                    held, size = [], 0
                held.append(row)
                size += len(row[6])
        if held:
            yield found()

    return (units.select("group", "anchor", "rest", "first", "single", "lead", "unit").repartition("group")
            .sortWithinPartitions("group").mapInArrow(compare, "anchor bigint, rest bigint, at bigint, n bigint"))


def _halved(units: DataFrame, length: int) -> DataFrame:
    """Units cut in two between the windows that have ``mid`` or more bytes before the anchor and the others.

    Both parts are grouped by the bytes that all their windows have, and numbered by their contents."""
    mid, windows = F.floor((F.col("low") + F.col("high")) / 2).cast("int"), F.length("unit") - (length - 1)
    many = F.least(F.greatest(F.col("lead") - mid + 1, F.lit(0)), windows)
    part = [F.struct(mid.alias("l"), F.col("high").alias("h"), F.lit(0).alias("skip"), many.alias("n")),
            F.struct(F.col("low").alias("l"), mid.alias("h"), many.alias("skip"), (windows - many).alias("n"))]
    cut = (units.select("group", "anchor", "rest", "first", "single", "lead", "unit", F.inline(F.array(*part))).where("n > 0")
           .select("group", "anchor", "rest", (F.col("first") + F.col("skip")).alias("first"), "single", F.col("l").alias("low"), F.col("h").alias("high"),
                   (F.col("lead") - F.col("skip")).alias("lead"), F.substring("unit", F.col("skip") + 1, F.col("n") + (length - 1)).alias("unit"), "n"))
    common = F.substring("unit", F.col("lead") - F.col("low") + 1, F.col("low") - F.col("high") + (length + 1))
    return cut.withColumn("group", F.xxhash64("group", "low", "high", common)).withColumn("content", F.xxhash64("unit"))


def _repeats_in_units(units: DataFrame, length: int, folder: str) -> DataFrame:
    """Runs of repeated windows (anchor, rest, runs) of those distinct units (anchor, rest, single, lead, unit) that are single."""
    units = units.select(F.col("anchor").alias("group"), "anchor", "rest", F.lit(0).alias("first"), "single", "lead", "unit",
                         F.lit(0).alias("low"), F.lit(length - ANCHOR + 1).alias("high"))
    found = []
    for level in count():
        many = write_small(units.groupBy("group").count().where(F.col("count") > MANY_UNITS).select("group"), folder, f"many{level}")
        if many.isEmpty():
            break
        found.append(_compared(units.join(many, "group", "left_anti"), length))
        parts = _halved(units.join(many, "group", "left_semi"), length).checkpoint()
        # Equal parts hold nothing but repeats; one of them goes on, for others to be compared with.
        alike = parts.groupBy("group", "content").agg(
            F.count("*").alias("times"), F.min(F.struct("single", "anchor", "rest", "first", "low", "high", "lead", "unit")).alias("s"))
        copied = write_small(alike.where("times > 1").select("group", "content"), folder, f"copied{level}")
        found.append(parts.where("single").join(copied, ["group", "content"]).select(
            "anchor", "rest", F.col("first").cast("bigint").alias("at"), F.col("n").cast("bigint").alias("n")))
        units = alike.select("group", "s.*", "times").withColumn("single", F.expr("single and times = 1")).drop("times").checkpoint()
    found.append(_compared(units, length))
    return reduce(DataFrame.unionByName, found).groupBy("anchor", "rest").agg(F.collect_list(F.struct("at", "n")).alias("runs"))


def _cut_out(text: Column, spans: Column) -> Column:
    @F.arrow_udf("struct<removed: array<struct<start: bigint, end: bigint>>, kept: binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans):
            text, removed, kept, done = text.as_py(), [], [], 0
            for a, b in sorted((s["start"], s["end"]) for s in found.as_py() or ()):
                if removed and a <= removed[-1]["end"]:
                    removed[-1]["end"] = max(b, removed[-1]["end"])
                else:
                    removed.append({"start": a, "end": b})
            for r in removed:
                kept.append(text[done:r["start"]])
                done = r["end"]
            out.append({"removed": removed, "kept": b"".join([*kept, text[done:]])})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.struct([("removed", pa.list_(span)), ("kept", pa.binary())]))

    return cut(text, spans)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """One row for each row of ``docs``: its key, text as UTF-8 bytes, removed (spans of bytes) and kept (bytes).

    Removed is each byte covered by a string of ``length`` bytes (over 64) that also starts anywhere else, in the same
    text or another; all copies go.  A null text counts as empty, and shorter texts stay whole.  Rows with equal or
    null keys are fine.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(key), content).alias("k1"),
                       F.xxhash64(content, F.col(key)).alias("k2"), content.cast("binary").alias("text"))
    units = text_units(rows, length)
    anchors = (units.groupBy("anchor").agg(F.count("*").alias("times"), F.min("rest").alias("a"), F.max("rest").alias("b"))
               .where("times > 1").select("anchor", (F.col("a") != F.col("b")).alias("mixed")))
    # Written and read again, so that the join can split an anchor that very many units have.
    folder = f"{shared_dir(docs.sparkSession)}/repeats-{uuid.uuid4().hex}"
    anchors = write_small(anchors, folder, "anchors")
    marks = units.join(anchors, "anchor").checkpoint()

    mixed = marks.where("mixed")
    distinct = mixed.groupBy("anchor", "rest").agg(F.count("*").alias("times"), F.min(F.struct("k1", "k2", "start", "n", "lead")).alias("s")).checkpoint()
    samples = (distinct.select("s.*", "anchor", "rest", (F.col("times") == 1).alias("single")).groupBy("k1", "k2")
               .agg(F.collect_list(F.struct("start", "n", "lead", "anchor", "rest", "single")).alias("units")))
    contents = (rows.select("k1", "k2", "text").dropDuplicates(["k1", "k2"]).join(samples, ["k1", "k2"])
                .select("text", F.explode("units").alias("u"))
                .select("u.anchor", "u.rest", "u.single", "u.lead", F.substring("text", (F.col("u.start") + 1).cast("int"), F.col("u.n") + (length - 1)).alias("unit"))
                .checkpoint())
    copied = distinct.where("times > 1").select("anchor", "rest", F.array(F.struct(
        F.lit(0).cast("bigint").alias("at"), F.col("s.n").cast("bigint").alias("n"))).alias("runs"))
    runs = _repeats_in_units(contents, length, folder).unionByName(copied)

    def covered(start: Column, n: Column) -> Column:
        return F.struct(start.alias("start"), (start + n + (length - 1)).alias("end"))

    whole = marks.where("not mixed").select("k1", "k2", F.array(covered(F.col("start"), F.col("n"))).alias("spans"))
    partly = mixed.join(runs, ["anchor", "rest"]).select(
        "k1", "k2", F.transform("runs", lambda r: covered(F.col("start") + r["at"], r["n"])).alias("spans"))
    spans = whole.unionByName(partly).groupBy("k1", "k2").agg(F.flatten(F.collect_set("spans")).alias("spans"))
    return (rows.join(spans, ["k1", "k2"], "left").withColumn("cut", _cut_out(F.col("text"), F.col("spans")))
            .select(F.col("key").alias(key), F.col("text").alias(text), "cut.removed", "cut.kept"))
