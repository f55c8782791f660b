"""Near-duplicate documents by SimHash fingerprints, found by meeting in the middle.

Two fingerprints with ``radius`` bits between them lie in each other's reach once both have moved half the way.
So each is sent to all values within half the radius, and those that arrive at the same value are compared.  An
odd radius has no middle; there each of three thirds of the bits is left out in turn, which takes at least one of
the differing bits away for one of them and leaves an even distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.plans.storage import ensure_checkpoint_dir

SEED = 42
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
BYTE_PLACES = np.arange(8) * 256


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit by bit, what over half of the shingles' hashes have; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())], ">u8")
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_PLACES).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits((counts @ BITS_OF_BYTE) * 2 > len(hashes)).tobytes(), "big", signed=True)


def simhash(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash of a text column's word shingles, as a signed long.

    A-Z are lower-cased; words are parted by ASCII white space.  A text shorter than a shingle counts as one; null,
    empty and blank texts give 0.
    """
    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.as_py() or b"", shingle) for t in texts.cast(pa.binary())], pa.int64())

    return fingerprints(text.cast("string"))


def _ball(radius: int) -> np.ndarray:
    """Pairs of masks: what to keep of a fingerprint and what to flip there to reach each value half-way."""
    thirds = [0] if radius % 2 == 0 else [(1 << 22) - 1, ((1 << 21) - 1) << 22, ((1 << 21) - 1) << 43]
    out = []
    for left_out in thirds:
        kept = [1 << b for b in range(64) if not left_out >> b & 1]
        for n in range(radius // 2 + 1):
            out += [(~left_out & (1 << 64) - 1, sum(c)) for c in combinations(kept, n)]
    return np.array(out, np.uint64)


def _spanning(members: np.ndarray, radius: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """Within one group: each component's first member and the others, links between them being implied."""
    while len(members) > 1:
        root, waiting, members, joined = members[0], [members[0]], members[1:], []
        while waiting and len(members):
            near = np.bitwise_count(members ^ waiting.pop()) <= radius
            if near.any():
                joined.append(members[near])
                waiting += list(members[near])
                members = members[~near]
        if joined:
            yield root, np.concatenate(joined)


def fingerprint_links(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (u, v) that join all fingerprints at most ``radius`` bits apart, directly or through others.

    Takes one column of distinct fingerprints.  A group that meets at one value is linked as a tree, so its links
    number its members, not its pairs; it is held as one array of 8 bytes for each distinct fingerprint, of which
    at most 2^22 x 43 can meet at one value with radius 3.
    """
    name = fingerprints.columns[0]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ball = _ball(radius)
        for batch in batches:
            values = batch.column(0).drop_null().to_numpy(zero_copy_only=False).view(np.uint64)
            for k in range(0, len(values), 2000):
                part = values[k:k + 2000, None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(((part & ball[:, 0]) ^ ball[:, 1]).ravel().view(np.int64)),
                     pa.array(np.repeat(part[:, 0], len(ball)).view(np.int64))], ["middle", "f"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # of the value that the last batch ended with

        def links(middle: np.ndarray, f: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(middle)) + 1
            starts, ends = np.append(0, cuts), np.append(cuts, len(middle))
            two = starts[ends - starts == 2]
            near = np.bitwise_count(f[two] ^ f[two + 1]) <= radius
            u, v = [f[two[near]]], [f[two[near] + 1]]
            many = ends - starts > 2
            for a, b in zip(starts[many].tolist(), ends[many].tolist()):
                for root, others in _spanning(np.unique(f[a:b]), radius):
                    u.append(np.full(len(others), root))
                    v.append(others)
            pairs = np.unique(np.stack([np.concatenate(u), np.concatenate(v)], 1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, k].copy().view(np.int64)) for k in (0, 1)], ["u", "v"])

        for batch in batches:
            middle, f = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            f = f.view(np.uint64)
            if not len(middle):
                continue
            last = np.searchsorted(middle, middle[-1])
            if held and (last or held[0][0][0] != middle[-1]):
                yield links(*(np.concatenate([*(h[k] for h in held), (middle, f)[k][:last]]) for k in (0, 1)))
                held = []
            elif last:
                yield links(middle[:last], f[:last])
            held.append((middle[last:], f[last:]))
        if held:
            yield links(*(np.concatenate([h[k] for h in held]) for k in (0, 1)))

    return (fingerprints.select(F.col(name).cast("bigint")).mapInArrow(spread, "middle bigint, f bigint")
            .repartition("middle").sortWithinPartitions("middle")
            .mapInArrow(meet, "u bigint, v bigint").distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row for each row of ``docs``: its key, fingerprint and component_id.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; component_id is the smallest key
    that can be reached over such links, its own included.  Null, empty and blank texts have fingerprint 0 and are
    linked like any other.  A row with a null key takes part and gets the smallest other key (null if there is
    none).  Exact copies are merged before the search, and only distinct fingerprints are spread.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = docs.select(F.col(key).alias("key"), simhash(F.col(text), shingle).alias("fingerprint")).checkpoint()
    distinct = own.groupBy("fingerprint").agg(F.min("key").alias("least")).checkpoint()
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    joined = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    component = joined.join(joined.groupBy("root").agg(F.min("least").alias("component")), "root").select("fingerprint", "component")
    classes = (distinct.join(component, "fingerprint", "left")
               .select("fingerprint", F.coalesce("component", "least").alias("component_id")))
    return own.join(classes, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
