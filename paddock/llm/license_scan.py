"""License notices in documents, by MinHash bands over overlapping windows, in SQL functions only.

Notices and texts are compared by five-word shingles.  The smallest hash in a window of 1, 2, 4 or 8 shingles is its
MinHash.  A text's windows overlap by half; a notice's begin at every word, so that one of them meets a window of the
text wherever the notice stands.  Windows of 8 are hashed in four bands of one row: at a similarity of 0.8 all four
miss once in 600 times (0.2 to the power 4), and a longer notice has several such windows.  Shorter notices have to be
whole, for which one band is certain.  Shingles of the notices retrieved this way are then counted exactly.

Licenses of one family share most of their words.  A notice's marks, such as the license's name and version, are the
words that tell it from its relatives; they have to be there whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.quality_rules import unused_name

SHINGLE = 5
BANDS = 4
#: Shingles in a window, shingles from one window of a text to the next, and the band.
WINDOWS = ((1, 1, 0), (2, 1, 0), (4, 2, 0), *((8, 4, band) for band in range(BANDS)))
MOST_NOTICES = 500


class Notice(NamedTuple):
    """What a notice says, and the parts of it, in their order, that no other license's notice has."""

    text: str
    marks: tuple[str, ...] = ()


def _gnu(name: str, version: str) -> tuple[str | Notice, ...]:
    return (
        f"licensed under the {name}, version {version}",
        Notice(f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
               f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
               "later version.", (f"of the {name} as published", f"version {version} of the License")),
    )


_BINARY_FORM = ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                "following disclaimer in the documentation and/or other materials provided with the distribution.")
_NO_ENDORSEMENT = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                   "products derived from this software without specific prior written permission.")

#: Notices by SPDX identifier.
NOTICES: dict[str, tuple[str | Notice, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        Notice("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
               "documentation files (the \"Software\"), to deal in the Software without restriction",
               ("to deal in the Software",)),
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Released under the Apache License, Version 2.0",
    ),
    "GPL-2.0": _gnu("GNU General Public License", "2"),
    "GPL-3.0": _gnu("GNU General Public License", "3"),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3"),
    "LGPL-2.0": _gnu("GNU Library General Public License", "2"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3"),
    "BSD-2-Clause": (
        Notice(f"{_BINARY_FORM} THIS SOFTWARE IS PROVIDED BY THE", ("provided with the distribution. THIS SOFTWARE IS PROVIDED",)),
    ),
    "BSD-3-Clause": (
        Notice(f"{_BINARY_FORM} {_NO_ENDORSEMENT} THIS SOFTWARE IS PROVIDED BY THE",
               ("materials provided with the distribution", "endorse or promote products derived from this software")),
    ),
    "BSD-4-Clause": (
        Notice(f"{_BINARY_FORM} All advertising materials mentioning features or use of this software must display the following "
               f"acknowledgement: This product includes software developed by the {_NO_ENDORSEMENT} THIS SOFTWARE IS PROVIDED BY THE",
               ("mentioning features or use of this software", "endorse or promote products derived from this software")),
    ),
    "MPL-2.0": (
        Notice("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
               ("Mozilla Public License, v. 2.0",)),
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
}


def _shingles(df: DataFrame, text: str, into: str) -> DataFrame:
    """Adds the hashes of a text's five-word shingles; words are ASCII letters and digits in lower case."""
    words = unused_name(df, "_words")
    df = df.withColumn(words, F.array_remove(F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), "[^a-z0-9]+"), ""))
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, SHINGLE))))
    return df.withColumn(into, F.slice(hashes, F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(0)))).drop(words)


def _mask(band: int) -> int:
    """What hashes are XORed with in a band, which gives each another order."""
    mask = band * 0x9E3779B97F4A7C15 % (1 << 64)
    return mask - (1 << 64) if mask >> 63 else mask


def _min_hashes(shingles: Column, size: int, step: int, band: int) -> Column:
    """MinHashes of a text's windows; the last ones may be shorter."""
    if size == 1:
        return shingles

    def hashes(i: Column) -> list[Column]:
        return [F.get(shingles, i + k).bitwiseXOR(F.lit(_mask(band))) for k in range(size)]

    if step == 1:
        return F.transform(shingles, lambda _, i: F.least(*hashes(i)))
    return F.transform(F.sequence(F.lit(0), F.size(shingles), F.lit(step)), lambda i: F.least(*hashes(i)))


class _Template(NamedTuple):
    license: str
    own: list[int]  # shingles
    keys: list[list[int]]  # MinHashes by kind of window
    marks: list[int]  # shingles of the marks
    span: int  # shingles from the first mark's begin to the last one's end


def _templates(df: DataFrame, notices: Mapping[str, Sequence[str | Notice]]) -> list[_Template]:
    known = [(name, n if isinstance(n, Notice) else Notice(n)) for name, some in notices.items() for n in some]
    if len(known) > MOST_NOTICES:
        raise ValueError(f"{len(known)} notices; they are part of the query, which takes {MOST_NOTICES} at most")
    rows = [(k, part, text) for k, (_, n) in enumerate(known) for part, text in enumerate((n.text, *n.marks))]
    shingles = {(r["k"], r["part"]): r["s"] for r in _shingles(
        df.sparkSession.createDataFrame(rows, "k int, part int, text string"), "text", "s").collect()}
    out = []
    for k, (name, notice) in enumerate(known):
        own, marks, begins = shingles[k, 0], [], []
        if not own:
            raise ValueError(f"a notice needs {SHINGLE} words: {notice.text!r}")
        for part, text in enumerate(notice.marks, 1):
            mark = shingles[k, part]
            at = [i for i in range(len(own)) if mark and own[i:i + len(mark)] == mark]
            if not at:
                raise ValueError(f"a mark needs {SHINGLE} words of its notice: {text!r}")
            begins.append(at[0])
            marks += mark
        size = max(size for size, step, _ in WINDOWS if size + step - 1 <= len(own))
        out.append(_Template(name, own, [
            sorted({min(h ^ _mask(band) for h in own[i:i + size]) for i in range(len(own) - size + 1)}) if z == size else []
            for z, _, band in WINDOWS], list(dict.fromkeys(marks)), begins[-1] + len(mark) - begins[0] if begins else 0))
    return out


def _longs(values: Sequence[int]) -> Column:
    return F.array(*(F.lit(v).cast("bigint") for v in values)).cast("array<bigint>")


def with_licenses(docs: DataFrame, into: str, text: str = "text", notices: Mapping[str, Sequence[str | Notice]] = NOTICES,
                  containment: float = 0.8) -> DataFrame:
    """``docs`` with an array column of the licenses whose notice a text holds, sorted, each once.

    A notice is there if a stretch of the text as long as the notice, and a fifth more, holds at least
    ``containment`` of its shingles, or all of them if it has fewer than 11, and all of its marks, which may lie a fifth
    further apart.  Null, empty and short texts have none.  Rows are judged one by one.
    """
    templates = _templates(docs, notices)
    base, s, m = docs.columns, unused_name(docs, "_shingles"), unused_name(docs, "_min")
    rows, kinds = _shingles(docs, text, s), [f"{m}{k}" for k in range(len(WINDOWS))]
    rows = rows.withColumns({name: _min_hashes(F.col(s), *window) for name, window in zip(kinds, WINDOWS)})
    wanted = [sorted({h for t in templates for h in t.keys[k]}) for k in range(len(WINDOWS))]
    some = F.lit(False)
    for name, keys in zip(kinds, wanted):
        if keys:
            some |= F.arrays_overlap(F.col(name), _longs(keys))

    known = F.array(*(F.struct(
        F.lit(t.license).alias("license"), _longs(sorted(set(t.own))).alias("own"), F.lit(ceil(1.2 * len(t.own))).alias("stretch"),
        F.lit(ceil(containment * len(set(t.own))) if len(t.own) >= 11 else len(set(t.own))).alias("least"),
        _longs(t.marks).alias("marks"), F.lit(ceil(1.2 * t.span)).alias("span"),
        *(_longs(k).alias(f"k{n}") for n, k in enumerate(t.keys))) for t in templates))

    def marked(stretch: Column, notice: Column) -> Column:
        begin = F.greatest(F.array_position(stretch, F.get(notice["marks"], F.lit(0))), F.lit(1)).cast("int")
        return F.size(F.array_intersect(F.slice(stretch, begin, notice["span"]), notice["marks"])) == F.size(notice["marks"])

    def holds(notice: Column) -> Column:
        retrieved = F.lit(False)
        for n, name in enumerate(kinds):
            retrieved |= F.arrays_overlap(F.col(name), notice[f"k{n}"])
        begins = F.filter(F.transform(s, lambda h, i: F.when(F.array_contains(notice["own"], h), i + 1)), lambda i: i.isNotNull())

        def stands(i: Column) -> Column:
            stretch = F.slice(s, i, notice["stretch"])
            return (F.size(F.array_intersect(stretch, notice["own"])) >= notice["least"]) & marked(stretch, notice)

        return retrieved & F.exists(begins, stands)

    found = F.transform(F.filter(known, holds), lambda notice: notice["license"])
    return rows.select(*base, F.when(some, F.array_sort(F.array_distinct(found))).otherwise(
        F.array().cast("array<string>")).alias(into))
