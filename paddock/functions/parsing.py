"""Parsers for the polymorphic JSON fields of the results feed.

``duration`` and ``gap_to_leader`` arrive as raw JSON text holding a number,
numeric text, lapped text such as ``"+1 LAP"``, a status word, or a list of the
three qualifying values.  Everything here is a column expression, so the whole
table is parsed inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lapped-car text, e.g. "+1 LAP", "2 laps": optional plus, a count, LAP or LAPS.
LAPS_DOWN_PATTERN = r"(?i)^\+?(\d+)\s*LAPS?$"


def json_type(raw: Column) -> tuple[Column, Column]:
    """The parsed variant of a raw JSON text column and its type name."""
    v = F.try_parse_json(raw)
    return v, F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "DOUBLE", "FLOAT", "SMALLINT", "TINYINT")


def duration_columns(raw: Column) -> dict[str, Column]:
    """``duration_s`` from a number or numeric text; ``q1_s..q3_s`` from a list."""
    v, kind = json_type(raw)
    is_list = kind.startswith("ARRAY")
    is_text = kind == F.lit("STRING")
    text_num = F.trim(F.try_variant_get(v, "$", "string")).try_cast("double")
    num = F.when(_is_number(kind), F.try_variant_get(v, "$", "double")).when(is_text, text_num)
    out = {"duration_s": num.cast("decimal(10,3)")}
    for i in range(3):
        out[f"q{i + 1}_s"] = F.when(is_list, F.try_variant_get(v, f"$[{i}]", "double")).cast("decimal(8,3)")
    return out


def gap_columns(raw: Column) -> dict[str, Column]:
    """``gap_to_leader_s``, ``laps_down`` and ``gap_raw`` from the raw gap JSON."""
    v, kind = json_type(raw)
    is_text = kind == F.lit("STRING")
    text = F.trim(F.try_variant_get(v, "$", "string"))
    lapped = F.regexp_extract(text, LAPS_DOWN_PATTERN, 1)
    is_lapped = is_text & (lapped != "")
    seconds = (F.when(_is_number(kind), F.try_variant_get(v, "$", "double"))
                .when(is_text & ~is_lapped, text.try_cast("double")))
    gap_raw = F.when(is_text, text).when(v.isNotNull(), F.trim(raw))
    return {
        "gap_to_leader_s": seconds.cast("decimal(10,3)"),
        "laps_down": F.when(is_lapped, lapped.try_cast("smallint")),
        "gap_raw": gap_raw,
    }


def numeric_only(raw: Column) -> Column:
    """A JSON value kept only when it is a number; numeric text becomes null."""
    v, kind = json_type(raw)
    return F.when(_is_number(kind), F.try_variant_get(v, "$", "double"))
