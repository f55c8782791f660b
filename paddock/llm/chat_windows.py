"""Training windows of chat conversations under a token budget.

Turns are written with marks around them.  Sums of their tokens from the start of a window tell where the next turn
no longer fits; the next window starts there, with the system turn and the latest turns before it repeated as
context.  Only assistant texts that weren't in an earlier window count towards the loss.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)
#: Tokens of a turn besides its role and text: the two marks and the line end after them.
MARK_TOKENS = 3
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOW = ("window bigint, text string, n_tokens bigint, n_turns bigint, n_repeated bigint, "
          "loss array<struct<start:bigint, end:bigint>>")


def escape(text: str) -> str:
    """Puts a backslash between every ``<`` and ``|``, besides those already there."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_out(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_in(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _turn_out(role: Column, text: Column) -> Column:
    """What is written between the marks of a turn."""
    def escaped(c: Column) -> Column:
        return F.regexp_replace(c, r"<(\\*)\|", r"<\\$1|")

    return F.concat(escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))), F.lit("\n"), escaped(text))


@lru_cache(1)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def count_tokens(text: Column, rank_file: str) -> Column:
    """Tokens of a text column by a byte-level vocabulary of ranks; null counts as empty."""
    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _encoding(rank_file).encode_ordinary
        for texts in batches:
            yield pa.array([len(encode(t.as_py() or "")) for t in texts], pa.int64())

    return count(text)


Turn = tuple[str, str, int]  # role, text, tokens


def windows(turns: Iterator[Turn], budget: int, history: int) -> Iterator[tuple[list[Turn], int]]:
    """Windows of one conversation, each with how many of its first turns were in an earlier one.

    Holds one window at a time.  A turn that alone exceeds the budget gets a window with the system turn only.
    """
    system: list[Turn] = []
    held: list[Turn] = []
    repeated = used = 0
    for n, turn in enumerate(turns):
        if held and used + turn[2] > budget and len(held) > repeated:
            yield held, repeated
            past = held[len(system):]
            room = min(history, budget - turn[2] - sum(t[2] for t in system))
            sums = [0, *accumulate(t[2] for t in past)]
            past = past[bisect_left(sums, sums[-1] - max(0, room)):]
            held = system + past
            repeated = len(held)
            used = sum(t[2] for t in held)
        held.append(turn)
        used += turn[2]
        if n == 0 and turn[0] == "system":
            system = [turn]
    if held:
        yield held, repeated


def _written(turns: list[Turn], repeated: int) -> tuple[str, list[dict[str, int]]]:
    parts, loss, at = [], [], 0
    for k, (role, text, _) in enumerate(turns):
        head, body = f"{START}{_role_out(role)}\n", escape(text)
        if role == "assistant" and k >= repeated:
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), loss


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _by_conversation(rows: Iterator[tuple]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Like itertools.groupby on the first column, but a null is equal to a null only."""
    from itertools import groupby
    return groupby(rows, key=lambda r: r[0])


def _batches(rows: Iterator[tuple], schema: pa.Schema, most_chars: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str)) + 64
        if size > most_chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512, rank_file: str | None = None,
                 conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Formatted windows of conversations: the conversation's id, window (from 0), text, n_tokens, n_turns,
    n_repeated (turns at the start that an earlier window had) and loss (spans of the text, in code points).

    Turns follow their number, nulls first, then role and text; repeated rows are turns like others.  A null role or
    text counts as empty.  ``rank_file`` is a byte-level vocabulary of ranks (by default byte_bpe_50k.tiktoken in
    the folder that TOKENIZER_DIR names).  Conversations are read in order as a stream, so that a very long one
    needs no more memory than one window.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kind = turns.schema[conversation].dataType.simpleString()
    rows = turns.select(F.col(conversation).alias("c"), F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), F.col(turn).alias("turn"))
    rows = rows.withColumn("tokens", count_tokens(_turn_out(F.col("role"), F.col("text")), rank_file) + MARK_TOKENS)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([
            ("c", first.schema.field("c").type), ("window", pa.int64()), ("text", pa.string()), ("n_tokens", pa.int64()),
            ("n_turns", pa.int64()), ("n_repeated", pa.int64()),
            ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

        def out() -> Iterator[tuple]:
            from itertools import chain
            for key, group in _by_conversation(_rows(chain([first], batches))):
                for n, (held, repeated) in enumerate(windows(((r[1], r[2], r[4]) for r in group), budget, history)):
                    written, loss = _written(held, repeated)
                    yield key, n, written, sum(t[2] for t in held), len(held), repeated, loss

        yield from _batches(out(), schema)

    return (rows.repartition("c").sortWithinPartitions("c", "turn", "role", "text")
            .mapInArrow(build, f"c {kind}, {WINDOW}").withColumnRenamed("c", conversation))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted window."""
    return [(_role_in(m[1]), unescape(m[2])) for m in TURN.finditer(text)]


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What training windows hold of each conversation, read back from them: n_turns, turns_sha256 (role, line end,
    text, line end of each turn), loss_chars and loss_sha256 (texts under the loss), and formatted_chars."""
    kind = formatted.schema[conversation].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from itertools import chain
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("c", first.schema.field("c").type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

        def out() -> Iterator[tuple]:
            for key, group in _by_conversation(_rows(chain([first], batches))):
                turns, loss, n, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                for _, _, text, repeated, spans in group:
                    for role, said in read_turns(text)[repeated:]:
                        turns.update(f"{role}\n{said}\n".encode())
                        n += 1
                    for s in spans:
                        said = unescape(text[s["start"]:s["end"]])
                        loss.update(said.encode())
                        loss_chars += len(said)
                    chars += len(text)
                yield key, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        yield from _batches(out(), schema)

    return (formatted.select(F.col(conversation).alias("c"), "window", "text", "n_repeated", "loss")
            .repartition("c").sortWithinPartitions("c", "window")
            .mapInArrow(digest, f"c {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
            .withColumnRenamed("c", conversation))
