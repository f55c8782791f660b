"""SentencePiece encoding and decoding, each distinct part of a text once.

A text is cut where no piece can lie: before spaces, and between letters and signs that no piece joins.  The distinct
parts of a block are sorted, which is the depth-first order of their trie, and encoded by a Viterbi search whose scores
are kept per prefix: a part goes on from where it differs from the one before.  An automaton of the vocabulary finds the
pieces that end at each letter.  In a vocabulary made by merging pairs two pieces may only follow each other if merging
their letters leads back to them; that leaves one way to read each prefix, the one merging gives.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
NEVER = float("inf")
CHUNK_CHARS = 1 << 20
#: Memory in bytes for the parts that a worker remembers, each of which takes PART_BYTES besides its letters and ids.
KNOWN_BYTES = 64 << 20
PART_BYTES = 200
#: Pairs of pieces, and steps of the automaton, that a worker remembers.
KNOWN_PAIRS = 250_000


class State(dict):
    """What was read last, as far as a piece may begin with it.  Holds the next state by letter.

    ``pieces`` are the ids and lengths of the pieces that end here, the longest first."""

    __slots__ = ("text", "pieces", "find")

    def __init__(self, text: str, pieces: list[tuple[int, int]], find: Callable[[str], State]) -> None:
        self.text, self.pieces, self.find = text, pieces, find

    def __missing__(self, letter: str) -> State:
        state = self[letter] = self.find(self.text + letter)
        return state


class PieceModel:
    """A SentencePiece vocabulary of merged pairs with byte fallback, and the search over it."""

    def __init__(self, path: str) -> None:
        from sentencepiece import sentencepiece_model_pb2 as model
        proto = model.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        spec, kinds = proto.normalizer_spec, model.ModelProto.SentencePiece
        if proto.trainer_spec.model_type != model.TrainerSpec.BPE or not proto.trainer_spec.byte_fallback:
            raise ValueError(f"{path}: not a vocabulary of merged pairs with byte fallback")
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError(f"{path}: its normalizer changes texts, so they couldn't be restored")
        self.ids = {p.piece: k for k, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.rank = {p.piece: -p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.bytes = [0] * 256
        self.surface = [b""] * len(proto.pieces)
        for k, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                self.bytes[int(p.piece[3:5], 16)] = k
                self.surface[k] = bytes([int(p.piece[3:5], 16)])
            elif p.type == kinds.NORMAL:
                self.surface[k] = p.piece.replace(MARK, " ").encode()
        # pieces of marks only are joined last, from left to right, so runs of spaces are handled on their own
        self.spaces = sorted((len(p) for p in self.ids if set(p) == {MARK}), reverse=True)
        letters = [self.rank[p] for p in self.ids if len(p) > 1 and set(p) != {MARK}]
        if any(MARK in p.lstrip(MARK) or p.startswith(2 * MARK) and set(p) != {MARK} for p in self.ids) \
                or any(self.rank[MARK * n] <= max(letters) for n in self.spaces if n > 1):
            raise ValueError(f"{path}: pieces go across words")
        self.code = [np.int32(k).tobytes() for k in range(len(proto.pieces))]
        self.left: dict[int, list[tuple[str, float]]] = {}
        self.right: dict[int, list[tuple[str, float]]] = {}
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        self.follow: dict[int, bool] = {}

    def _prepare_search(self) -> None:
        """What only encoding needs.  Spaces stand for themselves here, so that a mark in a text is no piece."""
        for piece in self.ids:
            if len(piece) == 1 or set(piece) != {MARK}:
                self._edges(piece)
        self.whole = {p.replace(MARK, " "): k for p, k in self.ids.items() if k in self.left}
        self.starts = {p[:k] for p in self.whole for k in range(len(p) + 1)}
        self.states: dict[str, State] = {}
        self.steps = 0
        self.part = re.compile(self._parts())

    def _parts(self) -> str:
        """A pattern for the parts of a text: a space, if there is one, and letters of one group.  No piece joins two groups."""
        group = {c: {c} for p in self.whole for c in p if c != " "}
        for piece in self.whole:
            first, *more = piece.lstrip() or " "
            for c in more:
                if group[c] is not group[first]:
                    group[first] |= group[c]
                    group.update(dict.fromkeys(group[c], group[first]))
        large = sorted({"".join(sorted(g)) for g in group.values() if len(g) > 20}, key=len, reverse=True)
        inside = [f"[{re.escape(g)}]+" for g in large]
        return f" ?(?:{'|'.join([*inside, f'[^ {re.escape("".join(large))}]+'])})| "

    def _state(self, text: str) -> State:
        """The state after a text, which is that of its longest ending that begins a piece."""
        self.steps += 1
        if self.steps > KNOWN_PAIRS:
            self.steps = 0
            for state in self.states.values():
                state.clear()
        while text not in self.starts:
            text = text[1:]
        if text not in self.states:
            ends = [(self.whole[text[k:]], len(text) - k) for k in range(len(text)) if text[k:] in self.whole]
            self.states[text] = State(text, ends, self._state)
        return self.states[text]

    def _edges(self, piece: str) -> None:
        """What stands at either edge of a piece while its letters are merged, and the rank that ends each."""
        parts, left, right = list(piece), [piece[0]], [piece[-1]]
        ends_left, ends_right = [], []
        while len(parts) > 1:
            rank, k = min((self.rank.get(a + b, NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                return  # merging never gives this piece
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            if parts[0] != left[-1]:
                left.append(parts[0])
                ends_left.append(rank)
            if parts[-1] != right[-1]:
                right.append(parts[-1])
                ends_right.append(rank)
        self.left[self.ids[piece]] = list(zip(left, [*ends_left, NEVER]))
        self.right[self.ids[piece]] = list(zip(right, [*ends_right, NEVER]))

    def may_follow(self, pair: int) -> bool:
        """Whether merging the letters of two pieces gives them back: no pair across the border may come first.
        Of equal pairs the left one is merged first.  ``pair`` has the first id in its upper half."""
        first, rank = pair >> 32, self.rank
        fits = not first or not any(
            (r := rank.get(x + y)) is not None and r < until_x and r <= until_y
            for x, until_x in self.right[first] for y, until_y in self.left[pair & 0xFFFFFFFF])
        if len(self.follow) > KNOWN_PAIRS:
            self.follow.clear()
        self.follow[pair] = fits
        return fits

    def encode_parts(self, parts: list[str]) -> Iterator[bytes]:
        """Piece ids of each of the sorted parts, as bytes of int32.

        ``best[k]`` is the last piece of the first k letters (0: a letter without one), ``back[k]`` where it starts and
        ``at[k]`` the state there; they are kept while the next parts begin alike.  The ids are read from the end of each
        part back to its start."""
        best, back, at, before = [0], [0], [self._state("")], ""
        follow, may_follow, code, letter = self.follow, self.may_follow, self.code, self._letter
        for part in parts:
            end = 0
            for x, y in zip(before, part):
                if x != y:
                    break
                end += 1
            del best[end + 1:], back[end + 1:], at[end + 1:]
            state = at[end]
            for c in part[end:]:
                state = state[c]
                at.append(state)
                end += 1
                for piece, size in state.pieces:
                    pair = best[end - size] << 32 | piece
                    fits = follow.get(pair)
                    if may_follow(pair) if fits is None else fits:
                        best.append(piece)
                        back.append(end - size)
                        break
                else:
                    best.append(0)
                    back.append(end - 1)
            found = []
            while end:
                start = back[end]
                found.append(code[best[end]] if best[end] else letter(part[start]))
                end = start
            found.reverse()
            yield b"".join(found)
            before = part

    def _letter(self, letter: str) -> bytes:
        """A letter without a piece, in bytes."""
        return np.array([self.bytes[b] for b in letter.encode()], np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text.  The mark itself, which decoding would turn into a space, is written in bytes.
        Parts stay known for the next call; beyond KNOWN_BYTES, only those of the latest texts do."""
        if not self.left:
            self._prepare_search()
        known, find = self.known, self.part.findall
        split = [find(" " + t) if t else [] for t in texts]
        present = set().union(*split)
        new = sorted(present.difference(known))
        coded = list(self.encode_parts(new))
        known.update(zip(new, coded))
        self.known_bytes += PART_BYTES * len(new) + sum(map(len, new)) + sum(map(len, coded))
        if self.known_bytes > KNOWN_BYTES:
            self.known = known = {p: known[p] for p in present}
            self.known_bytes = sum(PART_BYTES + len(p) + len(c) for p, c in known.items())
        out = []
        for parts in split:
            ids = np.frombuffer(b"".join(map(known.__getitem__, parts)), np.int32)
            out.append(self._join_spaces(ids) if len(ids) > 1 else ids)
        return out

    def forget(self) -> None:
        """Frees the parts remembered."""
        self.known, self.known_bytes = {}, 0

    def _join_spaces(self, ids: np.ndarray) -> np.ndarray:
        alone = ids == self.ids[MARK]
        if not (alone[1:] & alone[:-1]).any():
            return ids
        edges = np.flatnonzero(np.diff(np.concatenate([[0], alone, [0]])))
        out, done = [], 0
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            out.append(ids[done:a])
            n = b - a
            for size in self.spaces:
                out.append(np.full(n // size, self.ids[MARK * size], np.int32))
                n %= size
            done = b
        return np.concatenate([*out, ids[done:]])

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; the space in front of the first word goes."""
        return b"".join(map(self.surface.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


@lru_cache(1)
def load(path: str) -> PieceModel:
    return PieceModel(path)


def model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _blocks(texts: pa.Array) -> Iterator[list[str | None]]:
    """Texts in blocks of about CHUNK_CHARS."""
    size = 0

    def block(t: str | None) -> int:
        nonlocal size
        size += len(t or "")
        return size // CHUNK_CHARS

    for _, some in groupby((t.as_py() for t in texts), key=block):
        yield list(some)


def encode_pieces(text: Column, model: str | None = None) -> Column:
    """Piece ids of a text column as an array of ints.

    A null or empty text gives an empty array.  ``model`` is a SentencePiece model file that every executor can
    read (by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names).
    """
    path = model_path(model)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = load(path)
        for texts in batches:
            for block in _blocks(texts):
                ids = own.encode([t or "" for t in block])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
        own.forget()

    return encode(text.cast("string"))


def decode_pieces(ids: Column, model: str | None = None) -> Column:
    """The text of a column of piece ids; an empty or null array gives an empty text."""
    path = model_path(model)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = load(path)
        for arrays in batches:
            yield pa.array([own.decode(a.values.to_numpy()) if a.is_valid else "" for a in arrays], pa.string())

    return decode(ids)
