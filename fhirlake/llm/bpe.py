"""Byte-pair merges read from a tokenizer's JSON file, and when two tokens can stand side by side."""

from __future__ import annotations

import heapq
import json

import numpy as np


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level tokenizers write for each byte: itself, or the next one from 256 on."""
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in kept]
    return {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(others)}


LETTERS = byte_letters()


def spelled(text: str) -> str:
    """``text`` with a letter for each UTF-8 byte."""
    return text.encode("utf-8", "surrogatepass").decode("latin-1").translate(LETTERS)


class Merges:
    """The merge rules of a byte-level BPE tokenizer; the lowest rank goes first, and the leftmost of equals."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            told = json.load(f)
        model = told["model"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.longest = max(map(len, self.ids))
        size = 1 + max(self.ids.values())
        self.left, self.right, self.rank = np.zeros(size, np.int64), np.zeros(size, np.int64), np.full(size, -1)
        a, b, made = (np.array([self.ids[t] for t in part]) for part in ([p[0] for p in pairs], [p[1] for p in pairs], ["".join(p) for p in pairs]))
        self.left[made], self.right[made], self.rank[made] = a, b, np.arange(len(pairs))
        codes = a * size + b
        order = np.argsort(codes)
        self.size, self.codes, self.ranks = size, codes[order], order
        self.ranked = {(x, y): (r, z) for r, (x, y, z) in enumerate(zip(a.tolist(), b.tolist(), made.tolist(), strict=True))}
        self.halves = self.left.tolist(), self.right.tolist(), self.rank.tolist(), self.ranked
        whole = np.flatnonzero(self.rank >= 0)
        self.own = np.ones(size, bool)
        self.own[whole] = self.side_by_side(self.left[whole], self.right[whole], self.rank[whole])

    def side_by_side(self, a: np.ndarray, b: np.ndarray, joined: np.ndarray | None = None) -> np.ndarray:
        """Whether merging the letters of tokens ``a`` and ``b`` leaves just these two.

        Takes back the merges of both from the latest on.  A pair that meets at
        the seam must not merge before one of the two goes into its own token.
        ``joined`` is the rank at which a and b may merge with each other.
        """
        never = np.iinfo(np.int64).max
        x, y, fits = a.copy(), b.copy(), np.ones(len(a), bool)
        x_until = np.full(len(a), never) if joined is None else joined.copy()
        y_until = np.full(len(a), never) if joined is None else joined - 1
        todo = np.arange(len(a))
        while len(todo):
            p, q = x[todo], y[todo]
            codes = p * self.size + q
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            rank = np.where(self.codes[at] == codes, self.ranks[at], never)
            clash = (rank < x_until[todo]) & (rank <= y_until[todo])
            fits[todo[clash]] = False
            on_x = self.rank[p] > self.rank[q]
            on_y = ~on_x & (self.rank[q] >= 0)
            x_until[todo[on_x]], x[todo[on_x]] = self.rank[p[on_x]], self.right[p[on_x]]
            y_until[todo[on_y]], y[todo[on_y]] = self.rank[q[on_y]], self.left[q[on_y]]
            todo = todo[(on_x | on_y) & ~clash]
        return fits

    def fits(self, x: int, y: int) -> bool:
        """``side_by_side`` for one pair."""
        left, right, rank, ranked = self.halves
        x_until = y_until = self.size * 2
        while True:
            found = ranked.get((x, y))
            if found and found[0] < x_until and found[0] <= y_until:
                return False
            if rank[x] > rank[y]:
                x_until, x = rank[x], right[x]
            elif rank[y] >= 0:
                y_until, y = rank[y], left[y]
            else:
                return True

    def merge(self, letters: list[int]) -> list[int]:
        """The tokens of a word given as single letters, by applying the rules one at a time."""
        tokens: list[int | None] = list(letters)
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        ranked = self.ranked
        queue = [(*ranked[pair], i, *pair) for i, pair in enumerate(zip(letters, letters[1:], strict=False)) if pair in ranked]
        heapq.heapify(queue)
        while queue:
            _, made, i, x, y = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != x or j >= len(tokens) or tokens[j] != y:
                continue
            tokens[i], tokens[j], after[i] = made, None, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
                if (pair := (made, tokens[after[i]])) in ranked:
                    heapq.heappush(queue, (*ranked[pair], i, *pair))
            if before[i] >= 0 and (pair := (tokens[before[i]], made)) in ranked:
                heapq.heappush(queue, (*ranked[pair], before[i], *pair))
        return [t for t in tokens if t is not None]
