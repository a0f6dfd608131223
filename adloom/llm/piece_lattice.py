"""The lattice of vocabulary pieces over a string, and the one path through it that merging takes.

Byte-pair merging of a string gives the only split into pieces in which every
two neighbours, merged on their own, stay as they are. So the pieces form an
automaton: a state is (position, last piece), an arc appends a piece that may
follow the last one. Each prefix of the string has one reachable state, which
dynamic programming finds from the states of shorter prefixes. The result is
exact for every prefix, not only for the whole string.
"""

from __future__ import annotations

from collections.abc import Callable

MAX_CACHED_PAIRS = 400_000
MAX_CACHED_WORDS = 450_000
MAX_CACHED_LENGTH = 64


class WordCache(dict):
    """Bounded table of what was computed for short words; frequent words return soon after it starts anew."""

    def put(self, word: str, value: bytes) -> None:
        if len(word) <= MAX_CACHED_LENGTH:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = value


class PieceLattice:
    """Lattice over strings of symbols.

    ``merge_rank`` gives the priority of merging two neighbouring pieces (lower
    first) or None where they do not merge. ``pieces`` are the strings that
    merging can build; any single symbol is also a piece.
    """

    def __init__(self, pieces: list[str], merge_rank: Callable[[str, str], float | None]):
        self.merge_rank = merge_rank
        self._follows: dict[tuple[str, str], bool] = {}
        lengths: dict[str, set[int]] = {}
        for piece in pieces:
            if len(piece) > 1 and self.merge(piece) == [piece]:
                lengths.setdefault(piece[-2:], set()).add(len(piece))
        self._pieces = {p for p in pieces if len(p) > 1 and len(p) in lengths.get(p[-2:], ())}
        self._lengths = {end: tuple(sorted(found, reverse=True)) for end, found in lengths.items()}

    def merge(self, text: str) -> list[str]:
        """Merge symbols step by step, best pair first, leftmost on ties. Only for short strings."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [(rank, i) for i in range(len(parts) - 1)
                     if (rank := self.merge_rank(parts[i], parts[i + 1])) is not None]
            if not ranks:
                break
            _, i = min(ranks)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def may_follow(self, last: str, piece: str) -> bool:
        known = self._follows.get((last, piece))
        if known is None:
            if len(self._follows) >= MAX_CACHED_PAIRS:
                self._follows.clear()
            known = self._follows[last, piece] = self.merge(last + piece) == [last, piece]
        return known

    def last_pieces(self, text: str) -> list[str]:
        """For each non-empty prefix of ``text``, the last piece of its split."""
        last: list[str] = []
        pieces, lengths, follows, may_follow = self._pieces, self._lengths, self._follows, self.may_follow
        previous = ""
        for end, symbol in enumerate(text, 1):
            # Only one piece can be last, so the likeliest is tried first: the previous one, longer by a symbol.
            piece = previous + symbol
            start = end - len(piece)
            if piece in pieces and (not start or follows.get((last[start - 1], piece)) or may_follow(last[start - 1], piece)):
                last.append(piece)
                previous = piece
                continue
            tried = len(piece)
            for size in lengths.get(text[end - 2:end], ()) if end > 1 else ():
                start = end - size
                if start < 0 or size == tried:
                    continue
                piece = text[start:end]
                if piece in pieces and (not start or follows.get((last[start - 1], piece)) or may_follow(last[start - 1], piece)):
                    break
            else:
                piece = symbol
            last.append(piece)
            previous = piece
        return last

    def prefix_counts(self, text: str) -> list[int]:
        """Number of pieces of every prefix, the empty one included."""
        counts = [0]
        for end, piece in enumerate(self.last_pieces(text), 1):
            counts.append(counts[end - len(piece)] + 1)
        return counts

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``, read back from its last state."""
        last, end, out = self.last_pieces(text), len(text), []
        while end:
            out.append(last[end - 1])
            end -= len(out[-1])
        return out[::-1]
