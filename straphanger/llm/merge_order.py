"""Transition constraints that make a Viterbi search reproduce byte-pair encoding (BPE).

BPE starts from characters and repeatedly merges the adjacent pair that forms the highest-scoring
piece, taking the leftmost on ties. A merge crosses the boundary between two pieces in a text if
and only if it does so for that pair in isolation. The BPE segmentation is therefore the only one
in which no adjacent pieces would be merged across their boundary.
"""

from collections.abc import Callable
from functools import cache, partial
from itertools import pairwise
from math import inf

_PAIR_CACHE_SIZE = 1 << 20

# The score of a piece's next merge, and its first and last symbols before that merge.
_MergeStep = tuple[float, str, str]


class PredecessorCache(dict):
    """Lazily computed map from a piece id to whether it may precede a given piece."""

    __slots__ = ("_decide",)

    def __init__(self, predicate: Callable[[bytes], bool]):
        self._decide = predicate

    def __missing__(self, left_id: bytes) -> bool:
        return self.setdefault(left_id, self._decide(left_id))


class MergeOrder:
    """Valid BPE transitions for a vocabulary, given the text and score of each packed piece id."""

    def __init__(self, pieces: dict[bytes, tuple[str, float]]):
        self._texts = {piece_id: text for piece_id, (text, _) in pieces.items()}
        self._scores = dict(pieces.values())
        self._steps = cache(self._steps)
        self._tables: list[PredecessorCache] = []
        self._decisions = 0

    def predecessors(self, piece_id: bytes) -> PredecessorCache:
        """Create a piece's predecessor cache. The combined size of all these caches is bounded."""
        self._tables.append(PredecessorCache(partial(self._decide, piece_id)))
        return self._tables[-1]

    def _decide(self, right_id: bytes, left_id: bytes) -> bool:
        self._decisions += 1
        if self._decisions % _PAIR_CACHE_SIZE == 0:
            for table in self._tables:
                table.clear()
        return self._may_follow(left_id, right_id)

    def _steps(self, piece_id: bytes) -> list[_MergeStep]:
        """Return the merge steps that build a piece, or an empty list if BPE cannot produce it."""
        symbols, steps = list(self._texts[piece_id]), []
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-inf)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == -inf:
                return steps if len(symbols) == 1 else []
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def _may_follow(self, left_id: bytes, right_id: bytes) -> bool:
        """Return whether the model can emit ``right_id`` directly after ``left_id``.

        Unrecognised ids represent a fallback byte or the start of a text, and never merge.
        """
        if right_id not in self._texts:
            return True
        if not self._steps(right_id):
            return False
        if left_id not in self._texts:
            return True
        left_steps = iter(self._steps(left_id))
        right_steps = iter(self._steps(right_id))
        (left_score, _, tail), (right_score, head, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self._scores.get(tail + head, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_score, _, tail = next(left_steps)
            else:
                right_score, head, _ = next(right_steps)
