"""Streaming search for the minimum-cost cuts of a token stream that arrives in batches.

The minimum cost of reaching a position is a sliding-window minimum over earlier positions, which a monotonic queue
yields in constant time. Regardless of later input, the optimal path passes through one of the queued positions. Cuts
shared by all queued paths are therefore final, and can be emitted while the search continues.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

# A path is a linked-list node: [cost + last position, last position, predecessor path].
_Path = list
_TOTAL, _PLACE, _BEFORE = range(3)


def _truncate_path(path: _Path, position: int) -> _Path:
    while path[_PLACE] > position and path[_BEFORE] is not None:
        path = path[_BEFORE]
    return path


class CutSearch:
    """Minimises padding plus cut penalties for sequences of ``length`` tokens. Ties go to the latest cut.

    Candidate paths may never converge, for example when all sentences have the same length. So every ``lookahead``
    tokens, paths that diverged from the best path more than that many tokens ago are pruned. Batch boundaries never
    affect the result.
    """

    def __init__(self, length: int, lookahead: int) -> None:
        self._length = length
        self._lookahead = lookahead
        self._deadline = lookahead
        self._queue: deque[_Path] = deque([[0, 0, None]])

    def extend(self, positions: Iterable[int], penalties: Iterable[int]) -> list[int]:
        """Add candidate cut positions and return the cuts that became final.

        Positions must ascend from 0 in steps of at most ``length``.
        """
        queue, length = self._queue, self._length
        for position, penalty in zip(positions, penalties):
            while queue[0][_PLACE] < position - length:
                queue.popleft()
            predecessor = queue[0]
            total = predecessor[_TOTAL] + length + penalty
            while queue and queue[-1][_TOTAL] >= total:
                queue.pop()
            queue.append([total, position, predecessor])
            if position >= self._deadline:
                self._give_up_rivals(position - self._lookahead)
                self._deadline = position + self._lookahead
        return self._hand_out(self._shared_path())

    def finish(self) -> list[int]:
        """Return the remaining cuts, ending with the last position."""
        return self._hand_out(self._queue[-1])

    def _give_up_rivals(self, position: int) -> None:
        best_prefix = _truncate_path(self._queue[-1], position)
        surviving_paths = [
            path
            for path in self._queue
            if _truncate_path(path, position) is best_prefix
        ]
        self._queue.clear()
        self._queue.extend(surviving_paths)

    def _shared_path(self) -> _Path:
        paths = {path[_PLACE]: path for path in self._queue}
        while len(paths) > 1:
            predecessor = paths.pop(max(paths))[_BEFORE]
            paths[predecessor[_PLACE]] = predecessor
        return paths.popitem()[1]

    @staticmethod
    def _hand_out(final_path: _Path) -> list[int]:
        cuts, path = [], final_path
        while path[_BEFORE] is not None:
            cuts.append(path[_PLACE])
            path = path[_BEFORE]
        final_path[_BEFORE] = None
        return cuts[::-1]
