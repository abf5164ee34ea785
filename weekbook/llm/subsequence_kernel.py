"""A gap-weighted subsequence kernel between sentences and landmark words.

A string's features are its subsequences of four and five characters. At most one character may be skipped between
consecutive characters of a subsequence, and each gap multiplies the weight by ``decay``. This keeps "idxiot" and
"id iot" similar to "idiot".
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from weekbook.llm.batches import (
    sizes_to_offsets,
    iter_chunks,
    offsets_to_parent_indices,
    concat_ranges,
)

# Separator of two characters that never match. Gaps are at most one character, so no subsequence can span it.
BARRIER = "\0\0"

_SHORTEST, _LONGEST = 4, 5
_STEPS = (1, 2)
_POSITIONS_PER_WALK = 1 << 15
_MAX_SPAN = max(_STEPS) * _LONGEST


def extract_subsequences(string: str, decay: float) -> dict[str, float]:
    """Return a mapping from each subsequence feature of a string to its weight."""
    features = defaultdict(float)
    paths = [(character, position, 1.0) for position, character in enumerate(string)]
    for length in range(2, _LONGEST + 1):
        paths = [
            (
                subseq + string[position + step],
                position + step,
                weight * decay ** (step - 1),
            )
            for subseq, position, weight in paths
            for step in _STEPS
            if position + step < len(string)
        ]
        for subseq, _, weight in paths if length >= _SHORTEST else ():
            features[subseq] += weight
    return features


class SubsequenceKernel:
    """Evaluate the kernel against fixed landmarks whose feature vectors are L2-normalised.

    The landmarks' subsequences are stored in a trie. Traversal is vectorised over all start positions of a text.
    """

    def __init__(self, landmarks: Sequence[str], decay: float):
        self.size, self._decay = len(landmarks), decay
        feature_maps = [extract_subsequences(landmark, decay) for landmark in landmarks]
        prefixes = {
            subseq[:length]
            for features in feature_maps
            for subseq in features
            for length in range(1, len(subseq) + 1)
        }
        # Node 0 is the dead state (no match) and node 1 is the root.
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted({"", *prefixes}, key=lambda p: (len(p), p)), 1
            )
        }

        alphabet = sorted(
            {ord(character) for landmark in landmarks for character in landmark}
        )
        self._symbols = np.zeros(max(alphabet, default=0) + 2, np.intp)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._next = np.zeros(
            (1 + sum(len(prefix) < _LONGEST for prefix in nodes), len(alphabet) + 1),
            np.int32,
        )
        for prefix in prefixes:
            self._next[nodes[prefix[:-1]], self._symbols[ord(prefix[-1])]] = nodes[
                prefix
            ]

        norms = [np.linalg.norm(list(features.values())) for features in feature_maps]
        entries = sorted(
            (nodes[subseq], landmark, weight / norms[landmark])
            for landmark, features in enumerate(feature_maps)
            for subseq, weight in features.items()
        )
        self._entries = np.array(
            entries, [("node", np.intp), ("landmark", np.intp), ("weight", float)]
        )
        self._entry_bounds = sizes_to_offsets(
            np.bincount(self._entries["node"], minlength=len(nodes) + 1)
        )

    def matrix(self, strings: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per string and one column per landmark."""
        values = np.zeros((len(strings), self.size), np.float32)
        sizes = np.array([len(string) + len(BARRIER) for string in strings], np.int64)
        for chunk in iter_chunks(sizes, _POSITIONS_PER_WALK):
            code_points = np.frombuffer(
                BARRIER.join([*strings[chunk], ""]).encode("utf-32-le"), "<u4"
            )
            rows = offsets_to_parent_indices(sizes_to_offsets(sizes[chunk]))
            for nodes, weight in self._walk(code_points, len(code_points)):
                matched = np.flatnonzero(nodes)
                starts = self._entry_bounds[nodes[matched]]
                ends = self._entry_bounds[nodes[matched] + 1]
                entries = self._entries.take(concat_ranges(starts, ends - starts))
                flat_indices = (
                    np.repeat(rows[matched], ends - starts) * self.size
                    + entries["landmark"]
                )
                np.add.at(
                    values[chunk].reshape(-1),
                    flat_indices,
                    (weight * entries["weight"]).astype(np.float32),
                )
        return values

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to one weight per subsequence, for use with ``contributions``."""
        weighted = self._entries["weight"] * coefficients[self._entries["landmark"]]
        return np.bincount(
            self._entries["node"], weighted, len(self._entry_bounds) - 1
        ).astype(np.float32)

    def contributions(
        self, code_points: np.ndarray, node_weights: np.ndarray
    ) -> np.ndarray:
        """Return each start position's contribution to ``matrix(strings) @ coefficients``."""
        values = np.zeros(len(code_points), np.float32)
        for start in range(0, len(code_points), _POSITIONS_PER_WALK):
            chunk = values[start : start + _POSITIONS_PER_WALK]
            for nodes, weight in self._walk(
                code_points[start : start + len(chunk) + _MAX_SPAN], len(chunk)
            ):
                chunk += np.float32(weight) * node_weights.take(nodes)
        return values

    def _walk(
        self, code_points: np.ndarray, n_starts: int
    ) -> Iterator[tuple[np.ndarray, float]]:
        """For each gap pattern, yield the nodes reached from the first ``n_starts`` positions and its weight."""
        symbols = np.append(
            self._symbols.take(code_points, mode="clip"), np.zeros(_MAX_SPAN, np.intp)
        )
        width = np.intp(self._next.shape[1])
        stack = [(width, 1, 0)]
        while stack:
            row_starts, length, offset = stack.pop()
            nodes = self._next.take(row_starts + symbols[offset : offset + n_starts])
            if length >= _SHORTEST:
                yield nodes, self._decay ** (offset + 1 - length)
            if length < _LONGEST:
                row_starts = nodes * width
                stack += [(row_starts, length + 1, offset + step) for step in _STEPS]
