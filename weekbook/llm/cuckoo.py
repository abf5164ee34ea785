"""A cuckoo filter (Fan et al., 2014) over 64-bit hashes: approximate membership with deletes and no false negatives."""

import numpy as np

from weekbook.llm.batches import splitmix64

_SLOTS_PER_BUCKET = 4
_INITIAL_LOAD_FACTOR = 0.8
_MAX_KICKS = 500


class CuckooFilter:
    """Stores 16-bit fingerprints in four-slot buckets, for a false positive rate of about 1 in 10,000."""

    def __init__(self, serialized: bytes):
        self._table = (
            np.frombuffer(serialized, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def holding(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from the given hashes, sized just large enough to hold them."""
        num_buckets = 1 << max(
            3,
            int(len(hashes) / (_SLOTS_PER_BUCKET * _INITIAL_LOAD_FACTOR)).bit_length(),
        )
        for doublings in range(8):
            cuckoo_filter = cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets << doublings))
            if cuckoo_filter.insert(hashes):
                return cuckoo_filter
        raise ValueError("a cuckoo filter cannot hold this many copies of one hash")

    def __bytes__(self) -> bytes:
        return self._table.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may have been inserted."""
        fingerprints, buckets = self._locate(hashes)
        slots = np.hstack(
            (self._table[buckets], self._table[self._other(buckets, fingerprints)])
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert the hashes. Return False on overflow, after which the filter must be rebuilt from the exact keys."""
        fingerprints, buckets = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                break
            # One fingerprint per bucket takes a free slot or evicts an entry. Evicted and unplaced fingerprints
            # retry in their alternate bucket.
            target_buckets, first_idx = np.unique(buckets, return_index=True)
            is_free = self._table[target_buckets] == 0
            slot = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(target_buckets)),
            )
            fingerprints[first_idx], self._table[target_buckets, slot] = (
                self._table[target_buckets, slot],
                fingerprints[first_idx],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints > 0],
                self._other(buckets, fingerprints)[fingerprints > 0],
            )
        return not len(fingerprints)

    def delete(self, hashes: np.ndarray) -> None:
        """Delete the hashes, each of which must have been inserted."""
        fingerprints, buckets = self._locate(hashes)
        for fingerprint, bucket_pair in zip(
            fingerprints,
            np.column_stack((buckets, self._other(buckets, fingerprints))),
            strict=True,
        ):
            pair_idx, slot = np.argwhere(self._table[bucket_pair] == fingerprint)[0]
            self._table[bucket_pair[pair_idx], slot] = 0

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = hashes.astype(np.uint64)
        fingerprints = (hashes >> np.uint64(32)) % np.uint64(0xFFFF) + np.uint64(1)
        return fingerprints.astype(np.uint16), (
            hashes % np.uint64(len(self._table))
        ).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            splitmix64(fingerprints.astype(np.uint64)) % np.uint64(len(self._table))
        ).astype(np.int64)
