"""A cuckoo filter: approximate membership with deletion."""

from __future__ import annotations

from array import array
from collections.abc import Iterable

SLOTS = 4
MAX_KICKS = 500
SPREAD = 0x5BD1E995


class CuckooFilter:
    """16-bit fingerprints in buckets of four slots; a key has two possible buckets.

    Keys are digests (bytes of at least 10). A lookup may give a false hit, never
    a false miss. :meth:`insert` returns False when the table overflows; the
    caller then builds a larger one from the keys it has stored.
    """

    def __init__(self, buckets: int, slots: bytes | None = None):
        if buckets < 1 or buckets & (buckets - 1):
            raise ValueError("the number of buckets must be a power of two")
        self.mask = buckets - 1
        self.slots = array("H", slots if slots is not None else bytes(2 * SLOTS * buckets))

    @classmethod
    def of(cls, keys: Iterable[bytes], buckets: int = 16) -> CuckooFilter:
        """A filter that holds all ``keys``, doubled until they fit."""
        keys = list(keys)
        while SLOTS * buckets * 0.9 < len(keys):
            buckets *= 2
        while True:
            built = cls(buckets)
            if all(built.insert(key) for key in keys):
                return built
            buckets *= 2

    def _places(self, key: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(key[8:10], "little") or 1
        first = int.from_bytes(key[:8], "little") & self.mask
        return mark, first, (first ^ (mark * SPREAD)) & self.mask

    def _put(self, mark: int, bucket: int) -> bool:
        for i in range(SLOTS * bucket, SLOTS * bucket + SLOTS):
            if not self.slots[i]:
                self.slots[i] = mark
                return True
        return False

    def insert(self, key: bytes) -> bool:
        mark, first, second = self._places(key)
        if self._put(mark, first) or self._put(mark, second):
            return True
        bucket = second
        for kick in range(MAX_KICKS):
            i = SLOTS * bucket + kick % SLOTS
            mark, self.slots[i] = self.slots[i], mark
            bucket = (bucket ^ (mark * SPREAD)) & self.mask
            if self._put(mark, bucket):
                return True
        return False

    def __contains__(self, key: bytes) -> bool:
        mark, first, second = self._places(key)
        return any(mark in self.slots[SLOTS * b : SLOTS * b + SLOTS] for b in (first, second))

    def delete(self, key: bytes) -> None:
        """Remove one copy of a key known to be stored."""
        mark, first, second = self._places(key)
        for bucket in (first, second):
            for i in range(SLOTS * bucket, SLOTS * bucket + SLOTS):
                if self.slots[i] == mark:
                    self.slots[i] = 0
                    return
        raise KeyError("the key is not stored")
