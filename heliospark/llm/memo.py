"""A bounded memoization cache whose hits are plain dict lookups."""

from __future__ import annotations

from collections.abc import Callable

_MAX_KEY_LENGTH = 256


class MemoCache(dict):
    """Memoizes a function for short string keys, evicting all entries when full."""

    def __init__(self, function: Callable, capacity: int = 600_000):
        super().__init__()
        self._function = function
        self._capacity = capacity

    def __missing__(self, key):
        value = self._function(key)
        if len(key) <= _MAX_KEY_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value
