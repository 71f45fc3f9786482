"""A dictionary that fills itself and stays within a size."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """Results of a function by argument.

    When there are too many, those not asked for since the last time are forgotten.
    """

    def __init__(self, function: Callable, most: int):
        super().__init__()
        self._function = function
        self._most = most
        self._older: dict = {}

    def __missing__(self, key):
        if len(self) >= self._most:
            self._older = dict(self)
            self.clear()
        value = self._older.get(key)
        if value is None:
            value = self._function(key)
        self[key] = value
        return value
