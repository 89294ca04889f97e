"""What a Python worker keeps between its tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")
_kept: dict[Hashable, object] = {}


def kept(key: Hashable, make: Callable[[], T]) -> T:
    """The object made for ``key``, made on first use.

    A worker serves the tasks of many steps.  It keeps one object only, so what a
    finished step learned doesn't take memory from the next.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]
