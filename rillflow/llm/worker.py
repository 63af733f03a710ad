"""What a Python worker keeps from one task to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """The large object that `make` gave for `key`. A worker serves one job after another, so it
    keeps only the last such object: tables of earlier jobs make way."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]
