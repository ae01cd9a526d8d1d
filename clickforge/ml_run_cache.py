"""A per-process registry of fitted model runs, so that the jobs reading one run (its
validation summary, AUC curve, predictions and importances) fit the models once."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")
_RUNS: dict[Hashable, object] = {}


def run_cache(key: Hashable, build: Callable[[], T]) -> T:
    if key not in _RUNS:
        _RUNS[key] = build()
    return _RUNS[key]
