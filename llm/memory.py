"""Memory of Python workers, which outlive the tasks that they run."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable
from typing import Any

import pyarrow as pa

_kept: dict[tuple, Any] = {}


def keep(make: Callable, *args: Any) -> Any:
    """What `make` returns, made once per process and kept from task to task.

    It goes when other work, which has no use for it, gives its memory back.
    """
    if (make, args) not in _kept:
        _kept[make, args] = make(*args)
    return _kept[make, args]


def give_back(kept: bool = True) -> None:
    """Return what freed batches leave behind to the system, where its C library can.

    `kept`: also let go of what earlier tasks kept; tasks that use it themselves say False.
    """
    if kept and _kept:
        _kept.clear()
        gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
