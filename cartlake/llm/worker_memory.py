"""What a Python worker keeps from one task to the next.

Spark uses its Python workers again, for later tasks of any operator. One thing worth
keeping, such as a tokenizer with the words it has seen, is held at a time. Operators that
need none of it free it first, so that memory doesn't add up over the stages of a job.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

Held = TypeVar("Held")
_held: dict[Hashable, object] = {}


def hold(key: Hashable, make: Callable[[], Held]) -> Held:
    """What this worker holds under a key, made if missing in place of anything else."""
    if key not in _held:
        release()
        _held[key] = make()
    return _held[key]


def release() -> None:
    """Free what earlier tasks left in this worker."""
    _held.clear()
    pa.default_memory_pool().release_unused()
