"""Monotonically increasing timestamps for load ids and ledger entries."""

from __future__ import annotations

import threading
import time

_lock = threading.Lock()
_last_stamp = 0


def next_timestamp(after: int = 0) -> int:
    """Return the epoch time in microseconds, advanced if needed to exceed `after` and all earlier clock readings."""
    global _last_stamp
    with _lock:
        _last_stamp = max(time.time_ns() // 1000, _last_stamp + 1)
        return max(_last_stamp, after + 1)
