"""Late records of the hourly stream, checked against a brute-force replay."""

from __future__ import annotations

import json
from meterline.operators.lateness import late_records


def brute_force_late(rows, delay=10, width=3600):
    """Replay (slot, seconds) rows slot by slot; what a slot brings counts for the watermark from the slot after the next."""
    by_slot: dict[int, list[int]] = {}
    for slot, secs in rows:
        by_slot.setdefault(slot, []).extend([] if secs is None else [secs])
    late, tops = [], []
    for slot in sorted(by_slot):
        if tops[:-1]:
            late.extend((slot, s) for s in by_slot[slot] if s - s % width + width <= max(tops[:-1]) - delay)
        tops.append(max(by_slot[slot], default=float("-inf")))
    return sorted(late)


def test_a_batch_without_any_time_is_a_batch(spark):
    rows = [(0, 100), (1, 3700), (2, None), (3, 300)]
    late = late_records(spark.createDataFrame(rows, "slot int, secs long"), "secs", "slot", 3600, 10).collect()
    assert [(r["slot"], r["secs"]) for r in late] == [(3, 300)] == brute_force_late(rows)
