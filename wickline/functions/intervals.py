"""Candle interval labels and their lengths.

An interval is written ``<n><unit>`` with unit ``s``, ``m``, ``h`` or ``d``
(``1s``, ``1m``, ``1h``, ``5m``, ``1d``).  Candles are epoch-aligned: a
timestamp ``t`` (epoch milliseconds) falls in the window starting at
``t - (t mod L)``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Milliseconds per interval unit.
UNIT_MS = {"s": 1_000, "m": 60_000, "h": 3_600_000, "d": 86_400_000}

# The three intervals the candle job publishes and the store keeps.
STANDARD_INTERVALS = ("1s", "1m", "1h")

# Store retention: a series keeps this many intervals behind its newest sample.
RETENTION_INTERVALS = 150

_LABEL = re.compile(r"^([1-9][0-9]*)([smhd])$")


def interval_ms(label: str) -> int:
    """Length of an interval label in milliseconds; raises on a bad label."""
    m = _LABEL.match(label or "")
    if not m:
        raise ValueError(f"interval must look like <n>s, <n>m, <n>h or <n>d, got {label!r}")
    return int(m.group(1)) * UNIT_MS[m.group(2)]


def interval_ms_col(label_col: Column, labels=STANDARD_INTERVALS) -> Column:
    """Column expression mapping a label column to its length, null when unknown."""
    pairs = []
    for lab in labels:
        pairs += [F.lit(lab), F.lit(interval_ms(lab)).cast("bigint")]
    return F.try_element_at(F.create_map(*pairs), label_col)


def window_start(ts_ms: Column, length_ms) -> Column:
    """Epoch-aligned window start of a millisecond timestamp (floor semantics)."""
    length = length_ms if isinstance(length_ms, Column) else F.lit(length_ms)
    return ts_ms - F.pmod(ts_ms, length)
