"""Order keys for arrival and publication order.

Logs are ordered by ``(timestamp, topic, offset)``.  A struct ordering key
would force ``min_by``/``max_by`` into a sort-based aggregate, so within one
``(topic, partition)`` the order is packed into a single ``decimal(38,0)``:
``timestamp_micros * 10^19 + offset``.  Offsets are non-negative bigints
(< 10^19), so the packing is order-preserving, and decimals keep the
aggregate hash-based.  Across topics the packed key is unpacked again and
compared with the topic name in between (see ``unpack``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_TYPE = "decimal(38,0)"


def _shift() -> Column:
    """10^19 as a decimal: one more than the largest bigint offset."""
    return F.expr("CAST(10000000000000000000 AS DECIMAL(20,0))")


def ts_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def packed_key(ts: Column, offset: Column) -> Column:
    """Order-preserving decimal for ``(timestamp, offset)``."""
    hi = ts_micros(ts).cast("decimal(18,0)") * _shift()
    return (hi + offset.cast("decimal(38,0)")).cast(KEY_TYPE)


def key_micros(key: Column) -> Column:
    return F.floor(key / _shift()).cast("bigint")


def key_offset(key: Column) -> Column:
    return F.pmod(key, _shift()).cast("bigint")


def arrival_struct(key: Column, topic: Column, partition: Column) -> Column:
    """Full ``(timestamp, topic, offset, partition)`` order from a packed key."""
    return F.struct(
        key_micros(key).alias("ts"),
        topic.alias("topic"),
        key_offset(key).alias("offset"),
        partition.alias("partition"),
    )


def arrival_struct_of(ts: Column, topic: Column, offset: Column, partition: Column) -> Column:
    return F.struct(
        ts_micros(ts).alias("ts"),
        topic.alias("topic"),
        offset.alias("offset"),
        partition.alias("partition"),
    )
