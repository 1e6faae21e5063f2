"""Streaming maintenance of the candle store and of live overlays.

Both jobs consume decoded candle messages per micro-batch with
``foreachBatch`` and keep a small table in versions, one for each batch
(``wickline.streaming.versions``).

* ``start_store_loader``: the field store.  First write wins per key in
  publication order, whichever batch brought it.
  Retention (150 intervals behind each series' newest sample) is applied on
  every version, so the streamed store equals the compaction batch over the
  same messages.
* ``start_upsert``: the live overlay.  Last write wins per window; each
  series keeps its newest 150 windows.  The result equals replaying all
  messages from scratch, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wickline.operators.decode import CANDLE_FIELDS
from wickline.operators.serving import latest_n
from wickline.operators.store import apply_retention, keep_first_write, keep_last_write
from wickline.sources.candle_table import merge_candles
from wickline.streaming.versions import maintain

STORE_COLUMNS = ["symbol", "interval", "window_start", "window_end", *CANDLE_FIELDS,
                 "timestamp", "topic", "offset", "partition"]


def _with_position(candles: DataFrame) -> DataFrame:
    return candles.select(*STORE_COLUMNS)


def store_step(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge the batch into the store by publication order and re-apply retention.

    A message published earlier replaces a stored one even if it arrives in a
    later batch.  Retention only ever drops windows behind a series' newest
    one, and those stay behind it, so applying it per version is the same as
    applying it once at the end.
    """
    both = _with_position(batch) if current is None else current.select(*STORE_COLUMNS).unionByName(
        _with_position(batch))
    return apply_retention(keep_first_write(both, keep=("timestamp", "topic", "partition")).select(*STORE_COLUMNS))


def upsert_step(current: DataFrame | None, batch: DataFrame, keep: int = 150) -> DataFrame:
    """Overlay the batch's messages on the current windows, newest ``keep`` per series."""
    both = _with_position(batch) if current is None else current.select(*STORE_COLUMNS).unionByName(
        _with_position(batch))
    last = keep_last_write(both, keep=("timestamp", "topic", "partition")).select(*STORE_COLUMNS)
    return latest_n(last, ["symbol", "interval"], keep, pos=None)


def start_store_loader(candles: DataFrame, table_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Maintain the first-write field store from a stream of decoded candles."""
    return maintain(candles, table_dir, checkpoint, store_step, available_now, ["interval"])


def start_table_loader(candles: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge decoded candles into the candle table as they arrive; a batch that runs again changes nothing."""
    writer = candles.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _: merge_candles(batch, folder))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_upsert(candles: DataFrame, table_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Maintain the last-write overlay of the newest windows from a candle stream."""
    return maintain(candles, table_dir, checkpoint, upsert_step, available_now, ["interval"])


def store_samples(state: DataFrame) -> DataFrame:
    """The field samples of a stored-candle version."""
    return state.unpivot(["symbol", "interval", "window_start"], CANDLE_FIELDS, "field", "value")


def drop_positions(state: DataFrame) -> DataFrame:
    return state.drop("timestamp", "topic", "offset", "partition")

