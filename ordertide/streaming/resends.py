"""Dropping resent messages while they stream in."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.sessions import RESEND_WINDOW_SECONDS, payload_digest
from ..schema import ENVELOPE_FIELDS, ENVELOPE_SCHEMA


def stream_without_resends(source: DataFrame, window_seconds: int = RESEND_WINDOW_SECONDS) -> DataFrame:
    """The messages of a stream but for those that repeat the key and payload of one kept at most a window earlier.

    Within a batch messages count in the order of broker time, partition and offset. The state holds one time for each digest
    of a key and payload, and forgets it when the watermark, a window behind the newest message, has passed the end of its own
    window. Messages older than the watermark are dropped as late; ``operators.sessions.drop_resends`` judges a whole topic without that limit.
    """
    window = window_seconds * 1_000_000

    def keep_first(key: tuple, parts: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(parts)).sort_values(["micros", "partition", "offset"])
        last, kept = (state.get[0] if state.exists else None), []
        for micros in rows["micros"]:
            kept.append(last is None or micros - last > window)
            last = int(micros) if kept[-1] else last
        state.update((last,))
        state.setTimeoutTimestamp(max((last + window) // 1000, state.getCurrentWatermarkMs()) + 1)
        yield rows.loc[kept, ENVELOPE_FIELDS] if len(kept) else rows[ENVELOPE_FIELDS]

    digests = [payload_digest(c).alias(f"{c}_digest") for c in ("key", "value")]
    rows = source.withWatermark("timestamp", f"{window_seconds} seconds").select(*ENVELOPE_FIELDS, F.unix_micros("timestamp").alias("micros"), *digests)
    return rows.groupBy("key_digest", "value_digest").applyInPandasWithState(
        keep_first, ENVELOPE_SCHEMA, "last long", "append", GroupStateTimeout.EventTimeTimeout
    )
