"""Redelivery detection as a stream: the latest receipt per recently seen GUID."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = "seq long, guid string, duplicate boolean"
STATE_SCHEMA = "guids array<string>, received array<long>"


def unexpired(latest: dict[str, int], keep_us: int) -> dict[str, int]:
    """The GUIDs received at most keep_us before the newest of them."""
    oldest = max(latest.values()) - keep_us
    return {guid: received for guid, received in latest.items() if received >= oldest}


def _flag(horizon_us: int, lateness_us: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches)).sort_values("seq")
        latest = dict(zip(*state.get)) if state.exists else {}
        flags = []
        for guid, received in zip(rows["guid"].tolist(), rows["_received_us"].tolist()):
            last = latest.get(guid)
            flags.append(last is not None and received - last <= horizon_us)
            latest[guid] = received if last is None else max(last, received)
        latest = unexpired(latest, horizon_us + lateness_us)
        state.update((list(latest), [int(received) for received in latest.values()]))
        yield pd.DataFrame({"seq": rows["seq"].to_numpy(), "guid": rows["guid"].to_numpy(),
                            "duplicate": flags})

    return step


def flag_redeliveries(stream: DataFrame, horizon_seconds: int = 24 * 3600,
                      lateness_seconds: int = 24 * 3600, buckets: int = 1024) -> DataFrame:
    """Streaming form of redelivery detection over a delivery stream in seq order.

    A delivery is a duplicate when its GUID was last received within the horizon before
    it. GUIDs are dealt over `buckets` keyed states, each of which holds the latest
    receipt per GUID and, whenever it takes up deliveries, lets go of those older than
    the horizon and the lateness before its newest. So the state holds about as many
    GUIDs as arrive in that time. No delivery is dropped, however late it comes, but one
    later than the lateness may meet a GUID that is forgotten and then counts as new.
    Empty GUIDs bypass the state and are never duplicates. A checkpoint belongs to the
    number of buckets that it was begun with.
    """
    keyed = (
        stream.where(F.col("guid") != "")
        .select(F.pmod(F.xxhash64("guid"), F.lit(buckets)).alias("bucket"), "seq", "guid",
                F.unix_micros("received_at").alias("_received_us"))
    )
    flagged = keyed.groupBy("bucket").applyInPandasWithState(
        _flag(horizon_seconds * 1_000_000, lateness_seconds * 1_000_000),
        OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    empty = stream.where(F.col("guid") == "").select("seq", "guid", F.lit(False).alias("duplicate"))
    return flagged.unionByName(empty)
