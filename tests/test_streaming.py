"""Each stream against its batch form, over several micro-batches and a restart."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timezone
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from buildlens.streaming import logs as live_logs


def _split(src: str, folder: str, parts: int) -> None:
    """Copy a table into several files so a stream reads it in several batches."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = max(1, table.num_rows // parts + 1)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _settled(records, outcomes):
    """The rows that a graph search over all records at once gives."""
    rows = {}
    for attr, seq, drv, _ in sorted(records, key=lambda r: r[1]):
        rows.setdefault(attr, (seq, drv))
    needs = {}
    for _, _, drv, needed in records:
        needs.setdefault(drv, set()).update(needed)

    def reached(drv):
        seen, todo = set(), [drv]
        while todo:
            for dep in needs[todo.pop()] & needs.keys() - seen - {drv}:
                seen.add(dep)
                if dep not in outcomes:
                    todo.append(dep)
        return {outcomes[dep] for dep in seen if dep in outcomes}

    def status(drv):
        found = set() if drv in outcomes else reached(drv)
        return "dependency_failed" if found & {"failed", "cached_failure"} else "cancelled" if found else "pending"

    return sorted((attr, seq, drv, status(drv)) for attr, (seq, drv) in rows.items())


def _frames(chunks, key=(1, "x")):
    """The frames in which lines of one log leave the keyed step, and the state it keeps."""
    kept = []
    state = SimpleNamespace(exists=False, update=kept.append)
    batches = iter([pd.DataFrame(chunks, columns=["seq", "data"])])
    return list(live_logs._split_lines(key, batches, state)), kept


def test_lines_of_many_chunks_share_frames():
    # Made-up log of small chunks, each with the end of one line and the start of the next.
    frames, _ = _frames([(i, b"a\nb") for i in range(300)])
    assert [len(f) for f in frames] == [300]
    frames, _ = _frames([(i, b"a\n" * 100) for i in range(50)])
    assert [len(f) for f in frames] == [live_logs.FRAME_LINES] * 5
    assert [n for f in frames for n in f["line_no"]] == list(range(1, 5001))


def test_odd_chunks_keep_their_lines():
    # Made-up chunks: an empty one, one that comes twice, and a log without a name.
    frames, kept = _frames([(1, b"a\nb"), (2, b""), (1, b"a\nb"), (3, b"c\nd")], key=(1, None))
    assert [tuple(r) for f in frames for r in f.itertuples(index=False)] == [(1, None, 1, b"a"), (1, None, 2, b"bc")]
    assert kept == [(1, 3, 3, b"d", [], [])]
    frames, kept = _frames([(1, b"")])
    assert frames == [] and kept == [(1, 1, 1, b"", [], [])]
