"""Live build logs: chunks to numbered clean lines while they arrive, and warning
groups kept current over those lines.

Lines: chunks of a log are numbered without gaps. The keyed state holds the bytes after
the last LF, the range of chunks taken, the next line number, and chunks that arrived
before their predecessor. Only whole lines leave the state, so a line or an escape
sequence cut between chunks is never emitted in pieces; a repeated chunk is ignored. A
chunk from before the first one taken can't be put in its place any more: its lines are
numbered as they arrive. An end-of-log marker (seq after the last chunk, no data) releases
what waits and the final line that has no LF. Bytes are decoded and cleaned by the
same Spark expressions as the batch job, after the stateful step.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from buildlens.functions import clean_terminal
from buildlens.operators.logs import is_kept_warning, normalize_warning

RAW_LINE_SCHEMA = "build_id long, attr string, line_no long, raw binary"
LINE_STATE_SCHEMA = ("first_seq long, last_seq long, next_line long, pending binary, "
                     "waiting_seqs array<long>, waiting_data array<binary>")
# Lines leave the keyed step in frames of about this many. A frame costs as much time as hundreds
# of lines, so not every chunk gets its own; a long log gets several, so as not to gather in memory.
FRAME_LINES = 1000


def _split_lines(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    build_id, attr = key
    first, last, next_line, pending, waiting = None, None, 1, b"", {}
    if state.exists:
        first, last, next_line, pending, seqs, data = state.get
        pending, waiting = bytes(pending), dict(zip(seqs, map(bytes, data)))

    lines: list[bytes] = []

    def numbered() -> pd.DataFrame:
        nonlocal lines, next_line
        found, start, lines, next_line = lines, next_line, [], next_line + len(lines)
        return pd.DataFrame({"build_id": build_id, "attr": attr, "line_no": range(start, next_line), "raw": found})

    finished = False
    for batch in batches:
        for seq, data in zip(batch["seq"].tolist(), batch["data"].tolist()):
            if data is None:
                finished = True
            elif first is None or not first <= seq <= last:
                waiting.setdefault(seq, bytes(data))
    for seq in sorted(waiting):
        if first is not None and seq < first:
            late = waiting.pop(seq).split(b"\n")
            lines += late[:-1] if late[-1] == b"" else late
            first = seq if seq == first - 1 else first
        elif first is None or seq == last + 1 or finished:
            first, last = seq if first is None else first, seq
            *pieces, pending = (pending + waiting.pop(seq)).split(b"\n")
            lines += pieces
        else:
            break
        if len(lines) >= FRAME_LINES:
            yield numbered()
    if finished and pending:
        lines.append(pending)
        pending = b""
    if lines:
        yield numbered()
    if first is not None:
        # Kept after the end too: chunks that come later still follow on.
        state.update((first, last, next_line, pending, list(waiting), list(waiting.values())))


def end_markers(chunks: DataFrame) -> DataFrame:
    """One end-of-log marker per log, after its last chunk (what a finished build
    sends when it closes its log)."""
    return chunks.groupBy("build_id", "attr").agg((F.max("seq") + 1).alias("seq")).select(
        "build_id", "attr", "seq", F.lit(None).cast("binary").alias("data"), F.lit(True).alias("end"))


def live_log_lines(chunks: DataFrame) -> DataFrame:
    """Streaming numbered clean lines from a stream of (build_id, attr, seq, data, end)
    rows; end marks the end of a log."""
    # The keyed step knows an end marker by its missing data: every further column costs time per log.
    data = F.when(F.col("end"), F.lit(None)).otherwise(F.coalesce("data", F.raise_error(F.lit("a log chunk has no data"))))
    raw = chunks.select("build_id", "attr", "seq", data.alias("data")).groupBy("build_id", "attr").applyInPandasWithState(
        _split_lines, RAW_LINE_SCHEMA, LINE_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    text = F.make_valid_utf8(F.col("raw").cast("string"))
    return raw.select("build_id", "attr", "line_no", clean_terminal(text).alias("line"))


def warning_group_updates(lines: DataFrame) -> DataFrame:
    """Streaming aggregate of warning and error templates per log: count and the line
    where each was first seen. In update mode every micro-batch publishes the groups it
    changed; the cap and the ranking are applied when the groups are read."""
    line = F.col("line")
    # Few lines have a label. A plain search for one leaves out the others before the pattern, which
    # takes far longer, is tried on them.
    labelled = line.contains("warning:") | line.contains("error:")
    kept = lines.where(labelled & is_kept_warning(line))
    level, message = normalize_warning(line)
    return kept.select("build_id", "attr", "line_no", level.alias("level"), message.alias("message")).groupBy(
        "build_id", "attr", "level", "message").agg(
        F.count(F.lit(1)).alias("count"), F.min("line_no").alias("first_line"))


def current_warning_groups(updates: DataFrame, max_groups: int = 50) -> DataFrame:
    """The current groups from published updates (newest batch per group wins): the
    first max_groups groups of each log by first appearance, errors ranked first."""
    key = ["build_id", "attr", "level", "message"]
    latest = updates.groupBy(*key).agg(F.max_by(F.struct("count", "first_line"), "batch_id").alias("_g")).select(
        *key, "_g.count", "_g.first_line")
    first_seen = Window.partitionBy("build_id", "attr").orderBy("first_line")
    admitted = latest.withColumn("_o", F.row_number().over(first_seen)).where(F.col("_o") <= max_groups)
    display = Window.partitionBy("build_id", "attr").orderBy(F.col("level") != "error", "first_line")
    return admitted.select("build_id", "attr", F.row_number().over(display).alias("rank"), "level", "message",
                           "count")
