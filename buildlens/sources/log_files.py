"""Stored build logs: zstd files, one per job, effect or scheduled run.

The service keeps each log as a sequence of zstd frames (one per flush) under a
logs folder:

    <build id>/<job attribute, percent-encoded>.zst
    <build id>/effects/<effect name, percent-encoded>.zst
    scheduled/<run id>.zst

Spark's text reader decompresses multi-frame zstd. A zstd file cannot be split, so
each file is read by one task from start to end, in order; many files are read in
parallel. Lines are split on LF only (a CR stays in the line, as in the raw log) and
bytes that are not UTF-8 become U+FFFD.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_FILE_COLUMNS = ["kind", "build_id", "run_id", "name", "line_no", "line"]

_SCHEDULED = r"/scheduled/([0-9]+)\.zst$"
_EFFECT = r"/([0-9]+)/effects/([^/]+)\.zst$"
_ATTRIBUTE = r"/([0-9]+)/([^/]+)\.zst$"


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's number in its file, for whole files that come one after the other."""
    path, last = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        files = batch.column(0).dictionary_encode()
        begins = np.diff(files.indices.to_numpy(), prepend=-1) != 0
        row = np.arange(batch.num_rows)
        number = row - np.maximum.accumulate(np.where(begins, row, 0)) + 1
        if batch.column(0)[0].as_py() == path:
            number[np.cumsum(begins) == 1] += last
        path, last = batch.column(0)[-1].as_py(), int(number[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number, pa.int64())], ["_path", "line", "line_no"])


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Numbered lines of every log file under root (the logs folder).

    kind is 'attribute', 'effect' or 'scheduled'; name is the decoded attribute or
    effect name; run_id is set for scheduled runs only. Files outside the layout are
    ignored. Line numbers start at 1 per file; a final line without LF counts.

    Each file is read by one task, in file order, so lines are counted as they pass:
    no line is shuffled or sorted, and a task holds one batch of them at a time.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.zst")
        .option("lineSep", "\n")
        .text(root)
    )
    # file_path is a URI: undo its escaping once to get the file name as stored.
    path = F.url_decode(F.col("_metadata.file_path"))
    rows = raw.select(path.alias("_path"), F.make_valid_utf8(F.col("value")).alias("line"))
    numbered = rows.mapInArrow(_number_lines, "_path string, line string, line_no long")

    def part(pattern: str, idx: int):
        return F.regexp_extract("_path", pattern, idx)

    scheduled, effect = F.col("_path").rlike(_SCHEDULED), F.col("_path").rlike(_EFFECT)
    attribute = F.col("_path").rlike(_ATTRIBUTE)
    kind = (
        F.when(scheduled, "scheduled").when(effect, "effect").when(attribute, "attribute")
    )
    build_id = F.when(effect, part(_EFFECT, 1)).when(attribute, part(_ATTRIBUTE, 1)).cast("long")
    # Names are percent-encoded with nothing left unescaped but letters, digits and
    # '_.-~', so a '+' never stands for a space.
    name = F.url_decode(F.when(effect, part(_EFFECT, 2)).when(attribute, part(_ATTRIBUTE, 2)))
    return numbered.select(
        kind.alias("kind"), build_id.alias("build_id"),
        F.when(scheduled, part(_SCHEDULED, 1)).cast("long").alias("run_id"),
        F.when(~scheduled, name).alias("name"), F.col("line_no").cast("long"), "line",
    ).where(F.col("kind").isNotNull())
