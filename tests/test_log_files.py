"""Reading stored zstd log files back as numbered lines, on files written by the test."""

from __future__ import annotations

import os
import urllib.parse

import zstandard

from buildlens.sources.log_files import LOG_FILE_COLUMNS, read_log_files


def _write(path, frames):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    c = zstandard.ZstdCompressor()
    with open(path, "wb") as f:
        for frame in frames:
            f.write(c.compress(frame))


def _lines(data: bytes):
    pieces = data.split(b"\n")
    if pieces and pieces[-1] == b"":
        pieces.pop()
    return [(i + 1, p.decode(errors="replace")) for i, p in enumerate(pieces)]


def test_reads_every_kind_of_log(spark, out_dir):
    root = os.path.join(out_dir, "logs")
    # Made-up logs: frames cut mid-line, CR kept, a byte that is not UTF-8, empty
    # lines, and a final line without LF.
    files = {
        ("attribute", 7, None, "packages.x86_64-linux.hello world+1%/x"): [
            b"first\r\nsec", b"ond \xff byte\n\n", b"no newline at end"],
        ("attribute", 7, None, "checks.lint"): [b"one\n", b"two\n"],
        ("effect", 8, None, "deploy prod"): [b"deploying\n", b"done"],
        ("scheduled", None, 41, None): [b"nightly run\n"],
    }
    for (kind, build, run, name), frames in files.items():
        if kind == "attribute":
            path = os.path.join(root, str(build), urllib.parse.quote(name, safe="") + ".zst")
        elif kind == "effect":
            path = os.path.join(root, str(build), "effects", urllib.parse.quote(name, safe="") + ".zst")
        else:
            path = os.path.join(root, "scheduled", f"{run}.zst")
        _write(path, frames)
    _write(os.path.join(root, "notes", "readme.zst"), [b"not a log\n"])
    with open(os.path.join(root, "7", "stray.txt"), "w") as f:
        f.write("ignored\n")
    df = read_log_files(spark, root)
    assert df.columns == LOG_FILE_COLUMNS
    got = {tuple(r) for r in df.collect()}
    want = {
        (kind, build, run, name, n, line)
        for (kind, build, run, name), frames in files.items()
        for n, line in _lines(b"".join(frames))
    }
    assert got == want


def test_long_log_keeps_order(spark, out_dir):
    root = os.path.join(out_dir, "logs")
    lines = [f"line {i}".encode() for i in range(20000)]
    frames = [b"\n".join(lines[i:i + 700]) + b"\n" for i in range(0, len(lines), 700)]
    _write(os.path.join(root, "3", "big.zst"), frames)
    _write(os.path.join(root, "3", "small.zst"), [b"a\nb\n"])
    got = {(r.name, r.line_no): r.line for r in read_log_files(spark, root).collect()}
    assert len(got) == 20002
    assert all(got[("big", i + 1)] == f"line {i}" for i in range(20000))
    assert got[("small", 2)] == "b"


def test_lines_are_counted_over_batches():
    """A file's count goes on in the next batch, and starts anew with the next file."""
    import pyarrow as pa

    from buildlens.sources.log_files import _number_lines

    batches = [pa.RecordBatch.from_pydict({"_path": list(paths), "line": list(paths)}) for paths in ("aab", "bb", "", "bcc", "c")]
    assert [n for batch in _number_lines(iter(batches)) for n in batch["line_no"].to_pylist()] == [1, 2, 1, 2, 3, 4, 1, 2, 3]
