"""Documents of Arrow batches in groups of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# Texts handled together, by their characters.
CHARS_AT_ONCE = 4_000_000


def in_groups(batch: pa.RecordBatch, column: str = "text",
              chars: int = CHARS_AT_ONCE) -> Iterator[tuple[list, list]]:
    """Ids and texts of a batch in groups of about `chars` characters."""
    ids, texts = batch.column("doc_id").to_pylist(), batch.column(column)
    start, held, some = 0, 0, []
    for i, text in enumerate(texts):
        some.append(text.as_py())
        held += len(some[-1] or "")
        if held >= chars:
            yield ids[start:i + 1], some
            start, held, some = i + 1, 0, []
    if some:
        yield ids[start:], some
