"""Cut the Arrow batches that Spark hands to Python into slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SLICE_CHARS = 1_500_000


def text_slices(batches: Iterator[pa.RecordBatch], max_chars: int = SLICE_CHARS) -> Iterator[tuple[list, list[str]]]:
    """``(ids, texts)`` of a batch's first two columns; a null text is empty.

    A slice ends once it holds ``max_chars`` characters, so memory follows the longest
    text and not the number of rows in a batch.
    """
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc, text in zip(batch.column(0), batch.column(1), strict=True):
            ids.append(doc.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= max_chars:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts
