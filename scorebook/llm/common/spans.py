"""Utilities for merging spans and removing them from text."""

import numpy as np
import pyarrow as pa

from scorebook.llm.common.arrays import merge_spans

SPANS_TYPE = "array<struct<start: int, stop: int>>"
SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

Span = tuple[int, int]


def merge_span_lists(span_lists: pa.ListArray) -> list[list[Span]]:
    """Merge each list of (start, stop) structs into sorted, maximal spans. A null list yields an empty list."""
    spans = span_lists.flatten()
    rows = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0)
    )
    starts = spans.field("start").to_numpy()
    first_indices, stops = merge_spans(starts, spans.field("stop").to_numpy(), rows)
    merged: list[list[Span]] = [[] for _ in range(len(span_lists))]
    for row, start, stop in zip(
        rows[first_indices].tolist(), starts[first_indices].tolist(), stops.tolist()
    ):
        merged[row].append((start, stop))
    return merged


def without(content: bytes, spans: list[Span]) -> bytes:
    """Return ``content`` with the given byte spans removed. Spans must be sorted and disjoint."""
    boundaries = [0, *[offset for span in spans for offset in span], len(content)]
    return b"".join(
        content[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )


def total_length(spans: list[Span]) -> int:
    return sum(stop - start for start, stop in spans)
