"""Profile the JSON key paths in a schemaless raw store.

Spark has no expression that traverses JSON of arbitrary depth, so each task computes partial counts for its batches
and Spark sums them. A document has thousands of values but only dozens of paths, so the shuffle is small.
"""

import json
import json.scanner
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

# Objects whose keys are data (team names) rather than field names. Their keys are reported as '*'.
DYNAMIC_KEY_PATHS = {("info", "players")}

_LIST_ITEM = None
_KEY_COUNTS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "json_type": pa.string(),
        "value_count": pa.int64(),
        "document_count": pa.int64(),
    }
)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_json(text: str):
    """Parse a JSON string.

    If it is nested too deeply for the C scanner, retry with the Python scanner and a temporarily raised recursion limit.
    """
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)
    try:
        return decoder.decode(text)
    except RecursionError:
        original_limit = sys.getrecursionlimit()
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    sys.setrecursionlimit(original_limit + 2 * (text.count("[") + text.count("{")))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)


def _count_key_paths(text: str) -> Counter:
    """Count a document's values by (path, type). All values that share a path are visited together."""
    try:
        root = _parse_json(text)
    except ValueError:
        root = None
    path_counts = Counter()
    stack = [((), "", [root])] if isinstance(root, dict) else []
    while stack:
        segments, path, values = stack.pop()
        type_counts = Counter(map(type, values))
        if segments:
            path_counts.update(
                {
                    (path, JSON_TYPES[value_type]): count
                    for value_type, count in type_counts.items()
                }
            )
        if list in type_counts:
            items = [item for value in values if type(value) is list for item in value]
            stack.append(((*segments, _LIST_ITEM), f"{path}[]", items))
        if dict in type_counts:
            children_by_key = defaultdict(list)
            for value in values:
                if type(value) is dict:
                    for key, child in value.items():
                        children_by_key[key].append(child)
            for key, children in children_by_key.items():
                label = (
                    "*"
                    if segments in DYNAMIC_KEY_PATHS
                    else key.encode(errors="replace").decode()
                )
                stack.append(
                    (
                        (*segments, key),
                        f"{path}.{label}" if segments else label,
                        children,
                    )
                )
    return path_counts


def _count_key_paths_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        value_counts, document_counts = Counter(), Counter()
        for text in batch.column("doc"):
            path_counts = _count_key_paths(text.as_py())
            value_counts.update(path_counts)
            document_counts.update(path_counts.keys())
        if value_counts:
            rows = [
                (*key, count, document_counts[key])
                for key, count in value_counts.items()
            ]
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=_KEY_COUNTS_SCHEMA
            )


def document_key_census(raw: DataFrame) -> DataFrame:
    """Return the value count and document count for each key path and JSON type."""
    partial_counts = raw.select("doc").mapInArrow(
        _count_key_paths_in_batches,
        "path string, json_type string, value_count long, document_count long",
    )
    return partial_counts.groupBy("path", "json_type").agg(
        F.sum("value_count").alias("value_count"),
        F.sum("document_count").alias("document_count"),
    )
