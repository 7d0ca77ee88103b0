"""State that lives as long as a Python worker: loaded tokenizers and bounded caches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import pyarrow as pa

KEPT_KEYS = 400_000
LONGEST_KEY = 64
SLICE_ROWS = 500


def per_worker(key: str, build: Callable[[], object]):
    """What `build` makes, made once in each Python worker process.

    It is kept on a module of its own: this package's functions travel to the
    workers by value, so their own globals are new in every task.
    """
    kept = sys.modules.setdefault("panelcast_worker_state", ModuleType("panelcast_worker_state")).__dict__
    if key not in kept:
        kept[key] = build()
    return kept[key]


class Remembered(dict):
    """The values of a function by its text argument.

    Memory is bounded: texts beyond `LONGEST_KEY` characters are computed
    anew each time, and a full table starts over (frequent texts return at once).
    """

    def __init__(self, function: Callable[[str], object], limit: int = KEPT_KEYS):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, text: str):
        value = self.function(text)
        if len(text) <= LONGEST_KEY:
            if len(self) >= self.limit:
                self.clear()
            self[text] = value
        return value


def file_bytes(path: str) -> bytes:
    """A vocabulary file's content, read once where the query is built; tasks get it with their function."""
    with open(path, "rb") as file:
        return file.read()


def arrow_batch(schema: pa.Schema, *columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, few at a time, so that a worker holds the results of few texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)
