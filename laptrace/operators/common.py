"""Small shared pieces: the accepted/rejected pair every validating job returns, and slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame


class Split(NamedTuple):
    """Rows a job accepted, and the rows it rejected with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


SLICE_ROWS = 1000  # messages that a Python task encodes or decodes at once


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in slices of SLICE_ROWS: work on columns needs many times their bytes for a while."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)
