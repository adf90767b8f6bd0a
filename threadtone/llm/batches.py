"""Helpers for processing Arrow batches in Python workers."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def map_values(
    values: Column, func_factory: Callable[[], Callable[[Any], Any]], return_type: str
) -> Column:
    """Apply a function to each of ``values``, returning a column of DDL type ``return_type``.

    ``func_factory`` creates the function once per task, so it can load a model. Values are
    converted to Python objects one at a time to limit memory use on batches of long texts.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array([func(value.as_py()) for value in batch], arrow_type)

    return arrow_udf(apply, spark_type)(values)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``batches`` in order, halving each until it is a single row or fits ``max_bytes``."""
    for batch in batches:
        midpoint = len(batch) // 2
        if midpoint and batch.nbytes > max_bytes:
            yield from split_batches_by_size(
                (batch[:midpoint], batch[midpoint:]), max_bytes
            )
        elif len(batch):
            yield batch
            # Arrow's allocator would otherwise retain the memory freed while processing the batch.
            pa.default_memory_pool().release_unused()


def runs(sorted_values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct value of a sorted integer array with the slice it occupies."""
    if len(sorted_values):
        boundaries = (
            np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1
        ).tolist()
        for start, end in zip([0, *boundaries], [*boundaries, len(sorted_values)]):
            yield int(sorted_values[start]), slice(start, end)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return their starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
    return np.delete(starts, merge_indices + 1), np.delete(ends, merge_indices)


class ArrayCodec:
    """Encodes and decodes numeric arrays as compact binary values for shuffling.

    Values are split into byte planes before compression, so unused high bytes compress away.
    """

    def __init__(self) -> None:
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._decompressor = zstandard.ZstdDecompressor()

    def pack(self, values: np.ndarray, dtype: DTypeLike) -> bytes:
        """Cast ``values`` to ``dtype`` and serialize them to compressed bytes."""
        values = np.ascontiguousarray(values, dtype)
        planes = values.view(np.uint8).reshape(-1, values.itemsize).T
        return self._compressor.compress(np.ascontiguousarray(planes).reshape(-1))

    def unpack(self, packed: pa.Scalar, dtype: DTypeLike) -> np.ndarray:
        """Deserialize an array that was packed as ``dtype``."""
        planes = np.frombuffer(self._decompressor.decompress(packed.as_py()), np.uint8)
        planes = planes.reshape(np.dtype(dtype).itemsize, -1)
        values = np.empty(planes.shape[::-1], np.uint8)
        # Copying one byte plane at a time is several times faster than copying the transpose.
        for byte_index, plane in enumerate(planes):
            values[:, byte_index] = plane
        return values.reshape(-1).view(dtype)

    def pack_columns(self, *columns: np.ndarray) -> bytes:
        """Serialize equal-length non-negative integer columns, each in its smallest dtype."""
        downcast = [
            column.astype(np.min_scalar_type(column.max(initial=0)))
            for column in columns
        ]
        parts = [
            np.array(
                [len(downcast), *(column.itemsize for column in downcast)], np.uint8
            )
        ]
        for column in downcast:
            parts.extend(column.view(np.uint8).reshape(-1, column.itemsize).T)
        return self._compressor.compress(np.concatenate(parts))

    def unpack_columns(self, packed: bytes) -> list[np.ndarray]:
        """Deserialize packed columns as 64-bit integer arrays."""
        data = self._decompressor.decompress(packed)
        columns = []
        widths = data[1 : 1 + data[0]]
        planes = iter(
            np.frombuffer(data, np.uint8)[1 + len(widths) :].reshape(sum(widths), -1)
        )
        for width in widths:
            values = np.stack([next(planes) for _ in range(width)], axis=1)
            columns.append(values.reshape(-1).view(f"u{width}").astype(np.int64))
        return columns
