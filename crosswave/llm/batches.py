"""Running numpy code on the Arrow batches of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosswave.tasks import ship_package

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 4 << 20


def map_batches(
    frame: DataFrame, function: Callable[..., Iterable[tuple]], schema: str, *arguments
) -> DataFrame:
    """Apply ``function(batches, *arguments)`` to each partition. It yields tuples of columns that fit ``schema``."""
    ship_package(frame.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def apply(batches: Batches) -> Batches:
        for values in function(
            (batch for batch in batches if batch.num_rows), *arguments
        ):
            yield pa.record_batch(list(values), schema=arrow_schema)

    return frame.mapInArrow(apply, fields)


def iter_chunks(batches: Batches, column: str, size: int = CHUNK_BYTES) -> Batches:
    """Cut batches into slices with about ``size`` bytes in a text or binary column. Rows stay whole."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = run_starts((np.cumsum(lengths) - lengths) // size)
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def records(batches: Batches, column: str) -> Iterator[tuple]:
    """The rows as Python tuples, converted one chunk of the wide ``column`` at a time."""
    for chunk in iter_chunks(batches, column):
        yield from zip(*[values.to_pylist() for values in chunk.columns])


def columns(rows: Iterator[tuple], size: int) -> Iterator[tuple]:
    """The reverse of ``records``: the columns of up to ``size`` rows at a time."""
    while lot := list(islice(rows, size)):
        yield tuple(map(list, zip(*lot)))


def as_bytes(texts: pa.Array) -> pa.Array:
    """Texts as their UTF-8 bytes, with nulls empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def as_strings(texts: pa.Array) -> list[str]:
    """Texts as Python strings, with nulls empty and malformed bytes replaced."""
    return [
        text.decode(errors="replace")
        for text in as_bytes(texts).to_numpy(zero_copy_only=False)
    ]


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the bounds between which each text lies."""
    texts = as_bytes(texts)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every position in the half-open ranges: the number of its range, and the position itself."""
    sizes = ends - starts
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) + (ends - np.cumsum(sizes))[owners]
