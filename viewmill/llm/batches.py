"""Utilities for processing a task's Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewmill.llm.columns import get_passthrough_columns, column

SLICE_BYTES = 2**21

# Every row counts as at least this many bytes, which also caps the number of rows per slice.
_ROW_BYTES = 512

# Slightly less than four slices, to avoid a tiny fifth slice at the end of each batch.
_BATCH_BYTES = 15 * SLICE_BYTES // 4
_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"

Annotator = Callable[..., Sequence]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def count_true_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array; the inverse of ``byte_view``. Offsets are in elements of ``data``, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into parent row indices and one array per field. Null lists are treated as empty."""
    row_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, *(field.to_numpy() for field in lists.flatten().flatten())


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` of text in the first column. An oversized text gets its own batch."""
    for batch in batches:
        if batch.num_rows:
            lengths = np.diff(byte_view(batch.column(0))[1])
            for row_slice in slice_by_weight(
                np.maximum(lengths, _ROW_BYTES), max_bytes
            ):
                yield batch[row_slice]
        # Arrow and NumPy retain freed memory in separate pools, and neither can reuse the other's.
        pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    key: str,
    weight_func: Callable[[pa.RecordBatch], np.ndarray],
    target_weight: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` into batches of roughly ``target_weight``, without splitting any group."""
    pending = None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        keys = batch[key].to_numpy()
        group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        offsets = np.append(group_starts, len(keys))
        group_slices = slice_by_weight(
            np.add.reduceat(weight_func(batch), group_starts), target_weight
        )
        *complete, pending = (
            batch[int(offsets[group_slice.start]) : int(offsets[group_slice.stop])]
            for group_slice in group_slices
        )
        yield from complete
    if pending is not None:
        yield pending


def map_texts(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` on wide rows, lowering the session's Arrow batch size unless the user has configured it.

    The JVM and Python each buffer a few batches per task, which dominate memory usage at Spark's default size.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_OPTION, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_OPTION, _BATCH_BYTES)
    return df.mapInArrow(func, schema)


def annotate(
    df: DataFrame,
    input_cols: Sequence[Column],
    annotator_factory: Callable[[], Annotator],
    annotation_ddl: str,
    keep: Sequence[str] | Mapping[str, Column],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns, followed by the columns declared in ``annotation_ddl``. Does not shuffle.

    Each non-empty task calls ``annotator_factory`` once. The annotator receives slices of ``input_cols``, the first
    of which must be string or binary, and returns one sequence of values per annotation column. ``keep`` is a list
    of column names or a mapping of names to expressions.
    """
    annotation_schema = StructType.fromDDL(annotation_ddl)
    keep = keep if isinstance(keep, Mapping) else {name: column(name) for name in keep}
    passthrough_cols = [
        keep[name].alias(name)
        for name in get_passthrough_columns(keep, annotation_schema.names)
    ]
    schema = StructType(
        df.select(*passthrough_cols).schema.fields + annotation_schema.fields
    )
    arrow_types = to_arrow_schema(annotation_schema).types
    output_names = schema.names
    num_inputs = len(input_cols)

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        annotator = None
        for batch in split_text_batches(batches, slice_bytes):
            annotator = annotator or annotator_factory()
            results = zip(
                annotator(*batch.columns[:num_inputs]), arrow_types, strict=True
            )
            arrays = [
                (
                    values.cast(dtype)
                    if isinstance(values, pa.Array)
                    else pa.array(values, dtype)
                )
                for values, dtype in results
            ]
            yield pa.record_batch(batch.columns[num_inputs:] + arrays, output_names)

    input_df = df.select(*input_cols, *passthrough_cols)
    return map_texts(
        input_df.toDF(*(f"c{i}" for i in range(len(input_df.columns)))),
        annotate_batches,
        schema,
    )
