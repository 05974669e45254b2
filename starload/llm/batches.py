"""Process Arrow batches in Python tasks with bounded memory."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from starload.runtime import new_scratch_folder
from starload.sources.files import HadoopFileSystem

Batches = Iterable[pa.RecordBatch]

# Sized so that the arrays built from one slice of text fit in the CPU cache.
SLICE_BYTES = 2 << 20

_distributed_to: set[str] = set()
_distribution_lock = Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors so they can import it without having it installed."""
    sc = spark.sparkContext
    with _distribution_lock:
        if sc.applicationId in _distributed_to:
            return
        package_dir = Path(__file__).parents[1]
        archive = io.BytesIO()
        if package_dir.is_dir():
            with zipfile.ZipFile(archive, "w") as zip_file:
                for source in sorted(package_dir.rglob("*.py")):
                    zip_file.writestr(
                        str(source.relative_to(package_dir.parent)), source.read_bytes()
                    )
            fs = HadoopFileSystem(spark)
            path = (
                f"{new_scratch_folder(spark, 'code')}/starload-{uuid.uuid4().hex}.zip"
            )
            fs.write_bytes(path, archive.getvalue())
            sc.addPyFile(fs.absolute(path))
        _distributed_to.add(sc.applicationId)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `function` to the Arrow batches of each partition."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_texts(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `function` to slices of `df`, each with about `slice_bytes` in its `text` column."""
    return map_batches(df, partial(_map_slices, function, slice_bytes), schema)


def _map_slices(function: Callable, slice_bytes: int, batches: Batches) -> Batches:
    yield from map(function, text_slices(batches, slice_bytes))


def text_slices(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row so each slice has at most `slice_bytes` of `text` before its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        for start, end in runs((np.cumsum(sizes) - sizes) // slice_bytes):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column `key` so that no key spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (pending and pending[-1][key][-1].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch.slice(0, last_key_start)])
            pending = []
        pending.append(batch.slice(last_key_start))
    if pending:
        yield pa.concat_batches(pending)


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end index of each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def range_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `values` at `offsets`, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
