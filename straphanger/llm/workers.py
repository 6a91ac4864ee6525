"""Run vectorised functions over size-limited blocks of text in the executors' Python workers."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from straphanger.scratch import get_checkpoint_dir
from straphanger.storage import Storage

# Target block size, chosen so that the working arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 18

_shipped_contexts = WeakSet()
_ship_lock = Lock()


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Path | zipfile.Path, prefix: str
) -> None:
    for item in source_dir.iterdir():
        if item.is_dir():
            _add_sources(archive, item, f"{prefix}/{item.name}")
        elif item.name.endswith(".py"):
            archive.writestr(f"{prefix}/{item.name}", item.read_bytes())


def _zip_package(package: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, resources.files(package), package)
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that workers can import it without having it installed."""
    context = spark.sparkContext
    package = __name__.partition(".")[0]
    with _ship_lock:
        if context not in _shipped_contexts:
            storage = Storage(spark)
            path = storage.qualified(
                f"{get_checkpoint_dir(spark)}/{package}-{uuid.uuid4().hex}.zip"
            )
            storage.write_bytes(path, _zip_package(package))
            context.addPyFile(path)
            _shipped_contexts.add(context)


def iter_block_slices(
    values: pa.Array, block_size: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Slice texts or lists into blocks of one value plus up to ``block_size`` bytes or elements."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
    block_starts = np.flatnonzero(np.diff(end_offsets // block_size, prepend=-1))
    return (slice(start, end) for start, end in pairwise([*block_starts, len(values)]))


def make_blockwise_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_size: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Wrap ``func``, which maps a block of texts or lists to one result each, as an Arrow UDF."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block_slice in iter_block_slices(batch, block_size):
                yield func(batch[block_slice])

    ship_package(spark)
    return F.arrow_udf(apply, return_type)
