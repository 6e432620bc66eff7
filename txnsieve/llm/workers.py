"""Helpers for running NumPy code on size-limited Arrow batches in Spark's Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import txnsieve
from txnsieve.llm.kernels.ragged import run_offsets, text_chunk_slices
from txnsieve.workspace import Folder, shared_root

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES = 4 * 1024 * 1024
# Kernels make many passes over the text, so process it in chunks that fit in the CPU cache.
CHUNK_BYTES = 256 * 1024

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per context, and set the Arrow batch size limit if it is unset."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(txnsieve.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    # If the package was imported from an archive, the executors already have that archive.
    if package_dir.is_dir():
        shared_dir = Folder(spark, shared_root(spark))
        archive_name = f"txnsieve-{uuid4().hex}.zip"
        shared_dir.write_file(archive_name, archive.getvalue())
        spark.sparkContext.addPyFile((shared_dir / archive_name).uri)
    _prepared_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls `kernel` on chunks of whole texts and expects one value per text."""
    prepare_workers(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            kernel(texts[chunk_slice])
            for chunk_slice in text_chunk_slices(texts, chunk_bytes)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results) if results else kernel(texts)

    return arrow_udf(apply, return_type)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric `key` so that no key spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = (
            run_offsets(combined[key].to_numpy())[-2] if len(combined) else 0
        )
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from filter(len, pending)
