"""Store a tokenized corpus as a directory of bit-packed files (see `kernels.packed_ids`), in `doc_id` order.

Each task encodes one `doc_id` range and streams it to a temporary file, which is renamed only once it
is complete. The Parquet table `manifest` lists the files with the offset of their first token. It is
written last, so its presence means the output is complete, regardless of any task failures.

Edge cases:
    - A null or empty text is written as a document containing only the end-of-document id.
    - Duplicate rows are all written. Rows that share a `doc_id` are ordered by text; nulls come first.
    - An empty table gives an empty manifest. Columns other than `doc_id` and `text` are ignored.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright

from txnsieve.llm.kernels.packed_ids import PackedFileReader, bits_for, write_file
from txnsieve.llm.kernels.ragged import RaggedArray, chunk_slices, text_chunk_slices
from txnsieve.llm.tables import get_shuffle_partitions, materialize
from txnsieve.llm.tokenizer import BroadcastTokenizer
from txnsieve.llm.workers import BATCH_BYTES, Batches, map_batches
from txnsieve.operators.running import with_running_aggregates, total
from txnsieve.workspace import Folder, scratch

_IDS_PER_BATCH = 1_000_000


def write_token_files(
    docs: DataFrame, path: str, tokenizer: BroadcastTokenizer, eos_id: int
) -> DataFrame:
    """Encode every text, append `eos_id`, and write the ids to the new directory `path`; return the manifest.

    The manifest has one row per file: `number`, `file`, `n_documents`, `n_tokens` and `start`.
    """
    spark = docs.sparkSession
    output_dir = Folder(spark, path)
    if output_dir.names():
        raise FileExistsError(f"{path} is not empty")
    bits = bits_for(max(tokenizer.encoder().id_count(), eos_id + 1))

    partitioned = docs.select(col("doc_id").cast("long"), "text").repartitionByRange(
        "doc_id"
    )
    file_stats = map_batches(
        partitioned.sortWithinPartitions("doc_id", "text"),
        partial(_write_partition, output_dir.create().uri, tokenizer, eos_id, bits),
        "number long, file string, n_documents long, n_tokens long",
    )
    with scratch(spark, "token-files") as work_dir:
        files = materialize(file_stats, work_dir)
        manifest = with_running_aggregates(
            files,
            order=["number"],
            block=shiftright("number", 16),
            before={"start": total("n_tokens")},
        )
        manifest.write.parquet((output_dir / "manifest").path)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (its token offset in the corpus), `n_tokens` and `token_ids`.

    `token_ids` is an array or, with `as_bytes`, concatenated little-endian unsigned 32-bit integers.
    """
    files = read_manifest(spark, path).select("file", "start")
    return map_batches(
        files.repartition(get_shuffle_partitions(files)),
        partial(_read_files, Folder(spark, path).uri, as_bytes),
        f"doc_id long, start long, n_tokens long, token_ids {'binary' if as_bytes else 'array<long>'}",
    )


@contextmanager
def open_token_file(uri: str) -> Iterator[PackedFileReader]:
    """Open one token file for random access, e.g. from a training loop. No Spark session is required."""
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as file:
        yield PackedFileReader(file)


def _write_partition(
    folder_uri: str,
    tokenizer: BroadcastTokenizer,
    eos_id: int,
    bits: int,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    def encode_documents() -> Iterator[tuple[pa.Array, RaggedArray]]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], BATCH_BYTES):
                ids = tokenizer.encoder().encode(batch["text"][chunk])
                ids_with_eos = RaggedArray.of_lengths(
                    np.insert(ids.values, ids.offsets[1:], eos_id), ids.lengths + 1
                )
                yield batch["doc_id"][chunk], ids_with_eos

    documents = encode_documents()
    if (first_chunk := next(documents, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:08d}.bin"
    fs, output_dir = FileSystem.from_uri(folder_uri)
    temp_path = f"{output_dir}/_{file_name}.{uuid4().hex}"
    with fs.open_output_stream(temp_path) as out:
        n_documents, n_tokens = write_file(out, chain([first_chunk], documents), bits)
    fs.move(temp_path, f"{output_dir}/{file_name}")
    yield pa.record_batch(
        {
            "number": [partition_id],
            "file": [file_name],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def _read_files(
    folder_uri: str, as_bytes: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_token_file(f"{folder_uri}/{entry['file']}") as reader:
            for chunk in chunk_slices(reader.doc_offsets, _IDS_PER_BATCH):
                ids = reader.documents(chunk)
                token_ids = (
                    ids.to_binary().cast(pa.binary())
                    if as_bytes
                    else ids.to_lists().cast(pa.list_(pa.int64()))
                )
                columns = [
                    reader.doc_ids[chunk],
                    entry["start"] + reader.doc_offsets[chunk],
                    ids.lengths,
                    token_ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "token_ids"]
                )
