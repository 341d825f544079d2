"""Token ids stored as bit-packed binary files, in ascending order of ``doc_id``.

Token folder layout::

    data/000007-<attempt>.bin   blocks of ids at the vocabulary's minimum bit width; see ``bit_packing``
    documents/                  Parquet: each document's file, block offset, position and length
    files/                      Parquet: each file's name and bit width, and the number of ids before it

Documents never span blocks, so any document can be fetched with one read at a computed offset. Every
task attempt writes its own file, which becomes part of the dataset only when Spark commits
``documents``: a lost executor leaves at most an orphan file. ``files`` is written last.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.llm.bit_packing import min_bit_width, byte_range, pack, unpack
from tillhouse.llm.columnar import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    iter_text_slices,
)
from tillhouse.llm.text_encoder import TextEncoder
from tillhouse.llm.word_cache import create_worker_cache
from tillhouse.sources.folder import Folder

_DOCUMENTS_SCHEMA = "doc_id long, file int, name string, block_offset long, position long, n_tokens long, start_in_file long"
_FILES_SCHEMA = "file int, name string, bits int, ids_before long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
) -> None:
    """Encode every text, append ``eos_id`` and write the ids to a new token folder, one file per task.

    A null or empty text encodes to just ``eos_id``. Rows with a null ``doc_id`` sort first, and ties
    are ordered by text. The folder must be empty, and on storage that both Spark and PyArrow can
    access, such as HDFS, S3 or a shared mount. For ``by_word`` see :class:`TextEncoder`.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(folder)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    bit_width = min_bit_width(
        max(
            eos_id, *TextEncoder(tokenizer_json, by_word).tokenizer.get_vocab().values()
        )
        + 1
    )
    data_uri = _data_uri(spark, folder)
    worker_cache = create_worker_cache(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            if not worker_cache.value:
                worker_cache.value["encoder"] = TextEncoder(tokenizer_json, by_word)
            yield from _write_file(
                chain([first_batch], batches),
                data_uri,
                worker_cache.value["encoder"],
                eos_id,
                bit_width,
            )

    partitioned = docs.select(col("doc_id").cast("long"), "text").repartitionByRange(
        "doc_id"
    )
    sorted_docs = partitioned.sortWithinPartitions("doc_id", "text")
    sorted_docs.mapInArrow(write_partition, _DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents"
    )

    doc_index = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{folder}/documents")
    files = doc_index.groupBy("file", "name").agg(F.sum("n_tokens").alias("ids"))
    ids_before = F.sum("ids").over(Window.orderBy("file")) - col("ids")
    manifest = files.select(
        "file", "name", lit(bit_width).alias("bits"), ids_before.alias("ids_before")
    )
    manifest.write.parquet(f"{folder}/files")


def _write_file(
    batches: Iterator[pa.RecordBatch],
    data_uri: str,
    encoder: TextEncoder,
    eos_id: int,
    bit_width: int,
) -> Iterator[pa.RecordBatch]:
    """Write one block for each slice of texts, and yield the index entries for its documents."""
    partition_id = TaskContext.get().partitionId()
    name = f"{partition_id:06d}-{uuid.uuid4().hex}.bin"
    filesystem, data_path = FileSystem.from_uri(data_uri)
    filesystem.create_dir(data_path)
    ids_written = 0
    with filesystem.open_output_stream(f"{data_path}/{name}") as file:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][text_slice])
                ids, offsets = np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
                    len(offsets)
                )
                num_docs = len(offsets) - 1
                entries = {
                    "doc_id": batch["doc_id"][text_slice],
                    "file": np.full(num_docs, partition_id, np.int32),
                    "name": pa.repeat(name, num_docs),
                    "block_offset": np.full(num_docs, file.tell(), np.int64),
                    "position": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "start_in_file": ids_written + offsets[:-1],
                }
                file.write(pack(ids, bit_width))
                ids_written += len(ids)
                yield pa.record_batch(entries)


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``n_tokens``, global token offset ``start`` and file location."""
    documents = (
        spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{folder}/documents").drop("name")
    )
    index = documents.join(
        spark.read.schema(_FILES_SCHEMA).parquet(f"{folder}/files"), "file"
    )
    start = (col("ids_before") + col("start_in_file")).alias("start")
    return index.select(
        "doc_id", start, "n_tokens", "file", "name", "bits", "block_offset", "position"
    )


def read_token_files(
    index: DataFrame, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for the documents in ``index``, all or part of :func:`read_token_index`.

    Only the byte ranges of blocks that contain those documents are read. ``ids`` is an array, or with
    ``as_bytes`` a binary of little-endian unsigned 32-bit integers, the format data loaders expect.
    """
    data_uri = _data_uri(index.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, data_path = FileSystem.from_uri(data_uri)
        for batch in batches:
            block_changes = np.diff(batch["file"].to_numpy()) | np.diff(
                batch["block_offset"].to_numpy()
            )
            for start, stop in pairwise(
                [0, *np.flatnonzero(block_changes) + 1, len(batch)]
            ):
                entries = batch[start:stop]
                ids = _read_block(filesystem, data_path, entries)
                offsets = lengths_to_offsets(entries["n_tokens"].to_numpy())
                ids_column = (
                    to_binary_array(ids.view(np.uint8), 4 * offsets).cast(pa.binary())
                    if as_bytes
                    else to_list_array(ids.view(np.int32), offsets)
                )
                yield entries.select(["doc_id", "start"]).append_column(
                    "ids", ids_column
                )

    schema = f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}"
    return (
        index.repartitionByRange("start")
        .sortWithinPartitions("start")
        .mapInArrow(read_partition, schema)
    )


def _read_block(
    filesystem: FileSystem, data_path: str, entries: pa.RecordBatch
) -> np.ndarray:
    """Read and concatenate the token ids of the given documents from a single block."""
    name, bit_width, block_offset = (
        entries[column][0].as_py() for column in ("name", "bits", "block_offset")
    )
    positions = entries["position"].to_numpy()
    lengths = entries["n_tokens"].to_numpy()
    start = int(positions[0])
    count = int(positions[-1] + lengths[-1] - positions[0])
    offset, size = byte_range(start, count, bit_width)
    with filesystem.open_input_file(f"{data_path}/{name}") as file:
        packed = file.read_at(size, block_offset + offset)
    if len(packed) != size:
        raise EOFError(f"{data_path}/{name} is shorter than its index says")
    ids = unpack(packed, start, count, bit_width)
    return np.concatenate(
        [
            ids[pos : pos + length]
            for pos, length in zip(positions - start, lengths, strict=True)
        ]
    )


def _data_uri(spark: SparkSession, folder: str) -> str:
    """Return the data folder's URI for PyArrow, which uses a single scheme for all of Hadoop's S3 connectors."""
    return Folder(spark, f"{folder}/data").uri.replace("s3a://", "s3://", 1)
