"""Random-access file storage for a corpus as a single sequence of token ids.

A store is a folder of ``.dac`` files plus a Parquet table, ``index``, that records each file's
``start`` offset in the sequence, ``n_tokens`` and ``n_docs``. The file layout is little-endian:

- header: the 8 magic bytes ``LDWDAC01``, the section count and section byte sizes (64 bits each);
- sections, each padded to a multiple of 8 bytes: the document ids, their null mask (one byte per
  document, 1 if null), the documents' token offsets, and the ``AddressableCodes`` arrays.

Each task attempt writes to unique file names, and a file is committed only once the index lists it,
so readers never see partial output from a lost executor.
"""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledewire.llm.addressable_codes import AddressableCodes
from ledewire.llm.arrays import lengths_to_offsets, unpack
from ledewire.llm.texts import slice_by_bytes, sanitized_text
from ledewire.llm.tokenizing import ID_BYTES, ID_TYPE, Encoder
from ledewire.operators.running import SUM, RunningTotal, with_running
from ledewire.sources import folders
from ledewire.workspace import prepare_lookup, materialize

MAGIC = b"LDWDAC01"
TOKENS_PER_FILE = 2**22
INDEX_SCHEMA = "file string, start long, n_tokens long, n_docs long"
FILES_PER_TASK = 8


class TokenFile(NamedTuple):
    """Contents of a token file. Document ``i`` spans tokens ``offsets[i]:offsets[i + 1]``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    codes: AddressableCodes


def write_token_store(
    docs: DataFrame,
    folder: str,
    encode: Encoder,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize all texts and write their token ids in ascending ``doc_id`` order.

    Null texts are encoded as empty strings. Null ids sort first; rows with duplicate ids are all
    kept, ordered by text hash. Documents are never split across files, so a file may exceed
    ``tokens_per_file``. Executors access ``folder`` through PyArrow file systems. Raises
    ``FileExistsError`` if it already contains a store.
    """
    if folders.exists(docs.sparkSession, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds a token store")
    folders.ensure_folder(docs.sparkSession, folder)
    store_uri = folders.to_uri(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_idx, encoded in enumerate(
            _encode_file_batches(batches, encode, tokens_per_file)
        ):
            ids, offsets = unpack(encoded["ids"], ID_TYPE)
            name = f"tokens-{partition_id:07}-{file_idx:07}-{uuid.uuid4().hex}.dac"
            _write_token_file(
                f"{store_uri}/{name}",
                encoded["doc_id"],
                offsets,
                AddressableCodes.encode(ids),
            )
            entry = {"file": name, "n_tokens": len(ids), "n_docs": len(encoded)}
            yield pa.RecordBatch.from_pylist([entry])

    # Duplicate rows are interchangeable, so range partitioning may split them by source partition.
    source_partition = F.spark_partition_id().alias("origin")
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitized_text(), source_partition
    )
    partitioned = texts.repartitionByRange(*sort_keys)
    files = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, "file string, n_tokens long, n_docs long"
    )
    index = with_running(
        materialize(files), ["file"], start=RunningTotal(SUM, F.col("n_tokens"))
    )
    index.fillna({"start": 0}).write.parquet(f"{folder}/index")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for every stored document."""
    store_uri = folders.to_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            doc_ids, offsets, codes = open_token_file(f"{store_uri}/{entry['file']}")
            buffers = [
                None,
                pa.py_buffer(ID_BYTES * offsets),
                pa.py_buffer(codes.decode()),
            ]
            ids = pa.Array.from_buffers(pa.large_binary(), len(doc_ids), buffers).cast(
                pa.binary()
            )
            columns = [doc_ids, entry["start"] + offsets[:-1], np.diff(offsets), ids]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    index = _read_index(spark, folder)
    n_partitions = max(
        index.count() // FILES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return index.repartition(n_partitions).mapInArrow(read_partition, schema)


def tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Return ``(position, token_id)`` for each row whose ``position`` is in the stored sequence."""
    spark = positions.sparkSession
    store_uri = folders.to_uri(spark, folder)

    def look_up_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_file = None
        for batch in batches:
            for (name, start), group in batch.to_pandas().groupby(["file", "start"])[
                "position"
            ]:
                if name != current_file:
                    current_file = name
                    codes = open_token_file(f"{store_uri}/{name}").codes
                token_ids = codes.take(group.to_numpy() - start).astype(np.int64)
                yield pa.record_batch(
                    {"position": group.to_numpy(), "token_id": token_ids}
                )

    # Bucket the range join to avoid comparing every position with every file.
    position = F.col("position")
    start = F.col("start")
    end = F.col("start") + F.col("n_tokens")
    buckets = F.sequence(
        F.floor(start / TOKENS_PER_FILE), F.floor(end / TOKENS_PER_FILE)
    )
    files = prepare_lookup(
        _read_index(spark, folder).withColumn("stretch", F.explode(buckets))
    )
    return (
        positions.select(position.cast("long"))
        .withColumn("stretch", F.floor(position / TOKENS_PER_FILE))
        .join(files, "stretch")
        .where((start <= position) & (position < end))
        .select("file", "start", "position")
        .hint("rebalance", "file")
        .sortWithinPartitions("file")
        .mapInArrow(look_up_tokens, "position long, token_id long")
    )


def open_token_file(uri: str) -> TokenFile:
    """Open a token file. Local files are memory-mapped, so only accessed pages are read."""
    file_system, path = fs.FileSystem.from_uri(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else file_system.open_input_file(path)
    ) as source:
        content = source.read_buffer()
    if content[: len(MAGIC)].to_pybytes() != MAGIC:
        raise ValueError(f"{uri} is not a token file")
    (n_sections,) = np.frombuffer(content, "<i8", 1, 8)
    sizes = np.frombuffer(content, "<i8", n_sections, 16)
    starts = 16 + sizes.nbytes + lengths_to_offsets(sizes + -sizes % 8)
    doc_ids, null_mask, offsets, *codes = map(
        content.slice, starts.tolist(), sizes.tolist()
    )
    return TokenFile(
        pa.array(np.frombuffer(doc_ids, "<i8"), mask=np.frombuffer(null_mask, bool)),
        np.frombuffer(offsets, "<i8"),
        AddressableCodes.from_sections(codes),
    )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _encode_file_batches(
    batches: Iterator[pa.RecordBatch], encode: Encoder, tokens_per_file: int
) -> Iterator[pa.RecordBatch]:
    """Encode documents and yield one ``(doc_id, ids)`` batch per output file, preserving order."""
    pending = []
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in slice_by_bytes(batch["text"], tokens_per_file):
            pending.append(
                pa.record_batch({"doc_id": doc_ids[: len(texts)], "ids": encode(texts)})
            )
            doc_ids = doc_ids[len(texts) :]
            if (
                sum(chunk["ids"].nbytes for chunk in pending)
                >= ID_BYTES * tokens_per_file
            ):
                file_batch, pending = pa.concat_batches(pending), []
                yield file_batch
    if pending:
        yield pa.concat_batches(pending)


def _write_token_file(
    uri: str, doc_ids: pa.Array, offsets: np.ndarray, codes: AddressableCodes
) -> None:
    sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        offsets.astype("<i8"),
        *codes.sections(),
    ]
    header = np.array([len(sections), *(section.nbytes for section in sections)], "<i8")
    file_system, path = fs.FileSystem.from_uri(uri)
    with file_system.open_output_stream(path, compression=None) as sink:
        sink.write(MAGIC)
        for section in [header, *sections]:
            sink.write(section.tobytes() + bytes(-section.nbytes % 8))
