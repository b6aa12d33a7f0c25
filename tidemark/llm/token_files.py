"""Token ids of a corpus as flat binary files that readers map into memory.

The ordered corpus is cut into shards.  A shard has two files of little-endian
unsigned integers: ``<name>.tokens`` with the ids of its documents one after
another, in 16 bits if the vocabulary allows it and else in 32, and
``<name>.index`` with a 64-bit (document id, offset) pair for each document, the
offset counting ids within the shard.  A manifest, stored as
a table, names the files; a shard's place in the whole corpus is the sum of the
ids in the shards before it.

Each task writes files of its own name and reports them with its result, so the
files of a lost or repeated attempt are never listed in the manifest.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.llm.byte_bpe import encoder
from tidemark.llm.tables import stored
from tidemark.llm.text import slices
from tidemark.session import scratch_path, table

_MANIFEST = "shard int, path string, id_bytes int, documents long, tokens long"
_EXTENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"
_NO_ID = -(1 << 63)


def _uri(folder: str) -> str:
    """``folder`` as Arrow names it: Hadoop writes local URIs with one slash and has schemes of its own for S3."""
    if "://" not in folder:
        return f"file://{folder.removeprefix('file:')}"
    return re.sub("^s3[an]://", "s3://", folder)


def _filesystem(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(_uri(folder))


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 0) -> DataFrame:
    """Encode every text, end it with ``end_id``, and write the ids in ascending ``doc_id`` order.

    Returns the manifest: shard, path (without suffix), id_bytes (2 or 4),
    documents, tokens and base, the number of ids in all shards before.  A null or empty text has the
    end id alone.  Rows without an id come first; rows that repeat an id follow
    one another in any order.  An empty input gives an empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = encoder(tokenizer_json), end_id.to_bytes(4, "little")
        id_bytes = 2 if max(tokenizer.largest_id, end_id) < 1 << 16 else 4
        shard = TaskContext.get().partitionId()
        files, root = _filesystem(folder)
        name = f"{root}/part-{shard:06d}-{uuid.uuid4().hex[:12]}"
        documents = tokens = 0
        with files.open_output_stream(f"{name}.tokens") as ids_out, files.open_output_stream(f"{name}.index") as index:
            for batch in slices(batches, "text"):
                ids = [i + end for i in tokenizer.encode(batch["text"])]
                lengths = np.array([len(i) // 4 for i in ids], np.int64)
                offsets = tokens + np.concatenate(([0], np.cumsum(lengths)[:-1]))
                doc_ids = batch["doc_id"].fill_null(_NO_ID).to_numpy(zero_copy_only=False)
                index.write(np.stack([doc_ids, offsets], 1).astype("<i8").tobytes())
                ids_out.write(np.frombuffer(b"".join(ids), "<u4").astype(f"<u{id_bytes}").tobytes())
                documents, tokens = documents + len(ids), tokens + int(lengths.sum())
        if documents:
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "path": [name],
                                              "id_bytes": pa.array([id_bytes], pa.int32()),
                                              "documents": [documents], "tokens": [tokens]})

    _make_folder(folder)
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = stored(ordered.mapInArrow(write, _MANIFEST), "token-manifest")
    # One row for each shard: few, however large the corpus is.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _make_folder(folder: str) -> None:
    files, root = _filesystem(folder)
    files.create_dir(root, recursive=True)


def _mapped(files: pafs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's integers: mapped into memory if the file is local, else read."""
    if isinstance(files, pafs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)
    with files.open_input_file(path) as source:
        return np.frombuffer(source.read(), kind)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Each document's place in the corpus, length and crc32 of its ids (as 32-bit integers), read from the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = _filesystem(folder)
        for batch in batches:
            for path, id_bytes, base in zip(*(batch[c].to_pylist() for c in ("path", "id_bytes", "base")), strict=True):
                ids = _mapped(files, f"{path}.tokens", f"<u{id_bytes}")
                doc_ids, starts = _mapped(files, f"{path}.index", "<i8").reshape(-1, 2).T
                ends = np.append(starts[1:], len(ids))
                checksums = [crc32(ids[s:e].astype("<u4")) for s, e in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, mask=doc_ids == _NO_ID),
                    "start": pa.array(starts + base),
                    "n_tokens": pa.array(ends - starts),
                    "ids_crc32": pa.array(checksums, pa.int64())})

    # One task for each shard: with a number given, Spark doesn't merge these few rows into one partition.
    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, _EXTENTS)


def token_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as token files and list what the files hold for each document."""
    folder = scratch_path(spark, "token-files")
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    manifest = write_token_files(table(spark, sf_dir, "documents"), folder, tokenizer)
    return read_token_files(manifest, folder)
