"""Store tokenised corpora as entropy-coded files that can be decoded in parallel.

A folder contains ``*.rans`` files and a Parquet ``manifest`` listing each file with the corpus
offset of its first token. File names are randomised and only files in the manifest are read, so
orphan files from failed or speculative tasks are ignored. The file layout is little-endian::

    8 bytes   "SKYRANS1"
    8 + 4     length and CRC-32 of the index
    index     a single-row Arrow file of arrays: the frequency table shared by all blocks; each
              document's id and offsets; each block's checkpoint and the CRC-32 of its ids
    words     the 32-bit words of all blocks, see ``rans``
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import rans
from skyledger.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    from_bytes,
    build_list_array,
    narrowed,
    rebatch,
)
from skyledger.llm.task_files import (
    open_file,
    pack_arrays,
    unpack_arrays,
    write_file_atomically,
)
from skyledger.llm.tasks import Batches, require_empty_folder, map_batches, valid_text
from skyledger.llm.word_tokenizer import worker_tokenizer
from skyledger.operators.joins import explode_range
from skyledger.operators.ordering import running_sums
from skyledger.storage.files import Folder, escape_glob
from skyledger.storage.scratch import materialize_to_parquet

_MAGIC = b"SKYRANS1"
_HEADER = struct.Struct("<8sQI")

_SPLITS_PER_TASK = 8


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    file_tokens: int = 8 << 20,
) -> DataFrame:
    """Tokenise all texts into a new ``folder``, ordered by ``doc_id``, and return its manifest.

    ``tokenizer_file`` is a local ``tokenizers`` definition. ``eos_id`` is appended to every
    document. Files roll over once they reach ``file_tokens`` tokens, which limits task memory.
    Texts are shuffled once, range-partitioned by id, and tokenised in the task that writes them.

    Null texts are treated as empty and produce only ``eos_id``. Texts are not truncated and rows
    are not deduplicated. Null ids sort first, and ties are broken by a hash of the text. Other
    columns are ignored. Empty input produces an empty manifest.
    """
    folder_uri = require_empty_folder(docs.sparkSession, folder).uri
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        writer = _TokenFileWriter(folder_uri, TaskContext.get().partitionId())
        for batch in rebatch(batches, "text", min(SLICE_BYTES, file_tokens)):
            ids, offsets = worker_tokenizer(definition).encode(batch["text"])
            writer.add(
                batch["doc_id"],
                np.insert(ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
            )
            if writer.counts.sum() >= file_tokens:
                yield writer.close_file()
        if writer.counts.any():
            yield writer.close_file()

    input_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = (
        "part long, number long, file string, n_docs long, n_tokens long, n_bytes long"
    )
    files_df = map_batches(
        sorted_df.select("doc_id", valid_text()), write_partition, schema
    )
    manifest_df = running_sums(
        materialize_to_parquet(files_df), ["part", "number"], end=F.col("n_tokens")
    )
    start = (F.col("end") - F.col("n_tokens")).alias("start")
    manifest_df.select("file", start, "n_docs", "n_tokens", "n_bytes").write.parquet(
        f"{folder_uri}/manifest"
    )
    return _read_manifest(docs.sparkSession, folder_uri)


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False, share_tokens: int = 2 << 20
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, one binary value of little-endian unsigned 32-bit
    integers. Files are read in splits of ``share_tokens`` tokens: documents that start in the same
    split are decoded together, reading only the blocks that contain them. A task fails with
    ``CorruptTokensError`` if an index or block is corrupt.
    """
    folder_uri = Folder(spark, folder).uri

    def read_splits(batches: Batches) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            token_file = TokenFile(f"{folder_uri}/{split['file']}")
            token_range = share_tokens * np.array([split["share"], split["share"] + 1])
            start_doc, end_doc = token_file.bounds[:-1].searchsorted(token_range)
            offsets = token_file.bounds[start_doc : end_doc + 1]
            ids = token_file.read(offsets[0], offsets[-1])
            relative_offsets = offsets - offsets[0]
            if packed:
                ids = from_bytes(ids.astype("<u4"), 4 * relative_offsets).cast(
                    pa.binary()
                )
            else:
                ids = build_list_array(ids.astype(np.int32), relative_offsets)
            columns = (
                token_file.doc_ids[start_doc:end_doc],
                split["start"] + offsets[:-1],
                np.diff(offsets),
                ids,
            )
            yield pa.record_batch(
                list(columns), names=["doc_id", "start", "n_tokens", "ids"]
            )

    last_split = F.expr(f"(n_tokens - 1) div {share_tokens}")
    splits_df = _read_manifest(spark, folder_uri).select(
        "file", "start", explode_range(0, last_split).alias("share")
    )
    num_partitions = max(
        splits_df.count() // _SPLITS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(splits_df.repartition(num_partitions), read_splits, schema)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{folder}/manifest"))


class TokenFile:
    """A random-access reader. Document ``doc_ids[i]`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, uri: str):
        self._uri = uri
        with open_file(uri) as source:
            magic, index_size, checksum = _HEADER.unpack(
                source.read(_HEADER.size).ljust(_HEADER.size)
            )
            index_bytes = source.read(min(index_size, source.size()))
        if magic != _MAGIC or zlib.crc32(index_bytes) != checksum:
            raise rans.CorruptTokensError(f"{uri} has no valid index")
        self._index = index = unpack_arrays(index_bytes)
        self._words_at = _HEADER.size + index_size
        self.doc_ids = pa.array(index["doc_ids"], mask=index["lacks_id"].astype(bool))
        self.bounds = index["doc_bounds"]
        frequencies = np.zeros(int(index["ids"][-1]) + 1, np.uint64)
        frequencies[index["ids"]] = index["frequencies"]
        self._table = rans.FrequencyTable(frequencies)

    def read(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids from position ``start`` to ``end`` (exclusive)."""
        start_block = start // rans.BLOCK_TOKENS
        end_block = -(-end // rans.BLOCK_TOKENS)
        offsets = self._index["word_bounds"][start_block : end_block + 1]
        with open_file(self._uri) as source:
            data = source.read_at(
                4 * (offsets[-1] - offsets[0]), self._words_at + 4 * offsets[0]
            )
        blocks = rans.EncodedBlocks(
            words=np.frombuffer(data, "<u4", len(data) // 4),
            bounds=offsets - offsets[0],
            states=self._index["states"].reshape(-1, rans.LANES)[start_block:end_block],
            checksums=self._index["checksums"][start_block:end_block],
        )
        base_offset = start_block * rans.BLOCK_TOKENS
        num_tokens = min(end_block * rans.BLOCK_TOKENS, self.bounds[-1]) - base_offset
        return rans.decode(blocks, num_tokens, self._table)[
            start - base_offset : end - base_offset
        ]


class _TokenFileWriter:
    """Buffers one task's documents and flushes them one file at a time."""

    def __init__(self, folder: str, part: int):
        self.folder = folder
        self.part = part
        self.files = 0
        self.counts = np.zeros(0, np.int64)
        self.held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        counts = np.bincount(ids, minlength=len(self.counts))
        counts[: len(self.counts)] += self.counts
        self.counts = counts
        # Copy doc_ids, since a slice would keep the whole batch and its texts in memory.
        self.held.append((pa.concat_arrays([doc_ids]), narrowed(ids), lengths))

    def close_file(self) -> pa.RecordBatch:
        """Flush the buffered documents to a file and return its manifest row."""
        doc_ids, ids, lengths = zip(*self.held)
        doc_ids = pa.concat_arrays(doc_ids)
        ids = np.concatenate(ids)
        table = rans.FrequencyTable.of(self.counts)
        distinct_ids = np.flatnonzero(self.counts)
        self.held, self.counts, self.files = [], self.counts[:0], self.files + 1
        blocks = rans.encode(ids, table)
        index = pack_arrays(
            {
                "ids": narrowed(distinct_ids),
                "frequencies": narrowed(table.frequencies[distinct_ids]),
                "doc_ids": doc_ids.fill_null(0).to_numpy(),
                "lacks_id": doc_ids.is_null().cast(pa.uint8()).to_numpy(),
                "doc_bounds": lengths_to_offsets(np.concatenate(lengths)),
                "word_bounds": blocks.bounds,
                "states": blocks.states.reshape(-1),
                "checksums": blocks.checksums,
            }
        )
        header = _HEADER.pack(_MAGIC, len(index), zlib.crc32(index))
        file_name = f"{self.part:06d}-{self.files:04d}-{uuid.uuid4().hex}.rans"
        write_file_atomically(
            f"{self.folder}/{file_name}",
            header,
            index,
            blocks.words.astype("<u4", copy=False),
        )
        file_size = len(header) + len(index) + blocks.words.nbytes
        entry = {
            "part": self.part,
            "number": self.files,
            "file": file_name,
            "n_docs": len(doc_ids),
        }
        return pa.RecordBatch.from_pylist(
            [entry | {"n_tokens": len(ids), "n_bytes": file_size}]
        )
