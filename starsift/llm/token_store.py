"""On-disk token id storage, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, while block compression requires decompressing many
documents to read one. A dictionary trained on the corpus's token arrays gives most of the benefit
of block compression while preserving random access. A store has this directory layout:

    dictionary.zstd   the shared dictionary
    part-00000.bin    a header (magic, bytes per id, SHA-256 of the dictionary), then one zstandard
                      frame per document; documents are sorted by ascending id across parts
    index/            Parquet: doc_id, part, offset, bytes, start (in the part) and n_tokens
    parts/            Parquet: part, first_token, dictionary_sha256; written last

Tasks write part files through `pyarrow.fs`, so the directory must be on a file system that both
Spark and Arrow can access: a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.rows import sample_texts
from starsift.llm.tokenizing import pack_ids, broadcast_encoder
from starsift.llm.workers import Batches, map_batches, map_texts, iter_text_slices
from starsift.operators.lookups import broadcast_if_small
from starsift.operators.running_totals import with_preceding_totals
from starsift.session import get_shuffle_partitions
from starsift.sources import files
from starsift.sources.parquet import write_table

_MAGIC = b"TOKZSTD1"
_HEADER = struct.Struct("<8sB32s")
_DICTIONARY_FILENAME = "dictionary.zstd"
_INDEX_COLUMNS = ["doc_id", "part", "offset", "bytes", "start", "n_tokens"]
_INDEX_SCHEMA = ", ".join(f"{name} long" for name in _INDEX_COLUMNS)
_PARTS_SCHEMA = "part long, first_token long, dictionary_sha256 string"

# Maximum dictionary training bytes per sampled document, and the target size of a single read.
_SAMPLE_BYTES = 8192
_READ_BYTES = 2**20


class CorruptStore(ValueError):
    """Raised when a part file does not match the token store's dictionary."""


def write_token_store(
    corpus: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    dictionary_bytes: int = 2**17,
    sample_documents: int = 2000,
    levels: Sequence[int] = (3, 4, 5, 6),
) -> None:
    """Tokenize each text in full, append `end_id`, and write the result to a new store.

    The dictionary is trained on up to 8 KiB from each of at most `sample_documents` documents, and
    the level in `levels` that compresses this sample best is used. The sample only affects the
    compression ratio. One part file is written per shuffle partition.

    Null text is treated as empty and stored as just `end_id`. Null `doc_id`s sort first. Rows with
    duplicate ids are all stored, ordered by text hash. Empty input produces an empty store.
    """
    spark = corpus.sparkSession
    files.require_path_absent(spark, path)
    store_dir = _StoreDirectory(files.qualify_path(spark, path))
    serializer = _TokenSerializer(broadcast_encoder(spark, tokenizer_path), end_id)
    samples = _sample_token_arrays(corpus, serializer, sample_documents)
    dictionary = _train_dictionary(samples, dictionary_bytes)
    level = _choose_compression_level(samples, dictionary, levels)
    store_dir.create(dictionary)
    digest = hashlib.sha256(dictionary)
    header = _HEADER.pack(_MAGIC, serializer.width, digest.digest())

    # The input partition id is a tiebreaker, so identical rows can span range partitions.
    keyed_df = corpus.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
        "text",
    )
    sorted_df = (
        keyed_df.repartitionByRange(
            get_shuffle_partitions(spark), "doc_id", "text_hash", "origin"
        )
        .sortWithinPartitions("doc_id", "text_hash")
        .select(F.spark_partition_id().cast("long").alias("part"), "doc_id", "text")
    )
    entries = map_batches(
        sorted_df,
        lambda batches: _write_part(batches, store_dir, header, serializer, level),
        _INDEX_SCHEMA,
    )
    index = write_table(entries, files.join_path(path, "index"))
    part_sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    parts = with_preceding_totals(
        part_sizes, [], ["part"], {"first_token": "n_tokens"}
    ).select(
        "part", "first_token", F.lit(digest.hexdigest()).alias("dictionary_sha256")
    )
    write_table(parts, files.join_path(path, "parts"))


def read_token_store(
    spark: SparkSession, path: str, where: Column | None = None
) -> DataFrame:
    """Read a store's documents as `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset, and `ids` holds little-endian unsigned 32-bit
    integers. A predicate on `doc_id` is pushed down to the index, so only matching frames are read.
    Reading fails with `CorruptStore` if a part was written with a different dictionary, and with a
    checksum error if a frame is corrupt.
    """
    store_dir = _StoreDirectory(files.qualify_path(spark, path))
    index = spark.read.schema(_INDEX_SCHEMA).parquet(files.join_path(path, "index"))
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(files.join_path(path, "parts"))
    filtered_index = index if where is None else index.filter(where)
    entries = filtered_index.join(
        broadcast_if_small(parts.select("part", "first_token")), "part"
    ).select(
        "doc_id",
        (F.col("first_token") + F.col("start")).alias("start"),
        "part",
        "offset",
        "bytes",
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        entries, lambda batches: _read_frames(batches, store_dir), schema
    )


class _StoreDirectory:
    """Provides access to a store's files through `pyarrow.fs`."""

    def __init__(self, qualified_path: str):
        self._uri = quote(qualified_path, safe=":/@").replace("s3a://", "s3://", 1)

    def locate(self, name: str) -> tuple[pyarrow.fs.FileSystem, str]:
        file_system, root = pyarrow.fs.FileSystem.from_uri(self._uri)
        return file_system, files.join_path(root, name)

    def create(self, dictionary: bytes) -> None:
        file_system, root = self.locate("")
        file_system.create_dir(root)
        with file_system.open_output_stream(
            root + _DICTIONARY_FILENAME, compression=None
        ) as file:
            file.write(dictionary)

    def open(self, name: str) -> pa.NativeFile:
        file_system, path = self.locate(name)
        return file_system.open_input_file(path)

    def dictionary(self) -> zstandard.ZstdCompressionDict:
        with self.open(_DICTIONARY_FILENAME) as file:
            return zstandard.ZstdCompressionDict(file.read())


class _TokenSerializer:
    """Serializes texts as token ids plus the end id, using uint16 if all ids fit, else uint32."""

    def __init__(self, encoder: Broadcast, end_id: int):
        self._encoder = encoder
        self._end = pack_ids([end_id])
        self.width = 2 if max(encoder.value.largest_id, end_id) < 2**16 else 4

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        for ids in chain.from_iterable(
            map(self._encoder.value.encode, iter_text_slices(texts))
        ):
            yield np.frombuffer(ids + self._end, "<u4").astype(
                f"<u{self.width}"
            ).tobytes()


def _sample_token_arrays(
    corpus: DataFrame, serializer: _TokenSerializer, sample_size: int
) -> list[bytes]:
    def serialize_truncated(texts: pa.Array) -> list[bytes]:
        return [ids[:_SAMPLE_BYTES] for ids in serializer(texts)]

    sample = sample_texts(corpus, sample_size).select(
        map_texts("text", serialize_truncated, pa.binary())
    )
    return sorted(sample.toArrow()[0].to_pylist())


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    if sum(map(len, samples)) <= size:
        # Not enough training data, so use the samples as a raw content dictionary.
        return b"".join(samples)
    return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()


def _choose_compression_level(
    samples: list[bytes], dictionary: bytes, levels: Sequence[int]
) -> int:
    """Return the level that compresses the samples best.

    On token arrays, a higher level can compress worse, depending on document length.
    """

    def get_compressed_size(level: int) -> int:
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary)
        )
        return sum(len(compressor.compress(sample)) for sample in samples)

    return min(levels, key=get_compressed_size)


def _write_part(
    batches: Batches,
    store_dir: _StoreDirectory,
    header: bytes,
    serializer: _TokenSerializer,
    level: int,
) -> Batches:
    """Write one partition to a part file and yield its index entries.

    Retries are idempotent: every attempt writes the same bytes to a temporary file, which is
    renamed only once complete.
    """
    first_batch = next(batches, None)
    if first_batch is None:
        return
    compressor = zstandard.ZstdCompressor(
        level=level,
        dict_data=store_dir.dictionary(),
        write_checksum=True,
        write_dict_id=False,
    )
    file_system, path = store_dir.locate(_part_name(first_batch["part"][0].as_py()))
    _, temp_path = store_dir.locate(f"_draft-{uuid.uuid4().hex}")
    byte_offset, token_offset = len(header), 0
    with file_system.open_output_stream(temp_path, buffer_size=_READ_BYTES) as file:
        file.write(header)
        for batch in chain([first_batch], batches):
            entries = []
            for ids in serializer(batch["text"]):
                frame, n_tokens = compressor.compress(ids), len(ids) // serializer.width
                file.write(frame)
                entries.append((byte_offset, len(frame), token_offset, n_tokens))
                byte_offset, token_offset = (
                    byte_offset + len(frame),
                    token_offset + n_tokens,
                )
            columns = [batch["doc_id"], batch["part"], *map(pa.array, zip(*entries))]
            yield pa.record_batch(columns, _INDEX_COLUMNS)
    file_system.move(temp_path, path)


def _read_frames(batches: Batches, store_dir: _StoreDirectory) -> Batches:
    dictionary = store_dir.dictionary()
    expected = (_MAGIC, hashlib.sha256(dictionary.as_bytes()).digest())
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    for entries in chain.from_iterable(map(_group_contiguous_entries, batches)):
        name, sizes = (
            _part_name(entries["part"][0].as_py()),
            entries["bytes"].to_pylist(),
        )
        with store_dir.open(name) as file:
            magic, width, digest = _HEADER.unpack(file.read_at(_HEADER.size, 0))
            frames = pa.BufferReader(
                file.read_at(sum(sizes), entries["offset"][0].as_py())
            )
        if (magic, digest) != expected:
            raise CorruptStore(f"{name} was not written with this store's dictionary")
        ids = [
            np.frombuffer(decompressor.decompress(frames.read(n)), f"<u{width}")
            for n in sizes
        ]
        yield pa.record_batch(
            {
                "doc_id": entries["doc_id"],
                "start": entries["start"],
                "n_tokens": [len(array) for array in ids],
                "ids": [array.astype("<u4").tobytes() for array in ids],
            }
        )


def _group_contiguous_entries(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index entries with contiguous frames so that each group needs only one read."""
    part, offset, size = (
        entries[name].to_numpy() for name in ("part", "offset", "bytes")
    )
    is_boundary = (np.diff(part) != 0) | (np.diff(offset) != size[:-1])
    is_boundary |= np.diff(offset // _READ_BYTES) != 0
    bounds = [0, *(np.flatnonzero(is_boundary) + 1), len(entries)]
    return (entries[start:end] for start, end in zip(bounds, bounds[1:]) if end > start)


def _part_name(part: int) -> str:
    return f"part-{part:05d}.bin"
