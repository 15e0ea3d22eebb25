"""Pack tokenized documents into training sequences with bounded-space online best-fit bin packing.

The corpus is shuffled into equal-sized buckets, and each task streams one bucket through a fixed
number of open sequences. Each piece goes to the open sequence with the tightest fit. If it fits in
none, a new sequence is opened, and the fullest one is closed to stay within the limit.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starsift.llm.sharding import external_shuffle
from starsift.llm.tokenizing import ID_BYTES, pack_ids, broadcast_encoder
from starsift.llm.workers import Batches, map_batches, iter_text_slices

_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
)


class BestFitPacker:
    """Online best-fit bin packer with at most `max_open` open bins.

    A bitmask tracks free space: bit `n` is set if some open bin has exactly `n` free slots. Both
    the best fit and the fullest bin are found from the lowest set bit of the (shifted) mask.
    """

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._max_open = max_open
        self._free_spaces = 0
        self._bins_by_space: defaultdict[int, list[int]] = defaultdict(list)
        self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin, and return the bin id and the item's offset within it."""
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
            if length < free_space and self._open == self._max_open:
                self._take(_lowest_set_bit(self._free_spaces))
        if length < free_space:
            self._put(free_space - length, bin_id)
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop()

    def _put(self, free_space: int, bin_id: int) -> None:
        self._bins_by_space[free_space].append(bin_id)
        self._free_spaces |= 1 << free_space
        self._open += 1


def pack_documents(
    corpus: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int,
    end_id: int,
    max_open: int = 256,
    bucket_bytes: int = 16 * 2**20,
    seed: int = 42,
) -> DataFrame:
    """Tokenize a corpus and pack it into sequences of at most `capacity` tokens.

    `end_id` is appended to every document. Only documents longer than `capacity` are split, into
    full pieces plus a remainder. Returns one row per piece: `doc_id`, `piece` (zero-based), `start`
    (token offset in the document), `length`, `sequence_id`, `offset` (contiguous from 0 within the
    sequence) and `ids` (little-endian unsigned 32-bit integers). Larger buckets leave fewer
    partially filled sequences; smaller ones increase parallelism.

    Null text is treated as empty and yields one piece containing only `end_id`. A null `doc_id` is
    preserved. Duplicate rows are packed independently. Empty input yields empty output. The result
    depends on the rows and the seed, not on row order or partitioning.
    """
    if capacity < 1 or max_open < 1:
        raise ValueError("capacity and max_open must be at least 1")
    encoder = broadcast_encoder(corpus.sparkSession, tokenizer_path)

    def pack_partition(batches: Batches) -> Batches:
        end_bytes = pack_ids([end_id])
        packers = defaultdict(lambda: BestFitPacker(capacity, max_open))

        def pack_document(
            token_bytes: bytes, bucket: int, doc_id: int | None
        ) -> Iterator[tuple]:
            for piece, ids in enumerate(
                _split_token_ids(token_bytes + end_bytes, capacity)
            ):
                length = len(ids) // ID_BYTES
                bin_id, offset = packers[bucket].place(length)
                yield doc_id, piece, piece * capacity, length, bucket << 32 | bin_id, offset, ids

        for batch in batches:
            key_iters = [iter(batch[name].to_pylist()) for name in ("bucket", "doc_id")]
            for texts in iter_text_slices(batch["text"]):
                rows = chain.from_iterable(
                    map(pack_document, encoder.value.encode(texts), *key_iters)
                )
                yield pa.RecordBatch.from_struct_array(pa.array(rows, _PIECE_TYPE))

    documents = corpus.select("doc_id", "text")
    shuffled = external_shuffle(documents, seed=seed, bucket_bytes=bucket_bytes).records
    return map_batches(
        shuffled.select("bucket", "record.*"),
        pack_partition,
        from_arrow_type(_PIECE_TYPE),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `length`, `ids` and its ordered `pieces`.

    Each entry of `pieces` has an `offset`, `length`, `doc_id` and `piece`, which a trainer needs to
    mask attention across documents. Each aggregation group is bounded by the size of one sequence.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("p")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "p", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
        ).alias("ids"),
        F.transform("p", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _split_token_ids(ids: bytes, capacity: int) -> Iterator[bytes]:
    step = capacity * ID_BYTES
    return (ids[start : start + step] for start in range(0, len(ids), step))


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
