"""Distributed byte-level BPE tokenization using a global shuffle of distinct words.

Texts are split into pre-tokens ("words") with their positions. Each distinct word in the corpus is
encoded once, its token ids are joined back, and the documents are reassembled by position.

One row per position would make shuffles many times larger than the corpus, with most rows coming
from a few very frequent words. Positions are therefore pre-aggregated: each block of documents is
dictionary-encoded as a list of distinct words plus the word index at each position. Only the word
lists are exploded and shuffled. Positions stay in a bucketed table until the ids are joined back.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    monotonically_increasing_id,
    posexplode,
)

from stargrove.llm.batches import list_array, lengths_to_offsets
from stargrove.llm.byte_pairs import SPLIT_PATTERN, encode_word
from stargrove.llm.documents import utf8_bytes
from stargrove.operators.skew import get_shuffle_partitions
from stargrove.runtime.buckets import materialize_bucketed
from stargrove.runtime.session import session_settings

# A block is flushed after the document that makes it reach any of these limits.
BLOCK_POSITIONS = 2**23
BLOCK_WORDS = 2**19
BLOCK_DOCUMENTS = 2**16

_POSITIONS_PER_BATCH = 2**18
_SMALL_BATCHES_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, lengths array<int>, words array<binary>, positions binary"
)
_BLOCK_FIELDS = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "words": pa.list_(pa.binary()),
        "positions": pa.binary(),
    }
)


def encode_documents(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, encoding each ``pattern`` match separately.

    No special tokens are used. Null or empty texts produce no ids, and long texts are not
    truncated. Rows with a null or duplicate ``doc_id`` are preserved, each with its own token ids.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    return _encode(docs, ranks, pattern, lambda batch: batch, _ENCODED_SCHEMA)


def decode_documents(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``ids`` to bytes, adding or replacing the ``decoded`` column.

    The token lookup table is broadcast and joined to the ids within each task, which preserves
    order without a shuffle. An array that is null or contains a null or unknown id decodes to null.
    """
    token_table = _broadcast_token_table(encoded_df.sparkSession, ranks)

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _join_token_bytes(ids, token_table.value)

    return encoded_df.withColumn("decoded", decode("ids"))


def encode_and_decode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode in the same Python worker, so the ids pass through Arrow only once.

    Also adds ``ids_sha256``, the digest of the ids packed as little-endian 32-bit integers.
    """
    token_table = _broadcast_token_table(docs.sparkSession, ranks)

    def hash_and_decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        packed_ids = (ids.values.to_numpy().astype("<u4") for ids in batch["ids"])
        digests = pa.array([hashlib.sha256(ids).hexdigest() for ids in packed_ids])
        decoded = _join_token_bytes(batch["ids"], token_table.value)
        return batch.append_column("ids_sha256", digests).append_column(
            "decoded", decoded
        )

    schema = f"{_ENCODED_SCHEMA}, ids_sha256 string, decoded binary"
    return _encode(docs, ranks, pattern, hash_and_decode, schema)


def _encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str,
    postprocess: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Encode the documents and apply ``postprocess`` to each output batch."""
    num_buckets = get_shuffle_partitions(docs.sparkSession)
    with session_settings(docs.sparkSession, _SMALL_BATCHES_CONF):
        blocks = materialize_bucketed(
            _build_blocks(docs, pattern), "block", num_buckets
        )
    words = blocks.select("block", posexplode("words").alias("word_no", "word"))
    # A single shuffle serves both to deduplicate the words and to join their ids back.
    words = materialize_bucketed(
        words.repartition(num_buckets, "word"), "word", num_buckets
    )
    id_dtype = np.dtype(np.min_scalar_type(max(ranks.values()))).newbyteorder("<")
    word_lookup = _encode_words(words.select("word").distinct(), ranks, id_dtype)
    encoded_words = words.join(word_lookup.hint("shuffle_hash"), "word")
    block_tokens = encoded_words.select(
        col("block").alias("for_block"), "word_no", "ids"
    )
    # Attach each block's positions only to the row for its first word.
    join_condition = (col("for_block") == col("block")) & (col("word_no") == 0)
    joined = block_tokens.join(
        blocks.drop("words").hint("merge"), join_condition, "left"
    )
    # Spark takes quadratic time to write consecutive null arrays to Arrow.
    joined = joined.withColumns(
        {c: coalesce(c, array()) for c in ("doc_ids", "lengths")}
    )

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(
            postprocess, _reassemble_documents(*_gather_block(batches, id_dtype))
        )
        _release_arrow_memory()

    return joined.groupBy("for_block").applyInArrow(reassemble, schema)


def _broadcast_token_table(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Broadcast:
    columns = {
        "id": pa.array(ranks.values(), pa.int32()),
        "bytes": pa.array(list(ranks)),
    }
    return spark.sparkContext.broadcast(pa.record_batch(columns))


def _join_token_bytes(ids: pa.ListArray, token_table: pa.RecordBatch) -> pa.BinaryArray:
    texts = []
    lengths = ids.value_lengths().fill_null(0).to_numpy()
    for row_slice in _plan_batch_slices(lengths):
        token_indices = pc.index_in(ids[row_slice].flatten(), token_table["id"])
        token_bytes = list_array(
            token_table["bytes"].take(token_indices), lengths[row_slice]
        )
        texts.append(
            pc.if_else(
                ids[row_slice].is_valid(), pc.binary_join(token_bytes, b""), None
            )
        )
    return pa.concat_arrays(texts)


class _Block:
    """Dictionary-encoded documents: their distinct words and the word index at each position."""

    def __init__(self) -> None:
        self.doc_ids = []
        self.documents = []
        self.size = 0
        # Reserve index 0 for the empty word, so even a block of empty texts has a first word.
        self.numbers = defaultdict(count(1).__next__, {"": 0})

    def add(self, doc_id: int | None, words: list[str]) -> None:
        self.doc_ids.append(doc_id)
        self.documents.append(
            np.fromiter(map(self.numbers.__getitem__, words), "<i4", len(words))
        )
        self.size += len(words)

    def is_full(self) -> bool:
        return (
            self.size >= BLOCK_POSITIONS
            or len(self.numbers) >= BLOCK_WORDS
            or len(self.doc_ids) >= BLOCK_DOCUMENTS
        )

    def close(self) -> pa.RecordBatch:
        """Serialize the block to one row. Its Python objects dominate memory, so free them first."""
        words = pa.array(list(self.numbers), pa.binary())
        lengths = list(map(len, self.documents))
        positions = np.concatenate(self.documents)
        del self.numbers, self.documents
        # Give frequent words small indices and split them into byte planes to improve compression.
        frequency_order = np.argsort(
            -np.bincount(positions, minlength=len(words)), kind="stable"
        )
        positions = np.argsort(frequency_order).astype("<i4")[positions]
        byte_planes = positions.view(np.uint8).reshape(-1, 4).T.tobytes()
        columns = [
            [self.doc_ids],
            [lengths],
            list_array(words.take(frequency_order), [len(words)]),
            [pa.compress(byte_planes, "zstd", asbytes=True)],
        ]
        return pa.record_batch(columns, schema=_BLOCK_FIELDS)


def _build_blocks(docs: DataFrame, pattern: str) -> DataFrame:
    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = _Block()
        pretokenize = regex.compile(pattern).findall
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                block.add(
                    doc_id.as_py(), pretokenize(text.as_py().decode(errors="replace"))
                )
                if block.is_full():
                    yield block.close()
                    block = _Block()
        if block.doc_ids:
            yield block.close()
        _release_arrow_memory()

    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must have no capturing groups")
    texts = docs.select(col("doc_id").cast("bigint"), utf8_bytes().alias("text"))
    blocks = texts.mapInArrow(split_into_blocks, _BLOCK_SCHEMA)
    return blocks.withColumn("block", monotonically_increasing_id())


def _encode_words(
    words: DataFrame, ranks: Mapping[bytes, int], id_dtype: np.dtype
) -> DataFrame:
    """Add each word's token ``ids`` as packed bytes, which are much smaller than an array."""
    broadcast_ranks = words.sparkSession.sparkContext.broadcast(dict(ranks))

    @arrow_udf("binary")
    def encode(batch: pa.Array) -> pa.Array:
        token_ranks = broadcast_ranks.value
        ids = (encode_word(word, token_ranks) for word in batch.to_pylist())
        return pa.array(
            [np.array(word_ids, id_dtype).tobytes() for word_ids in ids], pa.binary()
        )

    return words.withColumn("ids", encode("word"))


def _gather_block(
    batches: Iterator[pa.RecordBatch], id_dtype: np.dtype
) -> tuple[pa.Table, pa.ListArray]:
    """Return the row holding a block's positions, and its token ids ordered by word index."""
    table = pa.Table.from_batches(batches)
    packed_ids = table["ids"].take(pc.sort_indices(table["word_no"])).combine_chunks()
    concatenated = pc.binary_join(list_array(packed_ids, [len(packed_ids)]), b"")[0]
    ids = np.frombuffer(concatenated.as_buffer(), id_dtype).astype(np.int32)
    lengths = pc.binary_length(packed_ids).to_numpy() // id_dtype.itemsize
    return table.filter(pc.equal(table["word_no"], 0)), list_array(ids, lengths)


def _reassemble_documents(
    block: pa.Table, ids_by_word: pa.ListArray
) -> Iterator[pa.RecordBatch]:
    """Yield batches of a block's documents, each with its token ids in position order."""
    _release_arrow_memory()
    doc_ids = block["doc_ids"][0].values
    lengths = block["lengths"][0].values.to_numpy()
    doc_offsets = lengths_to_offsets(lengths)
    byte_planes = pa.decompress(
        block["positions"][0].as_buffer(), 4 * int(doc_offsets[-1]), "zstd"
    )
    byte_planes = np.frombuffer(byte_planes, np.uint8).reshape(4, -1)
    for row_slice in _plan_batch_slices(lengths):
        offsets = doc_offsets[row_slice.start : row_slice.stop + 1]
        word_indices = np.frombuffer(
            byte_planes[:, offsets[0] : offsets[-1]].T.tobytes(), "<i4"
        )
        tokens = ids_by_word.take(word_indices)
        ids = pa.ListArray.from_arrays(
            tokens.offsets.take(offsets - offsets[0]), tokens.values
        )
        yield pa.record_batch([doc_ids[row_slice], ids], ["doc_id", "ids"])


def _release_arrow_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def _plan_batch_slices(lengths: np.ndarray) -> list[slice]:
    """Split rows of the given lengths into slices small enough to expand in memory."""
    batch_indices = lengths_to_offsets(lengths)[:-1] // _POSITIONS_PER_BATCH
    boundaries = [
        *np.flatnonzero(np.diff(batch_indices, prepend=-1)).tolist(),
        len(lengths),
    ]
    return list(map(slice, boundaries, boundaries[1:]))
