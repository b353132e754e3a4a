"""Apply vectorized kernels to a text column in size-bounded slices, and hash words and n-grams."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20

# Maps a slice of the input column to one array or list per output column.
Kernel = Callable[[pa.Array], Sequence]


def whole_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_kernel_columns(
    df: DataFrame, source: Column, kernel: Kernel, schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to ``source``.

    Only ``source`` is sent to Python, and only once, however often the new columns are referenced.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in slice_by_bytes(batch):
                columns = zip(kernel(values), fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    _limit_arrow_batch_size(df.sparkSession)
    result_col = F.arrow_udf(apply_kernel, output_schema)(source)
    return df.drop(*output_schema.names).select("*", F.inline(F.array(result_col)))


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a bounded batch size, for rows that contain full documents."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set, since each batch has several off-heap copies."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def slice_by_bytes(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized value gets its own slice."""
    if len(values) > 1 and values.nbytes > max_bytes:
        yield from slice_by_bytes(values[: len(values) // 2], max_bytes)
        yield from slice_by_bytes(values[len(values) // 2 :], max_bytes)
    elif len(values):
        yield values


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the n + 1 offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. This is the inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert n run lengths to n + 1 cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return a 64-bit hash per word and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    codes = encoded.indices.to_numpy()
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    return hashes[codes[is_word]], np.bincount(text_indices, minlength=len(texts))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each sliding window of ``width`` values, indexed by start position."""
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        windows = mix_bits(windows + hashes[shift : shift + len(windows)])
    return windows


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))
