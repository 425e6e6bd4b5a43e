"""Helpers for Arrow text UDFs: split Arrow batches into small chunks and tokenize them."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from xxhash import xxh3_64_intdigest

from cardwarden.llm.arrays import lengths_to_offsets, row_indices, row_sums, run_offsets

WHITESPACE = b" \t\n\x0b\x0c\r"

# A kernel's memory usage scales with the chunk size, not the Arrow batch size. Oversized texts are never split.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 2048

# Spark's default batch size is 64 MB, and several copies of a batch are held off-heap at once.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * CHUNK_BYTES


def sanitize_text(column: str = "text") -> Column:
    """Prepare a text column for kernels: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def slice_by_size(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose ``sizes``, excluding the last row, sum to less than ``limit``."""
    boundaries = run_offsets(
        lengths_to_offsets(sizes)[:-1] // limit, np.arange(len(sizes)) // CHUNK_ROWS
    )
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes. ``texts`` must not contain nulls."""
    return np.diff(_byte_offsets(texts.cast(pa.large_binary())))


def chunks(columns: Sequence[pa.Array]) -> Iterator[slice]:
    """Split rows into chunks based on the combined size of their string ``columns``."""
    return slice_by_size(
        sum(
            byte_lengths(column)
            for column in columns
            if column.type in (pa.string(), pa.large_string())
        )
    )


def apply_text_kernel(
    kernel: Callable[..., np.ndarray | pa.Array],
    result_type: str,
    *extra_columns: Column,
) -> Column:
    """Apply ``kernel(texts, *extra_columns)`` to each chunk as an Arrow UDF that returns one value per text."""

    def apply_to_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            kernel(*(column[chunk] for column in columns)) for chunk in chunks(columns)
        ]
        return pa.chunked_array(results).combine_chunks()

    _set_default_arrow_batch_size(SparkSession.active())
    # Kernels are deterministic, but marking the UDF nondeterministic stops Spark from re-evaluating it in filters.
    return arrow_udf(apply_to_chunks, result_type).asNondeterministic()(
        sanitize_text(), *extra_columns
    )


def map_chunks(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map each chunk of ``df`` to a dict of output columns using ``kernel``. Requires a ``text`` column."""
    return aggregate_chunks(df, lambda all_chunks: map(kernel, all_chunks), schema)


def aggregate_chunks(
    df: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Like ``map_chunks``, but ``aggregate_fn`` iterates over a partition's chunks, so it can aggregate across them."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            pa.record_batch,
            aggregate_fn(
                batch[chunk] for batch in batches for chunk in chunks(batch.columns)
            ),
        )

    _set_default_arrow_batch_size(df.sparkSession)
    return df.withColumn("text", sanitize_text()).mapInArrow(process_partition, schema)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column with the same name."""
    name = unique_column_name(df, "fields")
    struct_df = df.withColumn(name, struct)
    return struct_df.withColumns(
        {
            field: struct_df[name][field]
            for field in struct_df.schema[name].dataType.names
        }
    ).drop(name)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    offsets = _byte_offsets(binary)
    return (
        bytes(memoryview(binary.buffers()[2] or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def string_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from a ``data`` buffer and its ``offsets``."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``members``."""
    lookup_table = np.zeros(256, bool)
    lookup_table[list(members)] = True
    return np.frombuffer(data.translate(lookup_table.tobytes()), bool)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the length of each text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), lengths


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across tasks."""
    return np.fromiter(
        map(xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(strings),
    )


class TokenizedTexts:
    """The tokens of a chunk of texts, stored as flat arrays. A token is a maximal run of bytes not in ``separators``.

    ``starts`` and ``ends`` are token positions in ``data``, and ``ids`` index ``vocabulary``, the chunk's distinct
    tokens. ``offsets`` delimits each text's tokens and ``bounds`` its bytes. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        data, self.bounds = to_utf8_buffer(texts)
        self.data = data.lower() if lower else data
        in_token = np.concatenate(
            ([False], ~byte_membership_mask(data, separators), [False])
        )
        prev_in_token = in_token[:-1]
        next_in_token = in_token[1:]
        is_boundary = prev_in_token != next_in_token
        is_boundary[self.bounds] = True
        self.starts = np.flatnonzero(is_boundary & next_in_token)
        self.ends = np.flatnonzero(is_boundary & prev_in_token)
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)
        tokens = string_array(
            self.data.translate(None, separators),
            lengths_to_offsets(self.ends - self.starts),
        )
        encoded = tokens.dictionary_encode()
        self.ids = encoded.indices.to_numpy().astype(np.int64)
        self.vocabulary = encoded.dictionary

    def rows(self) -> np.ndarray:
        """Return the row index of each token."""
        return row_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across chunks."""
        return hash_strings(self.vocabulary)[self.ids]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each text."""
        return row_sums(values, self.offsets)

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text term frequencies as arrays of row indices, token ids and counts, sorted by row."""
        vocab_size = max(len(self.vocabulary), 1)
        pairs, counts = np.unique(
            self.rows() * vocab_size + self.ids, return_counts=True
        )
        return *np.divmod(pairs, vocab_size), counts


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size unless already configured. It must stay set because evaluation is lazy."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _byte_offsets(binary: pa.LargeBinaryArray) -> np.ndarray:
    if not len(binary):
        return np.zeros(1, np.int64)
    return np.frombuffer(
        binary.buffers()[1], np.int64, len(binary) + 1, binary.offset * 8
    )
