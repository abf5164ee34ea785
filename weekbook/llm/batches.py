"""Array utilities for vectorised NumPy processing of text batches on executors.

The texts in a batch are concatenated into one array. ``offsets`` holds the start of each, then the end of the last.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from weekbook.llm.corpus import sanitize_text

SLICE_BYTES = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTES_PER_ROW = 64
_MAX_SHORT_SPAN_BYTES = 64
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_chunks(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_chunks(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``max_bytes`` each, to limit a task's memory usage."""
    return iter_chunks(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, max_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into batches with about ``max_bytes`` of ``text`` each."""
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], max_bytes):
            yield batch[chunk]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    max_bytes: int,
) -> Column:
    """Apply ``func`` as an Arrow UDF to whole texts, ``max_bytes`` at a time. Nulls are passed as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_chunks(texts, max_bytes)]
        )

    return arrow_udf(apply_in_chunks, return_type)(sanitize_text(text))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of contiguous items with the given sizes."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. This is the inverse of ``to_utf8_bytes``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of the texts and their offsets."""
    joined = to_utf8_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of the runs of true values in each text, and each text's offset into those runs."""
    is_boundary = np.zeros(len(mask) + 1, bool)
    is_boundary[offsets] = True
    padded = np.concatenate(([False], mask, [False]))
    starts = np.flatnonzero(padded[1:] & (is_boundary | ~padded[:-1]))
    ends = np.flatnonzero(padded[:-1] & (is_boundary | ~padded[1:]))
    return starts, ends, np.searchsorted(starts, offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Short spans are hashed in vectorised steps of eight bytes."""
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * HASH_MULTIPLIER
    for span in np.flatnonzero(lengths > _MAX_SHORT_SPAN_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    windows = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate((data, np.zeros(8, np.uint8))),
        strides=(1,),
    )
    active = np.flatnonzero(lengths <= _MAX_SHORT_SPAN_BYTES)
    for offset in range(0, _MAX_SHORT_SPAN_BYTES, 8):
        remaining = lengths[active] - offset
        hashes[active] = splitmix64(
            hashes[active]
            ^ (
                windows[starts[active] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        active = active[remaining > 8]
    return hashes
