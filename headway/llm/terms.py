"""Words of many texts at once, as Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per byte of UTF-8 text, whether it belongs to a word; every byte beyond ASCII does.
LETTERS = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
LETTERS_AND_DIGITS = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
# ASCII capitals in lower case; other bytes unchanged.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

# Texts are worked on in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 16 << 20


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most_bytes: int = SLICE_BYTES
           ) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, cut so that the texts of each part stay within ``most_bytes``."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[text].fill_null("")).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def words_of(texts: pa.Array, in_word: np.ndarray) -> tuple[np.ndarray, pa.StringArray]:
    """Every word of the texts in order: the number of its text, and the word with ASCII capitals in lower case.

    A word is a longest run of bytes marked in ``in_word``. Null texts have none.
    """
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_binary())])
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    inside = in_word[data]
    border = np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0))
    starts, ends = np.flatnonzero(border == 1), np.flatnonzero(border == -1)
    # Words of neighbouring texts may touch; they end with their text.
    cuts = bounds[1:-1][np.diff(bounds[1:]) > 0]
    cuts = cuts[cuts > 0]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    if len(cuts):
        starts, ends = (np.sort(np.concatenate([side, cuts])) for side in (starts, ends))
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(LOWER[data[inside]]))
    return np.searchsorted(bounds[1:], starts, side="right"), words


def numbered(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The distinct words, and for each word its number among them."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct integers in order; sorting finds them many times faster than hashing does in ``numpy.unique``."""
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - 1) != 0]
