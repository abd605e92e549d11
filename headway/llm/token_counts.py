"""Token counts per section of a document, from one encoding of the whole text."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.tables import read_table

# The pattern that goes with the rank files: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern cannot match white space of a million characters, so long runs are encoded apart.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
SECTION = "array<struct<section:int,n_bytes:int,n_tokens:int,n_crossing:int>>"


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file and the length in bytes of each of its tokens."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                                 mergeable_ranks=ranks, special_tokens={})
    return encoding, sizes


def encode_whole(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    """Tokens of a text of any kind and length.

    The pattern makes one piece of a run of white space, except for its last
    character if a word follows.
    """
    parts, at = [], 0
    for run in LONG_SPACE.finditer(text):
        parts.append(encoding.encode_to_numpy(text[at:run.start()], disallowed_special=()))
        at = run.end() - (run.end() < len(text))
        parts.append(np.array(encoding._encode_single_piece(text[run.start():at]), dtype=np.uint32))
    rest = encoding.encode_to_numpy(text[at:], disallowed_special=())
    return np.concatenate([*parts, rest]) if parts else rest


def attribute_tokens(text: str, encoding: tiktoken.Encoding, sizes: np.ndarray) -> np.ndarray:
    """Per line of ``text``: its bytes, its tokens, and those that run on into a later line."""
    tokens = encode_whole(text, encoding)
    last = np.cumsum(sizes[tokens]) - 1
    first = last + 1 - sizes[tokens]
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    ends = np.append(np.flatnonzero(data == 10), len(data))  # a line break belongs to the line it ends
    start_line, end_line = np.searchsorted(ends, first), np.searchsorted(ends, last)
    n_bytes = np.diff(ends, prepend=-1)
    n_bytes[-1] -= 1
    return np.stack([n_bytes, np.bincount(start_line, minlength=len(ends)),
                     np.bincount(start_line[start_line != end_line], minlength=len(ends))])


def section_tokens(text: Column, ranks: str | None = None) -> Column:
    """Column with one entry per section (line) of a text: its number, bytes and tokens.

    The whole text is encoded once. The span of every token is then laid over
    the spans of the sections. A token that crosses a border counts for the
    section that holds its first byte, and is counted there in ``n_crossing``
    too, so the sections of a text add up to the tokens of the whole text.
    Null and empty texts have one section without tokens.
    """
    path = ranks or default_ranks()

    @F.arrow_udf(SECTION)
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding, sizes = load_encoding(path)
        for texts in batches:
            parts = [attribute_tokens(t or "", encoding, sizes) for t in texts.to_pylist()]
            lines = np.array([p.shape[1] for p in parts], dtype=np.int32)
            offsets = np.concatenate([[0], np.cumsum(lines)]).astype(np.int32)
            n_bytes, n_tokens, n_crossing = np.concatenate(parts, axis=1).astype(np.int32)
            section = np.arange(offsets[-1], dtype=np.int32) - np.repeat(offsets[:-1], lines)
            entries = pa.StructArray.from_arrays(
                list(map(pa.array, (section, n_bytes, n_tokens, n_crossing))),
                ["section", "n_bytes", "n_tokens", "n_crossing"])
            yield pa.ListArray.from_arrays(pa.array(offsets), entries)

    return count(text)


def tokens_per_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    docs = read_table(spark, data_dir, "documents")
    return (docs.select("doc_id", section_tokens(F.col("text")).alias("sections"))
            .select("doc_id", F.inline("sections")))
