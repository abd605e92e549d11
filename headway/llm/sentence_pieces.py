"""SentencePiece encoding and decoding of whole texts with a public piece model."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.tables import read_table

MARK = "▁"
# Entries that a process keeps of encoded words, and of steps between pieces.
CACHED_WORDS = 400_000
CACHED_STEPS = 1_000_000
# Texts worked on at a time, which bounds the memory of a task.
BATCH = 200
# A ligature, a wide letter and two spaces, which normalising models replace.
KEPT_AS_IT_IS = "\ufb01n  \uff21"


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceModel:
    """Pieces of a merge-based SentencePiece model and the encoder over word tries.

    Pieces merge in the order of their scores, so a text has exactly one
    encoding, and so has each of its prefixes. The encoding of a prefix is
    known from its last piece alone: it is the only piece that ends there and
    would not have merged with the last piece of the shorter prefix.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.id_of = {model.id_to_piece(i): i for i in every
                      if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        self.rank = {p: -model.get_score(i) for p, i in self.id_of.items()}
        self.starts = {p[:k] for p in self.id_of for k in range(1, len(p) + 1)}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.packed = {p: np.int32(i).tobytes() for p, i in self.id_of.items()}
        self.packed_bytes = [np.int32(i).tobytes() for i in self.byte_ids]
        self.bytes_of = [b""] * len(every)
        for piece, i in self.id_of.items():
            self.bytes_of[i] = piece.replace(MARK, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])
        # Pieces never hold a mark after another character, a line break, or a letter
        # beside another sign (² counts as a sign), so runs of letters and runs of signs can be encoded on their own.
        self.word = re.compile(rf"{MARK}*[^\W\d_²]+|{MARK}*(?:[^\w{MARK}\n]|[\d_²])+|{MARK}+|\n")
        if problem := self._misfit(model):
            raise ValueError(f"{path} cannot be used: {problem}")
        self.last_merge: dict[str, tuple[str, str] | None] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.steps: dict[str, tuple[str, list[str]]] = {}
        self.known: dict[str, bytes] = {}

    def _misfit(self, model: sentencepiece.SentencePieceProcessor) -> str | None:
        """Why the encoder would give other ids than ``model`` does; None if it gives the same."""
        if not all(map(model.is_byte, self.byte_ids)):
            return "it has no pieces for single bytes"
        if any(rank % 1 for rank in self.rank.values()):
            return "its pieces are scored by frequency, not ranked by merges"
        if across := next((p for p in self.id_of if not self.word.fullmatch(p)), None):
            return f"its piece {across!r} reaches across words"
        if model.decode(model.encode(KEPT_AS_IT_IS)) != KEPT_AS_IT_IS:
            return "it changes characters or spaces before encoding"
        return None

    def _merged_from(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge made ``piece``; None for a single character."""
        if piece not in self.last_merge:
            parts = list(piece)
            while len(parts) > 2:
                ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
                k = ranks.index(min(ranks))
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            self.last_merge[piece] = tuple(parts) if len(parts) == 2 else None
        return self.last_merge[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces never merge across their border.

        Undoes the merges beside the border, latest first. If the two parts
        that then meet would have merged earlier, the border cannot last.
        """
        key = (left, right)
        if key not in self.apart:
            bound, ties = np.inf, False
            while True:
                rank = self.rank.get(left + right, np.inf)
                if rank < bound or (ties and rank == bound):
                    apart = False
                    break
                of_left, of_right = self._merged_from(left), self._merged_from(right)
                if not of_left and not of_right:
                    apart = True
                    break
                if of_left and (not of_right or self.rank[left] > self.rank[right]):
                    bound, ties, left = self.rank[left], False, of_left[1]
                else:
                    bound, ties, right = self.rank[right], True, of_right[0]
            self.apart[key] = apart
        return self.apart[key]

    def _pieces_at_end(self, read: str) -> tuple[str, list[str]]:
        """The longest end of ``read`` that starts a piece, and the pieces that ``read`` ends with, longest first."""
        if read not in self.steps:
            ends = [read[k:] for k in range(len(read))]
            self.steps[read] = (next((e for e in ends if e in self.starts), ""), [e for e in ends if e in self.packed])
        return self.steps[read]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Piece ids of each distinct word, packed as 32-bit integers.

        Sorted words are the depth-first walk of their trie. ``table`` holds, for
        every prefix of the current word, its last piece and the part of its end
        that may go on to a longer piece; words that share a prefix reuse its
        part of the table.
        """
        found: dict[str, bytes] = {}
        before, table = "", [("", "")]
        packed, steps, apart = self.packed, self.steps, self.apart
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del table[shared + 1:]
            open_end = table[shared][1]
            for end in range(shared + 1, len(word) + 1):
                read = open_end + word[end - 1]
                open_end, pieces = steps.get(read) or self._pieces_at_end(read)
                for piece in pieces:
                    left = table[end - len(piece)][0]
                    if left not in packed:  # the start of the word, or a character without a piece
                        break
                    lasts = apart.get((left, piece))
                    if self._stay_apart(left, piece) if lasts is None else lasts:
                        break
                else:
                    piece = word[end - 1]
                table.append((piece, open_end))
            before, at, ids = word, len(word), []
            while at:
                piece = table[at][0]
                ids.append(packed.get(piece) or b"".join(self.packed_bytes[b] for b in piece.encode()))
                at -= len(piece)
            found[word] = b"".join(reversed(ids))
        return found

    def encode(self, texts: list[str | None]) -> pa.Array:
        """One list of piece ids per text; an empty text has none, a null text is null."""
        split = [self.word.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        fresh = set().union(*split).difference(self.known)
        if len(self.known) + len(fresh) > CACHED_WORDS:
            self.known.clear()
            if len(self.steps) + len(self.apart) > CACHED_STEPS:
                self.steps.clear()
                self.apart.clear()
            fresh = set().union(*split)
        self.known.update(self.encode_words(fresh))
        packed = [b"".join(map(self.known.__getitem__, words)) for words in split]
        sizes = np.fromiter((len(p) // 4 for p in packed), dtype=np.int32, count=len(packed))
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(packed), dtype=np.int32))
        return pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array([t is None for t in texts]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of piece ids, without the blank that encoding puts in front."""
        out, bytes_of = [], self.bytes_of
        values, offsets = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        for i, known in enumerate(ids.is_valid().to_pylist()):
            part = values[offsets[i]:offsets[i + 1]].tolist()
            text = b"".join(map(bytes_of.__getitem__, part)).decode(errors="replace")
            out.append(text.removeprefix(" ") if known else None)
        return pa.array(out, pa.string())


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    """The model of a file, read once per Python process."""
    return PieceModel(path)


def _in_parts(work: Callable[[pa.Array], pa.Array], rows: pa.Array) -> pa.Array:
    """The result of ``work`` over all rows, done for BATCH rows at a time."""
    # Arrow keeps the memory of earlier rows, and Python processes outlive their tasks.
    pa.default_memory_pool().release_unused()
    return pa.concat_arrays([work(rows[a:a + BATCH]) for a in range(0, max(len(rows), 1), BATCH)])


def encode_pieces(text: Column, model: str | None = None) -> Column:
    """Column of SentencePiece ids of whole texts.

    The ids equal those of the SentencePiece library for the same model: a
    blank is put in front, blanks become marks, and characters without a piece
    become their UTF-8 bytes. The distinct marked words of a batch are encoded
    together over their shared prefixes. Null gives null, an empty text an
    empty list.
    """
    path = model or default_model()

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _in_parts(lambda part: load_model(path).encode(part.to_pylist()), texts)

    return encode(text)


def decode_pieces(ids: Column, model: str | None = None) -> Column:
    """Column of the texts of SentencePiece ids; null gives null.

    A text that holds the mark character itself comes back with a blank there.
    """
    path = model or default_model()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield _in_parts(load_model(path).decode, lists)

    return decode(ids)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, with the text decoded from them again."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ids = docs.select("doc_id", encode_pieces(F.col("text")).alias("piece_ids"))
    return ids.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
                      decode_pieces(F.col("piece_ids")).alias("decoded_text"))
