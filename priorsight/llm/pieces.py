"""Encoding text with a SentencePiece vocabulary, and decoding it again.

Of all ways to split a text into pieces, encoding takes the one of largest
total score.  Since no piece crosses from one marked word to the next, words
are solved alone, each distinct one once: sorted, they are the depth-first
order of a trie, and a word reuses the scores of the prefix it shares with the
word before it.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from priorsight.llm.bytehash import small_batches
from priorsight.llm.sizes import limit_arrow_batches

#: Solved words that a task remembers before it keeps only the frequent ones.
REMEMBERED_WORDS = 150_000

#: Score below the rarest piece for a character that no piece covers; it is written as its bytes.
UNKNOWN_PENALTY = 10.0


class Vocabulary:
    """The pieces of a SentencePiece model file, with a space in place of the word mark."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        loaded = SentencePieceProcessor(model_proto=model)
        ids = range(loaded.get_piece_size())
        plain = [i for i in ids if not (loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_unused(i) or loaded.is_byte(i))]
        scores = {i: loaded.get_score(i) for i in plain}
        # Vocabularies of merges score a piece by its rank, 0, -1, -2, ...; ranks become
        # log-probabilities by Zipf's law, so that they can be added up.
        if sum(s == -n for n, s in enumerate(scores.values())) > len(plain) // 2:
            total = math.log(sum(1 / (n + 1) for n in range(len(plain))))
            scores = {i: -math.log(1 - s) - total for i, s in scores.items()}
        self.pieces = {loaded.id_to_piece(i).replace("▁", " "): (scores[i], i) for i in plain}
        #: All beginnings of pieces; one that is no piece itself cannot be chosen.
        self.starting = {p[:n]: (-math.inf, -1) for p in self.pieces for n in range(1, len(p))} | self.pieces
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.byte_ids = {int(loaded.id_to_piece(i)[3:5], 16): i for i in ids if loaded.is_byte(i)}
        self.bytes = [b""] * len(ids)
        for piece, (_, i) in self.pieces.items():
            self.bytes[i] = piece.encode()
        for byte, i in self.byte_ids.items():
            self.bytes[i] = bytes([byte])
        # Decoding takes the first piece of a text from the second half, where pieces lack their first byte.
        self.decoded = pa.array([*self.bytes, *(b[1:] for b in self.bytes)], pa.large_binary())
        if len(self.byte_ids) < 256:
            raise ValueError("the vocabulary needs a piece for every byte")
        if any(re.search(r"[^ ] |.\n|\n.", p, re.S) for p in self.pieces):
            raise ValueError("a piece crosses the border between words")

    def solve(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        """The best pieces of each of the sorted ``words``.

        For every prefix of the current word the lists hold its best score, the
        last piece of its best split, and the starts from which a longer piece
        may still end later.
        """
        starting, unknown = self.starting, self.unknown
        before, scores, steps, open_starts = "", [0.0], [(0, -1)], [[]]
        for word in words:
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del scores[shared + 1 :], steps[shared + 1 :], open_starts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                best, step, still_open = scores[end - 1] + unknown, (end - 1, -1), []
                for start in (*open_starts[end - 1], end - 1):
                    found = starting.get(word[start:end])
                    if found:
                        still_open.append(start)
                        if scores[start] + found[0] > best:
                            best, step = scores[start] + found[0], (start, found[1])
                scores.append(best)
                steps.append(step)
                open_starts.append(still_open)
            out, end = [], len(word)
            while end:
                start, piece = steps[end]
                if piece >= 0:
                    out.append(piece)
                else:
                    out.extend(self.byte_ids[b] for b in reversed(word[start:end].encode()))
                end = start
            yield word, out[::-1]
            before = word


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


#: A marked word: its spaces and what follows them; line breaks stand alone.
_WORD = re.compile(r"\n| *[^ \n]+| +")


def _encoder(model: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        known: dict[str, bytes] = {}
        for part in small_batches(batches, 500):
            split = [_WORD.findall(" " + t) if t else [] for t in part.column(1).to_pylist()]
            if len(known) > REMEMBERED_WORDS:  # go on with the words of these texts, which hold the frequent ones
                kept = {w: known[w] for words in split for w in words if w in known}
                known.clear()
                known.update(kept)
            new = {w for words in split for w in words if w not in known}
            known.update((w, array("i", ids).tobytes()) for w, ids in vocabulary.solve(sorted(new)))
            ids = [b"".join(map(known.__getitem__, words)) for words in split]
            ends = np.concatenate(([0], np.cumsum([len(i) // 4 for i in ids]))).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends), values, mask=part.column(1).is_null())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists], names=["doc_id", "text", "ids"])

    return encode


def _decode_rows(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    """The text of each list of ids: their pieces, taken in one go, lie in one buffer that is the joined text."""
    lengths = np.asarray(ids.value_lengths().fill_null(0))
    ends = np.concatenate(([0], np.cumsum(lengths)))
    values = np.array(ids.flatten(), np.int64)
    values[ends[:-1][lengths > 0]] += len(vocabulary.bytes)
    taken = vocabulary.decoded.take(pa.array(values))
    offsets = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset :][ends] if len(taken) else np.zeros(len(ends), np.int64)
    data = taken.buffers()[2] if len(taken) and taken.buffers()[2] else pa.py_buffer(b"")
    joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), data])
    try:
        texts = joined.cast(pa.large_string())
    except pa.ArrowInvalid:  # ids that no text has, so that their bytes are no UTF-8
        texts = pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.large_string())
    return pc.if_else(ids.is_valid(), texts, None).cast(pa.string())


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``text`` and ``ids``, the piece ids of each text.

    ``model`` has the bytes of a SentencePiece model file.  As usual for such
    models, a text starts with a word mark.  Null texts have null ids, empty
    texts an empty list.  Characters outside the vocabulary, and the mark
    itself, are written as bytes, so decoding gives back every text exactly.
    Repeated rows are encoded one by one.
    """
    limit_arrow_batches(documents)
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_encoder(model), "doc_id long, text string, ids array<int>")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """All columns of ``encoded`` and ``decoded``, the text of its ``ids``; null ids give null."""
    at = encoded.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for batch in small_batches(batches, 500):
            yield batch.append_column("decoded", _decode_rows(vocabulary, batch.column(at)))

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("decoded", StringType())]))
