"""Finding passwords, access keys and other secrets in texts.

Three patterns find secrets by the way they are written.  Other random strings
show by how badly a vocabulary of ordinary text fits them: words and names take
one token for several characters, random characters about one token each.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priorsight.llm.bytehash import small_batches
from priorsight.llm.sizes import limit_arrow_batches

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

#: Most characters a token of a random string holds on average.
RANDOM_RATIO = 1.8

#: Characters whose tokens are counted at once; encoding a very long run whole takes too long.
BLOCK = 1_000

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Random by nature, but no secrets: digests by their usual lengths, UUIDs, times, and runs written like one word or number.
_HARMLESS = re.compile(
    r"""(?:md5|sha\d*)?[-=_]?(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})
    |sha(?:256|384|512)-[A-Za-z0-9+/]+=*
    |[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}
    |\d{4}-\d\d-\d\d[T_-][\dTZ_-]+
    |[^A-Za-z]+|[A-Z]?[a-z]+|[A-Z]+""",
    re.VERBOSE,
)

#: How the vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Span = tuple[str, int, int]


@lru_cache(maxsize=2)
def _token_counter(ranks: bytes) -> Callable[[str], int]:
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def find_spans(text: str, tokens: Callable[[str], int], most: float = RANDOM_RATIO) -> list[Span]:
    """Kind, start and end of every secret in ``text``, in order."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    taken, at = sorted(s[1:] for s in found), 0
    for run in _RUN.finditer(text):
        start, end = run.span()
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if (at < len(taken) and taken[at][0] < end) or _HARMLESS.fullmatch(text, start, end):
            continue
        if end - start <= most * sum(tokens(text[a : min(a + BLOCK, end)]) for a in range(start, end, BLOCK)):
            found.append(("random", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(documents: DataFrame, ranks: bytes, *, most: float = RANDOM_RATIO) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end`` of each secret in ``text``.

    ``ranks`` has the bytes of a byte-level vocabulary in tiktoken's format.
    Positions count code points, and ``end`` is the first one after the span.

    * ``assign``: a name such as ``password`` or ``api_key``, a colon or equals sign, and a value of 6 characters or more;
    * ``access``: an access key id, ``AKIA`` and 16 or more capitals and digits;
    * ``hex``: 24 or more lower-case hexadecimal digits;
    * ``random``: another run of 20 or more letters, digits and ``+/_=-`` with at most ``most`` characters a token.
      Digests, UUIDs, times, plain words and numbers are not reported, nor are runs that overlap a span above.

    Null and empty texts have no spans.  Every row gives one row, repeated rows too.
    """
    limit_arrow_batches(documents)
    found = "doc_id long, spans array<struct<kind: string, start: int, end: int>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_counter(ranks)
        for batch in small_batches(batches, 500):
            spans = [find_spans(t.as_py() or "", tokens, most) for t in batch.column(1)]
            rows = pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in spans], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], names=["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, found)


def mask_secrets(documents: DataFrame, ranks: bytes, *, mark: str = "<secret>", most: float = RANDOM_RATIO) -> DataFrame:
    """``documents`` with ``mark`` in place of every secret in ``text``; overlapping spans give one mark."""
    limit_arrow_batches(documents)

    def masked(text: str, tokens: Callable[[str], int]) -> str:
        out, done = [], 0
        for _, start, end in find_spans(text, tokens, most):
            if start >= done:
                out += [text[done:start], mark]
            done = max(done, end)
        return "".join([*out, text[done:]])

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        tokens = _token_counter(ranks)
        return pa.array([masked(t.as_py(), tokens) if t.is_valid else None for t in texts], pa.string())

    return documents.withColumn("text", clean("text"))
