"""Removal of byte strings that occur more than once in a corpus, by suffix sorting.

Every string of ``LENGTH`` bytes is found through an anchor: the position in
it whose ``GRAM`` bytes hash lowest.  Equal strings have equal anchors at equal
distances, so only anchors whose bytes repeat matter, and sorting the text
after and before those anchors shows which strings around them repeat.  Anchors
with equal surroundings, told by a hash of 64 bits beside the anchor's own, are
counted first, so that only one of them is read again and sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priorsight.llm.bytehash import BASE, mix, powers, prefix_hashes, small_batches, text_blocks
from priorsight.llm.sizes import limit_arrow_batches, small_enough, stored
from priorsight.session import materialize

LENGTH, GRAM = 200, 100

#: Bytes by which multikey quicksort tells suffixes apart; blind tries order those that agree further.
SHALLOW_BYTES, KEY_BYTES = 16, 8

#: Contexts sorted at once; all those around equal anchors stay together.
SORTED_AT_ONCE = 20_000

#: An anchor with more different contexts has them sorted in parts, each for this many starts of a repeated string,
#: so that no task sorts all surroundings of a passage that very many texts share.
CROWDED, STARTS = 256, 5


# Sorting


class _Node:
    """A branching of a blind trie: suffixes below it agree in their first ``depth`` bytes."""

    __slots__ = ("branches", "depth")

    def __init__(self, depth: int, branches: dict):
        self.depth, self.branches = depth, branches


def _byte(text: bytes, depth: int) -> int:
    return text[depth] if depth < len(text) else -1


def _common(a: bytes, b: bytes, low: int) -> int:
    """Length of the common prefix, known to be at least ``low``."""
    high = min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def blind_trie_order(texts: list[bytes], members: list[int], depth: int) -> list[int]:
    """Sort ``members`` of ``texts``, which agree in their first ``depth`` bytes.

    An insertion first walks down by the branching bytes alone, compares one
    text in full, and then knows where the new branch belongs.
    """
    root: _Node | list[int] = [members[0]]
    for i in members[1:]:
        text, node = texts[i], root
        while isinstance(node, _Node):
            node = node.branches.get(_byte(text, node.depth)) or next(iter(node.branches.values()))
        other = texts[node[0]]
        common = _common(text, other, depth)
        if common == len(text) == len(other):
            node.append(i)
            continue
        parent, node = None, root
        while isinstance(node, _Node) and node.depth < common:
            parent, node = node, node.branches[_byte(text, node.depth)]
        if isinstance(node, _Node) and node.depth == common:
            node.branches[_byte(text, common)] = [i]
            continue
        branching = _Node(common, {_byte(other, common): node, _byte(text, common): [i]})
        if parent is None:
            root = branching
        else:
            parent.branches[_byte(text, parent.depth)] = branching
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _Node):
            stack.extend(node.branches[b] for b in sorted(node.branches, reverse=True))
        else:
            out.extend(node)
    return out


def deep_shallow_order(texts: list[bytes], shallow: int = SHALLOW_BYTES) -> list[int]:
    """Indexes of ``texts`` in byte order.

    Multikey quicksort splits by one key of ``KEY_BYTES`` after another down to
    ``shallow`` bytes; groups that still agree there have long common prefixes
    and are ordered in blind tries.
    """
    out: list[int] = []
    stack = [(list(range(len(texts))), 0)]
    while stack:
        members, depth = stack.pop()
        if len(members) < 2 or depth < 0:
            out.extend(members)
        elif depth >= shallow:
            out.extend(blind_trie_order(texts, members, depth))
        else:
            end = depth + KEY_BYTES
            keys = [texts[i][depth:end] for i in members]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, more = [], [], []
            for i, key in zip(members, keys, strict=True):
                (equal if key == pivot else less if key < pivot else more).append(i)
            # The last one pushed is sorted first; texts that end within the key are equal.
            stack += [(more, depth), (equal, end if len(pivot) == KEY_BYTES else -1), (less, depth)]
    return out


def _prefix_classes(texts: list[bytes], width: int):
    """A function of a length: the class of each text by its first bytes of that length."""
    order = np.array(deep_shallow_order(texts), np.int64)
    sizes = np.array([len(t) for t in texts])
    grid = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(-1, width)[order]
    differ = grid[1:] != grid[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common = np.minimum(common, np.minimum(sizes[order][1:], sizes[order][:-1]))

    def classes(length: int) -> np.ndarray:
        out = np.empty(len(texts), np.int64)
        out[order] = np.concatenate(([0], np.cumsum(common < length)))
        return out

    return classes, sizes


def repeated_reach(before: list[bytes], after: list[bytes], copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated strings of ``LENGTH`` bytes reach before and after each anchor; -1 where there are none.

    ``before`` has the bytes ahead of each anchor in reverse order; ``copies``
    counts the places that have exactly these bytes around them.
    """
    backward, before_sizes = _prefix_classes(before, LENGTH - GRAM)
    forward, after_sizes = _prefix_classes(after, LENGTH)
    back, ahead = np.full(len(before), -1), np.full(len(before), -1)
    for lead in range(LENGTH - GRAM + 1):
        fits = np.flatnonzero((before_sizes >= lead) & (after_sizes >= LENGTH - lead))
        if not len(fits):
            continue
        strings = backward(lead)[fits] * len(before) + forward(LENGTH - lead)[fits]
        _, which, places = np.unique(strings, return_inverse=True, return_counts=True)
        found = fits[(places[which] > 1) | (copies[fits] > 1)]
        back[found] = lead
        ahead[found] = np.maximum(ahead[found], LENGTH - lead)
    return back, ahead


# Anchors


def _extreme(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` over every ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values, span = pick(values[:-span], values[span:]), span * 2
    return pick(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the anchors of all ``LENGTH``-byte strings within one text, with hashes of them and their surroundings."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    sums = prefix_hashes(data)
    grams = (sums[GRAM:] - sums[:-GRAM]) * powers(len(data))[1][: len(data) - GRAM + 1]
    rank = (mix(grams) >> np.uint64(33)).astype(np.uint32) + np.uint32(1)
    lowest = _extreme(rank, LENGTH - GRAM + 1, np.minimum)
    starts = np.arange(len(lowest))
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(lowest)]
    lowest[starts + LENGTH > ends] = 0
    edge = np.zeros(LENGTH - GRAM, np.uint32)
    best = _extreme(np.concatenate((edge, lowest, edge)), LENGTH - GRAM + 1, np.maximum)
    at = np.flatnonzero(best == rank)
    keys = mix(grams[at] ^ BASE)
    text = np.searchsorted(offsets, at, "right") - 1
    first, last = np.maximum(at - (LENGTH - GRAM), offsets[text]), np.minimum(at + LENGTH, offsets[text + 1])
    around = mix((sums[last] - sums[first]) * powers(len(data))[1][first])
    shape = ((at - first) * (LENGTH + 1) + last - at).astype(np.uint64)
    return at, keys, mix(around + mix(keys + shape))


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text_hash, text) to one row per anchor."""
    for batch in small_batches(batches):
        for first, last, data, offsets in text_blocks(batch.column(2)):
            at, keys, contexts = anchors(data, offsets)
            text = np.searchsorted(offsets, at, "right") - 1
            rows = pa.array(text + first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(keys.view(np.int64)),
                 pa.array(contexts.view(np.int64)), pa.array((at - offsets[text]).astype(np.int32)),
                 pa.array(np.minimum(offsets[text + 1] - at, LENGTH).astype(np.int16))],
                names=["doc_id", "text_hash", "anchor", "context", "at", "room"],
            )


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, places) to the bytes around each of the places."""
    names = ["anchor", "context", "copies", "before", "after"]
    kinds = [pa.int64()] * 3 + [pa.binary()] * 2
    for batch in small_batches(batches):
        rows = []
        for text, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = text.encode()
            for place in places:
                at = place["at"]
                before = data[max(0, at - LENGTH + GRAM) : at][::-1]
                rows.append((place["anchor"], place["context"], place["copies"], before, data[at : at + LENGTH]))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _reach_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, context, before, after, copies), ordered by anchor, to the reach of repeated strings in each context."""

    def sort(rows: pa.Table) -> pa.RecordBatch:
        back, ahead = repeated_reach(
            rows["before"].to_pylist(), rows["after"].to_pylist(), rows["copies"].to_numpy()
        )
        found = np.flatnonzero(back >= 0)
        return pa.RecordBatch.from_arrays(
            [rows["context"].combine_chunks().take(pa.array(found)) if len(found) else pa.array([], pa.int64()),
             pa.array(back[found].astype(np.int32)), pa.array(ahead[found].astype(np.int32))],
            names=["context", "back", "ahead"],
        )

    held = None
    for batch in batches:
        more = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, more]) if held else more
        if len(held) >= SORTED_AT_ONCE:
            keys = held["anchor"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield sort(held.slice(0, cut))
                held = held.slice(cut)
    if held:
        yield sort(held)


# Removal


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text_hash, spans) to the same with overlapping and touching spans joined."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        joined = []
        for spans in batch.column(2).to_pylist():
            runs: list[dict] = []
            for span in sorted(spans, key=lambda s: s["start"]):
                if runs and span["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                else:
                    runs.append(span)
            joined.append(runs)
        columns = [batch.column(0), batch.column(1), pa.array(joined, kind)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "spans"])


def _cut(data: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """What is left of ``data`` without the spans, which are in order and apart, and their number."""
    edges = [0, *(x for span in spans or () for x in (span["start"], span["end"])), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), len(spans or ())


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, spans) to the text without the spans and its figures."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
    for batch in small_batches(batches):
        rows = []
        for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = (text or "").encode()
            kept, runs = _cut(data, spans)
            shown = None if text is None else kept.decode("utf-8", "ignore")
            rows.append((doc_id, len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest(), shown))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _parts(contexts: DataFrame) -> DataFrame:
    """Split each context into one part for every ``STARTS`` neighbouring starts of a string around the anchor.

    Strings that start ``low`` to ``high`` bytes before an anchor can only be
    equal if the bytes that all of them cover are, so those bytes name the
    group to sort in.  A part ends where the longest of its strings ends: in a
    passage that many texts share, most parts are equal and combine.
    """
    low, high = F.col("low"), F.least(F.col("low") + STARTS - 1, F.lit(LENGTH - GRAM))
    before, after = F.col("before"), F.col("after")
    covered = F.xxhash64("anchor", low, F.substring(before, F.lit(1), low), F.substring(after, F.lit(1), LENGTH - high))
    return (
        contexts.withColumn("low", F.explode(F.sequence(F.lit(0), F.lit(LENGTH - GRAM), F.lit(STARTS))))
        .filter((F.octet_length(before) >= low) & (F.octet_length(after) >= LENGTH - high))
        .select(
            "context", "copies", covered.alias("anchor"),
            F.substring(before, F.lit(1), high).alias("before"), F.substring(after, F.lit(1), LENGTH - low).alias("after"),
        )
        .withColumn("part", F.xxhash64("anchor", "before", "after"))
    )


def _reaches(contexts: DataFrame) -> DataFrame:
    """``(context, back, ahead)`` of every context that has a repeated string around its anchor."""
    crowded = small_enough(materialize(contexts.groupBy("anchor").count().filter(f"count > {CROWDED}").select("anchor")))
    parts = _parts(contexts.join(crowded, "anchor"))
    combined = parts.groupBy("anchor", F.col("part").alias("context"), "before", "after").agg(F.sum("copies").alias("copies"))
    found = materialize(
        contexts.join(crowded, "anchor", "left_anti")
        .unionByName(combined)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .select("anchor", "context", "before", "after", "copies")
        .mapInArrow(_reach_rows, "context long, back int, ahead int")
    )
    whole = parts.select("context", "part").join(small_enough(found.withColumnRenamed("context", "part")), "part")
    return found.unionByName(whole.groupBy("context").agg(F.max("back").alias("back"), F.max("ahead").alias("ahead")))


def _with_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``text`` and ``row`` of every document, with the repeated ``spans`` of its text."""
    limit_arrow_batches(documents)
    columns = [F.struct(*documents.columns).alias("row"), F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"]
    texts = documents.select(*columns)
    long_texts = texts.drop("row").filter(F.octet_length("text") >= LENGTH)
    placed = long_texts.mapInArrow(_anchor_rows, "doc_id long, text_hash long, anchor long, context long, at int, room short")
    repeated = materialize(placed.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1"))
    placed = placed.join(small_enough(repeated), "anchor")
    # Of equal surroundings, one place stands for all.
    chosen = materialize(
        placed.groupBy("anchor", "context").agg(
            F.count("*").alias("copies"), F.max("n").alias("n"),
            F.min(F.struct("doc_id", "text_hash", "at", "room")).alias("place"),
        )
    )
    # Surroundings that occur twice repeat in full; the others are compared with all others of their anchor.
    known = chosen.filter("copies > 1").select(
        "context", F.least("place.at", F.lit(LENGTH - GRAM)).alias("back"), F.col("place.room").cast("int").alias("ahead")
    )
    chosen = chosen.filter("copies < n")
    places = materialize(
        chosen.groupBy("place.doc_id", "place.text_hash")
        .agg(F.collect_list(F.struct("anchor", "context", "copies", "place.at")).alias("places"))
    )
    contexts = (
        long_texts.join(places, ["doc_id", "text_hash"])
        .select("text", "places")
        .mapInArrow(_context_rows, "anchor long, context long, copies long, before binary, after binary")
    )
    # Rows repeated in full give their places more than once; where these crowd an anchor, its parts combine.
    reach = known.unionByName(_reaches(stored(contexts)).join(known, "context", "left_anti"))
    span = F.struct((F.col("at") - F.col("back")).alias("start"), (F.col("at") + F.col("ahead")).alias("end"))
    spans = materialize(
        placed.join(reach, "context")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(span).alias("spans"))
        .mapInArrow(_runs, "doc_id long, text_hash long, spans array<struct<start: int, end: int>>")
    )
    return texts.join(spans, ["doc_id", "text_hash"], "left")


def remove_repeated_strings(documents: DataFrame) -> DataFrame:
    """Remove every byte that lies in a string of ``LENGTH`` bytes found at another place too.

    Reads ``doc_id`` and ``text``.  A string may repeat in another document,
    in the same one, or overlap itself; strings are judged on the whole input.
    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8 length),
    ``n_removed``, ``n_spans`` (maximal runs removed), ``kept_sha256`` and
    ``kept_text``, where a character that was cut in part is left out.

    Null texts count as empty and stay null in ``kept_text``.  Repeated rows
    are separate documents, so their strings repeat.  Texts shorter than
    ``LENGTH`` bytes are returned whole.
    """
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    return _with_spans(documents).select("doc_id", "text", "spans").mapInArrow(_cut_rows, schema)


def without_repeated_strings(documents: DataFrame) -> DataFrame:
    """All rows and columns of ``documents``, with ``text`` cut as by :func:`remove_repeated_strings`."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = ((t.as_py(), s.as_py()) for t, s in zip(texts, spans, strict=True))
        return pa.array([None if t is None else _cut(t.encode(), s)[0].decode("utf-8", "ignore") for t, s in pairs], pa.string())

    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(cut("text", "spans"))
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns]
    return _with_spans(documents).select(*columns)
