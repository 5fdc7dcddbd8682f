"""Near-duplicate vectors: blocks of vectors meet pairwise, and only spherical k-means cells near each other are compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priorsight.llm.components import connected_components
from priorsight.llm.vectors import usable
from priorsight.session import materialize

#: Vectors that centres are fitted on; every vector is then assigned.
FIT_VECTORS = 20_000

#: Wanted vectors in a cell, and the most cells.
CELL_VECTORS, MOST_CELLS = 1_000, 1_024

#: Most vectors and most numbers in a block; a vector is sent once for each block of its label.
BLOCK_VECTORS, BLOCK_VALUES = 65_536, 4_194_304

#: Most cosines computed at once.
PRODUCTS = 4_194_304


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, passes: int = 8) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors; starts from evenly spaced rows."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(cells, len(vectors))).astype(int)]
    for _ in range(passes):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        moved = np.linalg.norm(sums, axis=1) > 1e-9
        centres[moved] = unit(sums[moved])
    return np.unique(centres, axis=0)


class _Side:
    """The vectors of one block, their home cells, and what is known of their links."""

    def __init__(self, rows: pa.Table, centres: np.ndarray):
        self.node, self.copies = rows["node"].to_numpy(), rows["copies"].to_numpy().astype(float)
        values = rows["embedding"].combine_chunks()
        self.values = values.flatten().to_numpy(zero_copy_only=False).reshape(len(self.node), centres.shape[1])
        self.links, self.root = np.zeros(len(self.node)), self.node.copy()
        self.unit = np.empty(self.values.shape, np.float32)
        self.home = np.empty(len(self.node), int)
        for start in range(0, len(self.node), 4_096):
            part = slice(start, start + 4_096)
            self.unit[part] = unit(self.values[part].astype(float))
            self.home[part] = (self.unit[part] @ centres.T).argmax(axis=1)
        self.nearness = np.einsum("ij,ij->i", self.unit, centres[self.home])


def _compare(left: _Side, ask: np.ndarray, right: _Side, cell: np.ndarray, cosine: float) -> list[np.ndarray]:
    """Count the links between some vectors of two sides; returns pairs of nodes that tie the linked sets together."""
    # Single precision finds the few vectors worth an exact look; its error stays far below the slack.
    near = left.unit[ask] @ right.unit[cell].T >= cosine - 1e-4
    ask, cell = ask[near.any(axis=1)], cell[near.any(axis=0)]
    if not len(ask):
        return []
    a, b = left.values[ask].astype(float), right.values[cell].astype(float)
    norms = np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1)[None, :]
    linked = (a @ b.T / norms >= cosine) & (left.node[ask][:, None] != right.node[cell][None, :])
    left.links[ask] += linked @ right.copies[cell]
    if left is not right:
        right.links[cell] += left.copies[ask] @ linked
    top = np.iinfo(np.int64).max
    asking, root, before = left.root[ask], right.root[cell], None
    old = np.concatenate([asking, root])
    while before is None or (root != before).any():
        before = root
        asking = np.minimum(asking, np.where(linked, root[None, :], top).min(axis=1))
        root = np.minimum(root, np.where(linked, asking[:, None], top).min(axis=0))
    left.root[ask] = asking
    right.root[cell] = np.minimum(right.root[cell], root)
    ties = np.stack([old, np.concatenate([asking, root])], axis=1)
    return [np.unique(ties[ties[:, 0] != ties[:, 1]], axis=0)]


def _link(centres: dict[int, np.ndarray], cosine: float):
    """Compares two blocks, or one with itself.

    Two unit vectors of that cosine are at most ``reach`` apart, so a partner's
    home can only be a cell whose border is within ``reach``.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * cosine))

    def link(pair: pa.Table) -> pa.Table:
        """Number of links of each linked vector, and ties between the vectors of a linked set."""
        size, a, b = (pair[name][0].as_py() for name in ("size", "a", "b"))
        middle = centres.get(size, np.zeros((1, size))).astype(np.float32)
        left = right = _Side(pair.filter(pc.equal(pair["block"], a)), middle)
        if a != b:
            right = _Side(pair.filter(pc.equal(pair["block"], b)), middle)
        ties = [np.empty((0, 2), np.int64)]
        for home in np.unique(right.home):
            cell = np.flatnonzero(right.home == home)
            gaps = np.linalg.norm(middle - middle[home], axis=1)[left.home]
            asks = np.flatnonzero(left.unit @ middle[home] - left.nearness >= -reach * gaps - 1e-4)
            for first in range(0, len(cell), 4_096):
                some = cell[first : first + 4_096]
                step = max(1, PRODUCTS // len(some))
                for start in range(0, len(asks), step):
                    ties += _compare(left, asks[start : start + step], right, some, cosine)
        found = [(side.node[side.links > 0], side.links[side.links > 0]) for side in ([left] if a == b else [left, right])]
        ties = np.concatenate(ties)
        nodes = np.concatenate([node for node, _ in found])
        links = np.concatenate([count for _, count in found]).astype(np.int64)
        return pa.table({
            "node": np.concatenate([nodes, ties[:, 0]]),
            "links": np.concatenate([links, np.zeros(len(ties), np.int64)]),
            "root": np.concatenate([nodes, ties[:, 1]]),
        })

    return link


def near_duplicate_vectors(embeddings: DataFrame, *, cosine: float = 0.98) -> DataFrame:
    """Link vectors with equal labels and a cosine of at least ``cosine``, and keep one of each linked group.

    Reads ``vec_id``, ``embedding`` and ``label``.  Returns one row per input
    row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest vec_id reachable by links) and ``kept``.

    Each label's vectors are dealt into blocks, and every two blocks meet in one
    task.  There a vector is compared with every cell close enough to hold a
    partner, so no link is lost at a border.  Equal vectors are compared once,
    whatever their number.  Null or zero vectors, vectors with null or
    non-finite components and null labels link with nothing; vectors of
    different lengths do not link.
    """
    exact = embeddings.schema["embedding"].dataType.simpleString() in ("array<float>", "array<double>")
    vector = F.col("embedding") if exact else F.col("embedding").cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("long"), vector.alias("embedding"), F.col("label").cast("string")).withColumn(
        "node", F.when(usable("embedding") & F.col("label").isNotNull(), F.xxhash64("label", "embedding"))
    )
    keys = ["node", "label", F.size("embedding").alias("size")]
    known = rows.filter("node is not null")
    # The vectors themselves are shuffled, never stored: what is asked more than once is in this narrow table.
    nodes = materialize(known.groupBy(*keys).agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id")))
    distinct = known.groupBy(*keys, "embedding").agg(F.count("*").alias("copies"))

    sizes = nodes.groupBy("label", "size").count()
    largest = sizes.agg(F.max("count")).first()[0] or 0
    cells = min(MOST_CELLS, -(-largest // CELL_VECTORS))
    centres = {}
    if cells > 1:
        last = nodes.select("node").orderBy("node").limit(FIT_VECTORS).agg(F.max("node")).first()[0]
        sample = distinct.filter(F.col("node") <= last).select("size", "embedding").orderBy("node").toPandas()
        for size, part in sample.groupby("size"):
            centres[int(size)] = spherical_kmeans(unit(np.array(part.embedding.tolist(), float)), cells)

    held = F.greatest(F.lit(1), F.least(F.lit(BLOCK_VECTORS), F.floor(BLOCK_VALUES / F.col("size"))))
    # Few rows: only labels that fill more than one block are listed.
    split = sizes.select("label", "size", F.ceil(F.col("count") / held).cast("int").alias("blocks")).filter("blocks > 1")
    dealt = distinct.join(F.broadcast(split), ["label", "size"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    pairs = met.select("*", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    pairs = pairs.select("node", "label", "size", "embedding", "copies", "block", "a", "b")
    found = materialize(
        pairs.groupBy("label", "size", "a", "b").applyInArrow(_link(centres, cosine), "node long, links long, root long")
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("u"), F.col("root").alias("v")))
    rooted = nodes.join(links, "node", "left").join(groups, "node", "left")
    rooted = rooted.withColumn("component", F.coalesce("component", "node"))
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    rooted = rooted.withColumn("links", F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
    result = rows.select("vec_id", "node").join(rooted.join(smallest, "component").select("node", "links", "smallest_id"), "node", "left")
    group_id = F.coalesce("smallest_id", "vec_id")
    return result.select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        group_id.alias("component_id"), (F.col("vec_id") == group_id).alias("kept"),
    )
