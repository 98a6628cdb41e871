"""Near-duplicate vectors: an exact range join by distance to pivots.

Unit vectors with a cosine of at least t lie within r = sqrt(2 - 2t) of each
other. Vectors of one label are dealt to the cell of their nearest pivot, so
a vector y of cell q and one of cell p lie on either side of the plane midway
between p and q. If they are within r of each other, so are y and that plane:
d(y, p)**2 - d(y, q)**2 <= 2r * d(p, q). Where that holds y is also copied into
cell p, if p comes before q. So any two vectors that may link meet in one cell.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadline.llm.components import connected_components
from spreadline.llm.pair_blocks import BLOCK_COLUMNS, dealt_into_blocks, groups, smallest_linked
from spreadline.session import checkpoint_dir, saved

#: At most so many pivots are drawn, which bounds what is sent to every task.
MAX_PIVOTS = 1024
#: A pivot for so many distinct vectors.
VECTORS_PER_PIVOT = 2048
#: Vector components that one part of a block holds. Large parts keep copies few.
PART_VALUES = 1 << 20
#: Vectors on each side that are compared at once.
TILE = 1024


def _usable(vector: str) -> Column:
    """Filled, finite in every component and not all zero."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """List column of equally long vectors as unit rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of huge and tiny components finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(vectors: DataFrame, radius: float) -> DataFrame:
    """A row per vector and cell it belongs to or borders on."""
    drawn = min(MAX_PIVOTS, vectors.count() // VECTORS_PER_PIVOT + 1)
    pivots: dict[tuple, list] = defaultdict(list)
    for row in vectors.orderBy(F.xxhash64("id"), "id").limit(drawn).collect():
        pivots[(row.label, len(row.vector))].append(row.vector)
    pivots = {k: _matrix(pa.array(v)) for k, v in pivots.items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            widths = np.diff(batch.column("vector").offsets.to_numpy())
            for label, width in set(zip(labels.tolist(), widths.tolist())):
                rows = np.flatnonzero((labels == label) & (widths == width))
                part = batch.take(pa.array(rows))
                here = pivots.get((label, width))
                if here is None:
                    near, home = np.ones((len(rows), 1), bool), np.zeros(len(rows), int)
                else:
                    squared = 2 - 2 * _matrix(part.column("vector")) @ here.T
                    home = squared.argmin(axis=1)
                    apart = np.sqrt(np.maximum(0, 2 - 2 * here @ here.T))
                    near = squared - squared.min(axis=1, keepdims=True) <= 2 * radius * apart[home] + 1e-9
                    near &= np.arange(len(here)) <= home[:, None]
                row, cell = np.nonzero(near)
                out = part.take(pa.array(row))
                names = [f"{label}/{width}/{c}" for c in range(near.shape[1])]
                yield pa.RecordBatch.from_arrays(
                    [*out.select(["id", "copies", "vector"]).columns, pa.array(np.array(names, object)[cell], pa.string()), pa.array(home[row] == cell)],
                    ["id", "copies", "vector", "cell", "own"])

    return vectors.mapInArrow(assign, "id long, copies long, vector array<float>, cell string, own boolean")


def _links_in_blocks(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Links to other vectors, counted per vector and tile, and (id, low) pairs that connect all that is linked."""
    for block in groups(batches, BLOCK_COLUMNS):
        i, j = block.column("block_i")[0].as_py(), block.column("block_j")[0].as_py()
        part = block.column("part").to_numpy()
        ids, own, copies = (block.column(c).to_numpy() for c in ("id", "own", "copies"))
        unit, low, links = _matrix(block.column("vector")), ids.copy(), np.zeros(len(ids), np.int64)
        a, b = np.flatnonzero(part == i), np.flatnonzero(part == j)
        for first in range(0, len(a), TILE):
            rows = a[first:first + TILE]
            for second in range(first if i == j else 0, len(b), TILE):
                columns, same = b[second:second + TILE], i == j and first == second
                # Two vectors that are both of other cells meet elsewhere.
                linked = (unit[rows] @ unit[columns].T >= cosine) & (own[rows][:, None] | own[columns])
                if same:
                    np.fill_diagonal(linked, False)
                if not linked.any():
                    continue
                links[rows] += linked @ copies[columns]
                if not same:
                    links[columns] += copies[rows] @ linked
                low_rows, low_columns = smallest_linked(linked, low[rows], low[columns])
                # What a vector was tied to before stays tied to what it is tied to now.
                ties = np.concatenate([np.stack([low[rows], low_rows], 1), np.stack([low[columns], low_columns], 1)])
                low[rows] = low_rows
                if not same:
                    low[columns] = low_columns
                ties = np.unique(ties[ties[:, 0] != ties[:, 1]], axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(ties[:, 0]), pa.array(np.zeros(len(ties), np.int64)), pa.array(ties[:, 1])], ["id", "links", "low"])
        found = links > 0
        yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (ids, links, ids)], ["id", "links", "low"])


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, id_column: str = "vec_id",
                           vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine reaches a threshold, and group what is linked.

    Ids are unique 64-bit integers and labels integers. Returns per vector its
    id, ``n_links`` (other vectors linked with it directly), ``component_id``
    (smallest id reachable by links, its own included) and ``kept`` (it is
    that smallest one). Equal vectors count as links, each. A vector that is
    null, empty, zero or not finite, one without label, and vectors of
    different lengths link with nothing: 0 links, their own component, kept.
    An empty table gives an empty result; other columns are ignored.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                          F.col(vector_column).cast("array<float>").alias("vector"))
    usable = rows.where(_usable("vector") & F.col("label").isNotNull())
    distinct = saved(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    cells = _cells(distinct, float(np.sqrt(2 - 2 * cosine)))
    blocks = dealt_into_blocks(cells, "cell", "id", cells.select("cell", F.size("vector").alias("weight")), PART_VALUES)
    found = saved(blocks.mapInArrow(lambda batches: _links_in_blocks(batches, cosine), "id long, links long, low long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "low"))
    classes = distinct.join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    return rows.join(classes, ["label", "vector"], "left").select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), (F.coalesce("component", "id") == F.col("id")).alias("kept"))
