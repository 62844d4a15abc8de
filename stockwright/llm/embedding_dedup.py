"""Near-duplicate vectors by lattice hashing.

Each table projects the unit vectors to eight random dimensions and takes the
nearest point of the E8 lattice as the cell. A vector also visits the nearest
neighbouring cells. Vectors that meet in a cell are compared by cosine.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.groups import components, roots
from stockwright.llm.storage import stored


def shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of +-1, or eight of +-1/2 with an even number of minus signs."""
    pairs = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            v = np.zeros(8)
            v[i], v[j] = a, b
            pairs.append(v)
    halves = [np.array(v) for v in product((.5, -.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
    return np.array(pairs + halves)


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    off = x[odd] - point[odd]
    worst = np.abs(off).argmax(axis=1)
    point[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: integers, or integers plus 1/2, with an even sum."""
    whole, half = _even(x), _even(x - .5) + .5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def lattice_cells(unit: np.ndarray, tables: int, probes: int, width: float, seed: int) -> np.ndarray:
    """Per row, the hashed cells that it visits: its own and ``probes`` neighbours in each table."""
    near = shortest_vectors()
    out = np.empty((len(unit), tables, probes + 1), np.int64)
    for t in range(tables):
        rng = np.random.default_rng([seed, t, unit.shape[1]])
        axes = np.linalg.qr(rng.standard_normal((max(8, unit.shape[1]), 8)))[0][:unit.shape[1]]
        odd = rng.integers(1, 1 << 62, 9, dtype=np.int64) * 2 + 1
        x = unit @ axes * (np.sqrt(unit.shape[1]) / width) + rng.random(8)
        own = nearest_point(x)
        order = np.argpartition(-((x - own) @ near.T), probes, axis=1)[:, :probes]
        points = np.concatenate([own[:, None], own[:, None] + near[order]], axis=1)
        with np.errstate(over="ignore"):
            key = (np.rint(2 * points).astype(np.int64) * odd[:8]).sum(axis=2) + odd[8]
            key ^= key >> 31
            out[:, t] = key * odd[0]
    return out.reshape(len(unit), -1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _compare(ids, vectors, cells, side, cell, least):
    """Links found in one cell, each counted only in the smallest cell that both vectors visit:
    (position, links) and (position, smaller position it is connected to)."""
    cosine = vectors @ vectors.T
    i, j = np.nonzero(np.triu(cosine >= least, 1))
    if side.any():  # two parts of a large cell: pairs within a part are compared elsewhere
        keep = side[i] != side[j]
        i, j = i[keep], j[keep]
    first = np.ones(len(i), bool)
    for at in range(0, len(i), 1 << 14):
        a, b = cells[i[at:at + (1 << 14)]], cells[j[at:at + (1 << 14)]]
        shared = (a[:, :, None] == b[:, None, :]).any(axis=2)
        first[at:at + (1 << 14)] = np.where(shared, a, np.iinfo(np.int64).max).min(axis=1) == cell
    i, j = i[first], j[first]
    return np.bincount(np.concatenate([i, j]), minlength=len(ids)), roots(len(ids), i, j)


def _linker(least: float):
    def run(batches):
        """Rows arrive sorted by cell and part."""
        held = None

        def done(t: pa.Table):
            if t.num_rows < 2:
                return
            ids = t["id"].to_numpy()
            links, root = _compare(ids, _matrix(t["unit"]), _matrix(t["cells"]), t["side"].to_numpy(),
                                   t["cell"][0].as_py(), least)
            hit = np.flatnonzero(links)
            if len(hit):
                yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(links[hit]), pa.array(ids[root[hit]])],
                                                 ["id", "links", "other"])

        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables(
                [held, pa.Table.from_batches([batch])])
            cell, part = held["cell"].to_numpy(), held["part"].to_numpy()
            cuts = [0, *(np.flatnonzero((np.diff(cell) != 0) | (np.diff(part) != 0)) + 1).tolist()]
            for a, b in zip(cuts, cuts[1:]):
                yield from done(held.slice(a, b - a))
            held = held.slice(cuts[-1])
        if held is not None:
            yield from done(held)
    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, tables: int = 4, probes: int = 3,
                           width: float = 1.75, most_in_cell: int = 1024, seed: int = 11, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links vectors of the same label whose cosine, in double precision, is ``least`` or more.

    Returns ``id_col``, n_links, component_id (the smallest id reachable by links)
    and kept (the id is its component's). Vectors that are NULL, zero or empty, hold a
    NULL or a non-finite number, or have a NULL label or id link with nothing, and so do
    vectors of different lengths. Links are counted where they are found and
    never listed. A cell with more than ``most_in_cell`` vectors is dealt into parts, and every two parts are
    compared in a task of their own, so none is left out. Ids should be unique.
    """
    finite = "forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    usable = rows.where(f"id IS NOT NULL AND label IS NOT NULL AND size(v) > 0 AND {finite}")

    def visit(batches):
        for batch in batches:
            size = np.diff(batch.column("v").offsets.to_numpy())
            for n in np.unique(size):
                own = batch.take(pa.array(np.flatnonzero(size == n)))
                x = _matrix(own.column("v"))
                top = np.abs(x).max(axis=1)
                own, x = own.filter(pa.array(top > 0)), x[top > 0] / top[top > 0, None]
                if not len(x):
                    continue
                unit = x / np.sqrt((x * x).sum(axis=1))[:, None]
                cells = lattice_cells(unit, tables, probes, width, seed)
                # Each label has cells of its own.
                cells ^= own.column("salt").to_numpy()[:, None]
                cells.sort(axis=1)
                lists = lambda m, kind: pa.ListArray.from_arrays(
                    pa.array(np.arange(len(m) + 1) * m.shape[1], pa.int32()), pa.array(m.ravel(), kind))
                yield pa.RecordBatch.from_arrays([own.column("id"), lists(unit, pa.float64()),
                                                  lists(cells, pa.int64())], ["id", "unit", "cells"])

    hashed = stored(usable.select(F.col("id").cast("long"), "v", F.xxhash64("label", F.size("v")).alias("salt"))
                    .mapInArrow(visit, "id long, unit array<double>, cells array<long>"), "lattice-cells")
    visits = hashed.select("id", "unit", "cells", F.explode(F.array_distinct("cells")).alias("cell"))
    large = (hashed.select(F.explode(F.array_distinct("cells")).alias("cell")).groupBy("cell").count()
             .where(F.col("count") > 1)
             .select("cell", F.ceil(F.col("count") / most_in_cell).alias("parts")))
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    dealt = (visits.join(large, "cell").withColumn("own", own)
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("cell", (F.least("own", "with") * F.col("parts") + F.greatest("own", "with")).alias("part"),
                     ((F.col("own") > F.col("with")).cast("int")).alias("above"), "own", "with", "id", "unit", "cells")
             # In a task for two parts, 1 and 2 tell them apart; in one for a single part all are 0.
             .withColumn("side", F.when(F.col("own") == F.col("with"), 0).otherwise(F.col("above") + 1)))
    found = stored(dealt.select("cell", "part", "side", "id", "unit", "cells").repartition("cell", "part")
                   .sortWithinPartitions("cell", "part").mapInArrow(_linker(least), "id long, links long, other long"),
                   "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    out = rows.select("id").join(counts, "id", "left").join(groups, "id", "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id"),
                      F.col("id").eqNullSafe(F.coalesce("component", "id")).alias("kept"))
