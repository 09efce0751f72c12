"""Near-duplicate embeddings by an inverted multi-index.

1. The two halves of the vectors have a codebook each.  Every pair of a first
   and a second code is a cell of a grid, and each vector lies in the cell of its
   nearest codes.  Codebooks are learned from a bounded sample; all vectors are
   indexed.
2. A vector is compared with the vectors of the cells nearest to it.  They are
   visited in the order of their distance, step by step along both codebooks.
   How far the visits go is measured: a sample of vectors is compared with all
   others, and visits reach as far as it takes to find ``RECALL`` of their
   neighbours.  Of two cells only the first visits the other, so no pair of
   vectors meets twice.
3. Pairs that meet are confirmed by their exact cosine.

Equal vectors are one vector from the start.  In a crowded cell, vectors within
half the angle of a link from the cell's centre are all linked with each other,
which needs no comparison; the others are compared in blocks, each pair of
blocks in a task of its own.  What leaves a task is one row per vector.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.clusters import as_matrix, is_whole, vector_values
from eventflow.llm.common import broadcast_value
from eventflow.llm.near_copies import joined
from eventflow.operators.components import components
from eventflow.session import stored
from eventflow.sources.tables import read_table

DIMENSIONS = 64
COSINE = 0.9
#: Share of the sampled vectors' neighbours that visits must reach.
RECALL = 0.98

#: Vectors that codebooks are learned from, and vectors compared with all others; about so many are drawn.
SAMPLE, QUERIES = 20_000, 1_000
#: Vectors in a cell, on average, and the most codes in a codebook.
CELL_VECTORS, MOST_CODES = 500, 1_024
#: Vectors that two blocks of a crowded cell bring to a task, each.
BLOCK = 2_000
#: Steps in which the reach of visits is measured.
STEP = 1 / 128

NEAR, AROUND, FAR = 0, 1, 2


class Grid(NamedTuple):
    """The codebooks of both halves, and how much farther than its own cell a vector visits."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float

    def distances(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance of both halves of each vector to all codes."""
        halves = np.split(units, [self.books[0].shape[1]], axis=1)
        return tuple(np.maximum((half ** 2).sum(axis=1)[:, None] + (book ** 2).sum(axis=1) - 2 * half @ book.T, 0)
                     for half, book in zip(halves, self.books))

    def angles(self, units: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Angle between each vector and the centre of a cell."""
        first, second = np.divmod(cells, len(self.books[1]))
        centres = np.hstack([self.books[0][first], self.books[1][second]])
        length = np.linalg.norm(centres, axis=1)
        cosine = (units * centres).sum(axis=1) / np.where(length > 0, length, 1)
        return np.where(length > 0, np.arccos(np.clip(cosine, -1, 1)), np.pi)


def unit_vectors(values: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; none of them may be zero."""
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def codebook(points: np.ndarray, codes: int, rounds: int = 10) -> np.ndarray:
    """The centres of ``codes`` clusters of points."""
    rng = np.random.default_rng(13)
    centres = points[rng.permutation(len(points))[:codes]].copy()
    for _ in range(rounds):
        nearest = ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        order, found = np.argsort(nearest, kind="stable"), np.bincount(nearest, minlength=len(centres))
        starts = (np.cumsum(found) - found)[found > 0]
        centres[found > 0] = np.add.reduceat(points[order], starts) / found[found > 0, None]
    return centres


def visits(grid: Grid, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of vectors and the cells that they visit; the own cells of all vectors come first.

    Both halves' codes are sorted by distance.  All vectors walk the grid of
    ranks together, and a row or column of it ends where no vector reaches on.
    """
    first, second = grid.distances(units)
    order = np.argsort(first, axis=1, kind="stable"), np.argsort(second, axis=1, kind="stable")
    first, second = np.take_along_axis(first, order[0], 1), np.take_along_axis(second, order[1], 1)
    first, second = first - first[:, :1], second - second[:, :1]
    who, cells = [], []
    for i in range(first.shape[1]):
        walking = np.flatnonzero(first[:, i] <= grid.reach)
        if not len(walking):
            break
        for j in range(second.shape[1]):
            walking = walking[first[walking, i] + second[walking, j] <= grid.reach]
            if not len(walking):
                break
            who.append(walking)
            cells.append(order[0][walking, i] * second.shape[1] + order[1][walking, j])
    return np.concatenate(who), np.concatenate(cells)


def _drawn(vectors: DataFrame, total: int, wanted: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and unit vectors of about ``wanted`` vectors, the same ones in each run."""
    share = int(min(1.0, wanted / max(total, 1)) * (1 << 30))
    rows = vectors.where(F.pmod(F.xxhash64("key", F.lit(salt)), F.lit(1 << 30)) < share).select("key", "values").toArrow()
    if not rows.num_rows:
        return np.empty(0, np.int64), np.empty((0, 0))
    values = rows.column("values").combine_chunks()
    return rows.column("key").to_numpy(), unit_vectors(as_matrix(values, len(values[0])))


def _measured_reach(vectors: DataFrame, grid: Grid, keys: np.ndarray, queries: np.ndarray) -> float:
    """How far visits must go to find ``RECALL`` of the neighbours that the queries have among all vectors."""
    shared = broadcast_value(vectors.sparkSession, (grid, keys, queries))

    def neighbours(parts):
        grid, keys, queries = shared.value
        codes = len(grid.books[1])

        def cells(distances):
            return distances[0].argmin(axis=1) * codes + distances[1].argmin(axis=1)

        def farther(distances, who, cell):
            """How much farther away a cell is than the own cell."""
            return sum(half[who, code] - half.min(axis=1)[who] for half, code in zip(distances, np.divmod(cell, codes)))

        from_queries, found = grid.distances(queries), np.zeros((len(keys), int(8 / STEP) + 1), np.int64)
        home = cells(from_queries)
        for part in parts:
            units = unit_vectors(as_matrix(part.column("values"), queries.shape[1]))
            query, other = np.nonzero((queries @ units.T >= COSINE) & (keys[:, None] != part.column("key").to_numpy()))
            from_others = grid.distances(units)
            cell = cells(from_others)
            # The vector in the first of the two cells is the one that visits.
            steps = np.where(home[query] <= cell[other], farther(from_queries, query, cell[other]),
                             farther(from_others, other, home[query])) / STEP
            np.add.at(found, (query, np.ceil(steps).astype(np.int64)), 1)
        query, step = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(step), pa.array(found[query, step])],
                                         ["query", "step", "n"])

    rows = vectors.select("key", "values").mapInArrow(neighbours, "query bigint, step bigint, n bigint").groupBy(
        "query", "step").agg(F.sum("n").alias("n")).toPandas()
    if rows.empty:
        return _threshold_reach(grid, queries)
    # Each query counts the same here, however many neighbours it has; all pairs together must be found as well.
    each = rows["n"] / rows.groupby("query")["n"].transform("sum")
    steps = [weight.groupby(rows["step"]).sum().sort_index().cumsum() / weight.sum() for weight in (each, rows["n"])]
    return max(float(step.index[step >= RECALL - 1e-9][0]) for step in steps) * STEP


def _threshold_reach(grid: Grid, queries: np.ndarray) -> float:
    """The same for neighbours made up at exactly the least cosine of a link, where the sample has none."""
    aside = np.random.default_rng(14).standard_normal(queries.shape)
    aside = unit_vectors(aside - (aside * queries).sum(axis=1, keepdims=True) * queries)
    there = grid.distances(COSINE * queries + np.sqrt(1 - COSINE ** 2) * aside)
    farther = sum(mine[np.arange(len(queries)), its.argmin(axis=1)] - mine.min(axis=1)
                  for mine, its in zip(grid.distances(queries), there))
    return float(np.quantile(farther, RECALL))


def fit_grid(vectors: DataFrame, cell_vectors: int = CELL_VECTORS) -> Grid | None:
    """Learn the grid for a table ``key, values`` of vectors without zeros; None for an empty one."""
    total = vectors.count()
    _, sample = _drawn(vectors, total, SAMPLE, 0)
    if not len(sample):
        return None
    codes = min(int(np.ceil(np.sqrt(total / cell_vectors))), MOST_CODES)
    half = sample.shape[1] // 2
    grid = Grid((codebook(sample[:, :half], codes), codebook(sample[:, half:], codes)), 0.0)
    keys, queries = _drawn(vectors, total, QUERIES, 1)
    return grid._replace(reach=_measured_reach(vectors, grid, keys, queries)) if len(queries) and codes > 1 else grid


def place(vectors: DataFrame, grid: Grid) -> DataFrame:
    """Each vector in its own cell (``home``) and in those later cells that it visits.

    ``side`` says whether it lies near the cell's centre, around it, or too far
    away to be linked with what is near.
    """
    shared = broadcast_value(vectors.sparkSession, grid)
    half_angle = np.arccos(COSINE) / 2

    def visit(parts):
        grid = shared.value
        for part in parts:
            if not part.num_rows:
                continue
            values = as_matrix(part.column("values"), sum(book.shape[1] for book in grid.books))
            units = unit_vectors(values)
            who, cells = visits(grid, units)
            home = cells[:len(units)]
            ahead = cells >= home[who]
            who, cells = who[ahead], cells[ahead]
            angle = grid.angles(units[who], cells)
            side = np.select([angle <= half_angle - 1e-9, angle <= 3 * half_angle + 1e-9], [NEAR, AROUND], FAR)
            with np.errstate(over="ignore"):
                narrow = values.astype(np.float32)
            packed = narrow if (narrow == values).all() else values
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells), pa.array(cells == home[who]), pa.array(side, pa.int32()),
                 *[part.column(name).take(pa.array(who)) for name in ("id", "key", "copies")],
                 pa.array([packed[one].tobytes() for one in who], pa.binary())],
                ["cell", "home", "side", "id", "key", "copies", "vector"])

    return vectors.mapInArrow(
        visit, "cell bigint, home boolean, side int, id bigint, key bigint, copies bigint, vector binary")


def _unpacked(vectors: pd.Series, dimensions: int) -> np.ndarray:
    return unit_vectors(np.array([np.frombuffer(one, np.float32 if len(one) == 4 * dimensions else np.float64)
                                  for one in vectors], np.float64))


def _into_blocks(placed: DataFrame) -> DataFrame:
    """Send each row to the pairs of blocks (``one``, ``two``) in which its cell is compared."""
    near = F.col("side") == NEAR
    cells = placed.groupBy("cell").agg(
        F.count(F.lit(1)).alias("members"), F.count_if(near).alias("near"), F.count_if(F.col("side") == AROUND).alias("around"),
        F.sum(F.when(near & F.col("home"), F.col("copies"))).alias("near_home"),
        F.sum(F.when(near & ~F.col("home"), F.col("copies"))).alias("near_visits"),
        F.min(F.when(near & F.col("home"), F.col("id"))).alias("near_id"))
    crowded = stored(cells.where(F.col("members") > BLOCK), "crowded-cells").select(
        "cell", "around", F.coalesce("near_home", F.lit(0)).alias("near_home"),
        F.coalesce("near_visits", F.lit(0)).alias("near_visits"), "near_id",
        F.ceil((F.col("members") - F.col("near")) / BLOCK).cast("int").alias("others"),
        F.ceil(F.col("near") / BLOCK).cast("int").alias("nears"))

    def numbers(start, count):
        return F.when(count > 0, F.sequence(start, start + count - 1)).otherwise(F.array().cast("array<int>"))

    others, nears, none = F.col("others"), F.col("nears"), F.array().cast("array<int>")
    spread = F.xxhash64("id", "key")
    mine = F.when(others.isNull(), 0).when(near, others + F.pmod(spread, nears).cast("int")).otherwise(
        F.pmod(spread, others).cast("int"))
    # Near vectors need no comparison with each other, and none with far ones.
    partners = (F.when(others.isNull(), F.array(F.lit(0)))
                .when(near, F.concat(F.array("mine"), F.when(F.col("around") > 0, numbers(F.lit(0), others)).otherwise(none)))
                .when(F.col("side") == AROUND, numbers(F.lit(0), others + nears)).otherwise(numbers(F.lit(0), others)))
    return (placed.join(crowded, "cell", "left").withColumn("mine", mine)
            .withColumn("other", F.explode(partners))
            .select("cell", F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two"), "mine",
                    F.when(others.isNotNull(), near).otherwise(F.lit(False)).alias("near"), "home", "id", "key", "copies",
                    "near_home", "near_visits", "near_id", "vector"))


def _links(dimensions: int):
    """A function that confirms the links of two blocks of a cell: ``id, key, links, root`` of each linked vector."""

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        home, copies, mine = (rows[name].to_numpy() for name in ("home", "copies", "mine"))
        ids = rows["id"].to_numpy()
        within = rows["one"].iat[0] == rows["two"].iat[0]
        if within and rows["near"].all():
            links = rows["near_home"].to_numpy() + np.where(home, rows["near_visits"].to_numpy() - copies, 0)
            root = np.where(links > 0, rows["near_id"].fillna(0).to_numpy(), ids).astype(np.int64)
        else:
            units = _unpacked(rows["vector"], dimensions)
            linked = units @ units.T >= COSINE
            linked &= home[:, None] | home
            if not within:
                linked &= mine[:, None] != mine
            np.fill_diagonal(linked, False)
            links, root = linked @ copies, ids.copy()
            some = np.flatnonzero(links)
            if len(some):
                root[some] = joined(linked[np.ix_(some, some)], ids[some])
        found = pd.DataFrame({"id": ids, "key": rows["key"], "links": links, "root": root})
        return found[found["links"] > 0]

    return confirm


def find_near_vectors(vectors: DataFrame, column: str = "embedding", dimensions: int = DIMENSIONS,
                      cell_vectors: int = CELL_VECTORS) -> DataFrame:
    """Link vectors whose cosine is 0.9 or more: ``vec_id, n_links, component_id, kept`` for every row.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest ``vec_id`` that links lead to, and that vector is kept.  No link is
    wrong; a small share of links between different vectors may be missing.

    Vectors that are null or zero, have another number of components, or hold
    null or non-finite ones are linked with nothing.  Rows that repeat an id and
    its vector count as one vector.  A row without ``vec_id`` is linked with
    nothing, has no component and is not kept.  Other columns are ignored.
    """
    usable = is_whole("values", dimensions) & F.exists("values", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vector_values(vectors, column).select(
        "vec_id", F.when(usable, F.xxhash64("values")).alias("key"),
        F.when(usable, F.xxhash64(F.lit(1), "values")).alias("key2"), "values")
    equal = rows.where("key is not null").groupBy("key", "key2", "vec_id").count().groupBy("key", "key2").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.sum("count").alias("rows")).where("rows > 1")
    rows = rows.join(stored(equal, "equal-vectors"), ["key", "key2"], "left").withColumns(
        {"id": F.coalesce("id", "vec_id"), "copies": F.coalesce("copies", F.lit(1))})
    first = rows.where("key is not null and id = vec_id")
    different = first.where("rows is null").unionByName(
        first.where("rows is not null").dropDuplicates(["id", "key"])).select("id", "key", "copies", "values")
    grid = fit_grid(different, cell_vectors)
    if grid is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))
    found = stored(_into_blocks(place(different, grid)).groupBy("cell", "one", "two").applyInPandas(
        _links(dimensions), "id bigint, key bigint, links bigint, root bigint"), "vector-links")
    groups = stored(components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))), "vector-groups")
    totals = found.groupBy("id", "key").agg(F.sum("links").alias("links"))
    component = F.coalesce("component", "id")
    return (rows.drop("values").join(totals, ["id", "key"], "left")
            .join(groups, F.col("key").isNotNull() & (F.col("id") == F.col("node")), "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept")))


def embedding_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicates among all embeddings under ``root``."""
    return find_near_vectors(read_table(spark, root, "embeddings"))
