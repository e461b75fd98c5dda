"""Compress vectors: each part of a vector becomes the number of the nearest entry of a codebook.

Codebooks are fitted by rounds of assigning parts to entries and moving entries to the
mean of their parts.  To look at few parts, they are kept in metric trees: balls
that hold the sum and count of their points.  A tree is built from the middle out.
Points are first split among anchors, each of which takes over the points nearer to
it than to their old anchor; anchors are then joined pairwise upwards, and split
further downwards.  A round walks down the balls with a list of the entries that may still be
nearest.  Balls inherit the list, and entries that are farther than another one from
all of a ball drop out; once a single entry is left, the ball's sum and count
go to it as a whole.

Parts are whole numbers, and so are sums and distances: results don't depend on how rows are
spread over tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.row_lists import list_type, to_columns, to_list
from tessera.session import ensure_checkpoint_dir

SCALE = 4096
#: Scaled components are held within these bounds, so that squared distances fit 64 bits.
LARGEST = 2 ** 27
#: Components of vectors whose parts share one tree per position, and points of a ball that isn't split further.
TREE_COMPONENTS = 2 ** 19
LEAF_POINTS = 64


@dataclass
class Tree:
    """Balls over ``points``; ball ``i`` holds those from ``start[i]`` on, ``count[i]`` of them.

    ``row`` tells which row each point came from.  A ball's children have smaller
    numbers, -1 for none; the last ball holds all.
    """

    points: np.ndarray
    row: np.ndarray
    left: np.ndarray
    right: np.ndarray
    start: np.ndarray
    count: np.ndarray
    radius: np.ndarray
    sums: np.ndarray


_TYPES = {"points": "<i4", "row": "<i4", "left": "<i4", "right": "<i4", "start": "<i4", "count": "<i4",
          "radius": "<f8", "sums": "<i8"}


def split_among_anchors(points: np.ndarray, n_anchors: int) -> list[np.ndarray]:
    """The places of the points of each anchor; fewer anchors where only copies of them are left."""
    owner, pivots = np.zeros(len(points), np.int64), [0]
    distance = np.linalg.norm(points - points[0], axis=1)
    while len(pivots) < n_anchors:
        farthest = int(distance.argmax())
        if distance[farthest] == 0:
            break
        # A point nearer to its anchor than half the way to the new one can't change over.
        half_way = np.linalg.norm(points[pivots] - points[farthest], axis=1) / 2
        near = np.flatnonzero(distance >= half_way[owner])
        new = np.linalg.norm(points[near] - points[farthest], axis=1)
        taken = near[new < distance[near]]
        distance[taken], owner[taken] = new[new < distance[near]], len(pivots)
        pivots.append(farthest)
    order = np.argsort(owner, kind="stable")
    return [g for g in np.split(order, np.cumsum(np.bincount(owner, minlength=len(pivots)))[:-1]) if len(g)]


def build_tree(points: np.ndarray) -> Tree:
    """A tree over the rows of a matrix of whole numbers."""
    exact = points.astype(float)
    balls: list[tuple[int, int, int, float, np.ndarray]] = []
    leaves: dict[int, np.ndarray] = {}
    centres: list[np.ndarray] = []

    def add(left: int, right: int, members: np.ndarray) -> int:
        total = points[members].sum(axis=0, dtype=np.int64)
        centre = total / len(members)
        radius = float(((exact[members] - centre) ** 2).sum(axis=1).max() ** 0.5)
        balls.append((left, right, len(members), radius, total))
        centres.append(centre)
        return len(balls) - 1

    def grow(members: np.ndarray) -> int:
        n_anchors = int(np.ceil(min(len(members) ** 0.5, 2 * len(members) / LEAF_POINTS)))
        groups = ([members] if len(members) <= LEAF_POINTS else
                  [members[g] for g in split_among_anchors(exact[members], n_anchors)])
        if len(groups) == 1:
            leaves[len(balls)] = members
            return add(-1, -1, members)
        return join([(grow(g), g) for g in groups])

    def join(parts: list[tuple[int, np.ndarray]]) -> int:
        """Join the two balls that fit into the smallest one, until a single ball is left."""
        numbers, groups = map(list, zip(*parts))
        centre = np.array([centres[i] for i in numbers])
        radius = np.array([balls[i][3] for i in numbers])
        size = np.linalg.norm(centre[:, None] - centre, axis=2) + radius[:, None] + radius
        np.fill_diagonal(size, np.inf)
        for _ in range(len(parts) - 1):
            a, b = sorted(divmod(int(size.argmin()), len(parts)))
            groups[a] = np.concatenate([groups[a], groups[b]])
            numbers[a] = add(numbers[a], numbers[b], groups[a])
            centre[a], radius[a] = centres[-1], balls[-1][3]
            size[b], size[:, b] = np.inf, np.inf
            others = np.isfinite(size[a])
            size[a, others] = np.linalg.norm(centre[others] - centre[a], axis=1) + radius[others] + radius[a]
            size[:, a] = size[a]
        return numbers[a]

    grow(np.arange(len(points)))
    left, right, count, radius, sums = map(np.array, zip(*balls))
    start, row = np.zeros(len(balls), np.int64), np.empty(len(points), np.int64)
    for i in reversed(range(len(balls))):
        if left[i] < 0:
            row[start[i]:start[i] + count[i]] = leaves[i]
        else:
            start[left[i]], start[right[i]] = start[i], start[i] + count[left[i]]
    return Tree(points[row], row, left, right, start, count, radius, sums)


def assign(tree: Tree, entries: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray, np.ndarray]:
    """Nearest entry of every point, by whole balls where possible.

    Returns the balls owned by each entry, then the points outside them with their entries.
    """
    owned: list[list[np.ndarray]] = [[] for _ in entries]
    loose: list[tuple[np.ndarray, np.ndarray]] = []
    exact = entries.astype(float)
    between, length = np.linalg.norm(exact[:, None] - exact, axis=2), (exact ** 2).sum(axis=1)
    balls, lists = np.array([len(tree.count) - 1]), np.ones((1, len(entries)), bool)
    while len(balls):
        centre = tree.sums[balls] / tree.count[balls, None]
        score = np.where(lists, length - 2 * centre @ exact.T, np.inf)
        best = score.argmin(axis=1)
        lead = score - score[np.arange(len(balls)), best][:, None]
        slack = 1e-9 * (1 + length.max() + (centre ** 2).sum(axis=1))
        lists = lists & (lead <= 2 * tree.radius[balls, None] * between[best] + slack[:, None])
        single = lists.sum(axis=1) == 1
        for entry in set(best[single].tolist()):
            owned[entry].append(balls[single & (best == entry)])
        leaf = ~single & (tree.left[balls] < 0)
        if leaf.any():
            loose.append(_assign_points(tree, balls[leaf], lists[leaf], entries))
        inner = ~single & ~leaf
        lists = np.repeat(lists[inner], 2, axis=0)
        balls = np.stack([tree.left[balls[inner]], tree.right[balls[inner]]], axis=1).ravel()
    none = np.zeros(0, np.int64)
    return ([np.concatenate([none, *b]) for b in owned], np.concatenate([none, *[p for p, _ in loose]]),
            np.concatenate([none, *[e for _, e in loose]]))


def _points_of(tree: Tree, balls: np.ndarray) -> np.ndarray:
    """Places of the points of balls, one ball after the other."""
    count = tree.count[balls]
    return np.arange(count.sum()) + np.repeat(tree.start[balls] - (np.cumsum(count) - count), count)


def _assign_points(tree: Tree, balls: np.ndarray, lists: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compare the points of balls one by one with the entries on their balls' lists; ties go to the first."""
    places = _points_of(tree, balls)
    ball = np.repeat(np.arange(len(balls)), tree.count[balls])
    nearest, distance = np.zeros(len(places), np.int64), np.full(len(places), np.iinfo(np.int64).max)
    for entry in np.flatnonzero(lists.any(axis=0)):
        some = np.flatnonzero(lists[ball, entry])
        new = ((tree.points[places[some]] - entries[entry]) ** 2).sum(axis=1)
        closer = new < distance[some]
        nearest[some[closer]], distance[some[closer]] = entry, new[closer]
    return places, nearest


def _store(tree: Tree) -> dict[str, bytes]:
    return {name: np.ascontiguousarray(getattr(tree, name), kind).tobytes() for name, kind in _TYPES.items()}


def _load(stored: dict[str, bytes]) -> Tree:
    arrays = {name: np.frombuffer(stored[name], kind).astype(kind[1:] if kind == "<f8" else np.int64)
              for name, kind in _TYPES.items()}
    for name in ("points", "sums"):
        arrays[name] = arrays[name].reshape(-1, max(1, len(arrays[name]) // len(arrays["row" if name == "points" else "left"])))
    return Tree(**arrays)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(SCALE * vectors.astype(float)), -LARGEST, LARGEST).astype(np.int64)


def build_trees(vectors: DataFrame, vector_col: str, n_parts: int) -> DataFrame:
    """``(rows, trees)``: groups of rows without their vector, and a tree for each part of the vectors."""
    others = [c for c in vectors.columns if c != vector_col]
    source = vectors.select(*[f"`{c}`" for c in others], f"`{vector_col}`")
    schema = T.StructType([T.StructField("rows", list_type(source.schema.fields[:-1])),
                           *T.StructType.fromDDL("trees array<struct<%s>>" % ",".join(f"{n}:binary" for n in _TYPES))])

    def task(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            width = len(batch.column(len(others))[0])
            step = max(1, TREE_COMPONENTS // width)
            for at in range(0, batch.num_rows, step):
                group = batch.slice(at, step)
                values = group.column(len(others)).flatten().to_numpy(zero_copy_only=False)
                parts = np.split(whole_numbers(values.reshape(-1, width)), n_parts, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [to_list(group.columns[:-1], others),
                     pa.array([[_store(build_tree(part)) for part in parts]], to_arrow(schema["trees"].dataType))],
                    names=["rows", "trees"])

    return source.mapInArrow(task, schema)


def to_arrow(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)


def move_entries(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry at the mean of the parts nearest to it, rounded down; entries without parts stay."""
    n_parts, n_entries, width = codebooks.shape

    def task(batches):
        sums = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            for stored in batch.column(0):
                for part, tree in enumerate(map(_load, stored.as_py())):
                    owned, places, nearest = assign(tree, codebooks[part])
                    for entry, balls in enumerate(owned):
                        points = tree.points[places[nearest == entry]]
                        sums[part, entry, :width] += tree.sums[balls].sum(axis=0) + points.sum(axis=0)
                        sums[part, entry, width] += tree.count[balls].sum() + len(points)
        at = np.indices(sums.shape).reshape(3, -1)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (*at, sums.ravel())],
                                         names=["part", "entry", "component", "total"])

    # One row per part, entry and component: as many as the codebooks have numbers.
    totals = np.zeros((n_parts, n_entries, width + 1), np.int64)
    for row in (trees.select("trees").mapInArrow(task, "part long, entry long, component long, total long")
                .groupBy("part", "entry", "component").agg(F.sum("total").alias("total")).collect()):
        totals[row["part"], row["entry"], row["component"]] = row["total"]
    count = totals[:, :, width:]
    return np.where(count > 0, totals[:, :, :width] // np.maximum(count, 1), codebooks)


def encode(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The rows of ``build_trees`` with ``code`` (a byte per part) and ``error`` (squared distance)."""
    fields = trees.schema["rows"].dataType.elementType.fields
    schema = T.StructType([*fields, *T.StructType.fromDDL("code binary, error long")])

    def task(batches):
        for batch in batches:
            for rows, stored in zip(*batch.columns):
                columns = to_columns(rows)
                codes, error = np.zeros((len(columns[0]), len(codebooks)), np.uint8), np.zeros(len(columns[0]), np.int64)
                for part, tree in enumerate(map(_load, stored.as_py())):
                    owned, places, nearest = assign(tree, codebooks[part])
                    code = np.zeros(len(tree.row), np.int64)
                    code[places] = nearest
                    for entry, balls in enumerate(owned):
                        code[_points_of(tree, balls)] = entry
                    codes[tree.row, part] = code
                    error[tree.row] += ((tree.points - codebooks[part][code]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([*columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                                                 names=[f.name for f in schema])

    return trees.mapInArrow(task, schema)


def compress_vectors(df: DataFrame, id_col: str, vector_col: str, n_parts: int = 8, n_entries: int = 16,
                     rounds: int = 6, keep: list[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """Rows with ``code`` and ``error``, and the codebooks (part, entry, component).

    Components are scaled by ``SCALE`` and rounded down.  Codebooks start as the parts of the
    vectors with the smallest ids and are moved ``rounds`` times.  Rows are left out whose vector is
    null, holds a null or a number that isn't finite, or differs in length from the
    vector with the smallest id.  Of fewer rows than entries, each starts one; ids that are
    null come last, and repeated rows count each.  ``keep`` names the columns to return, all but the vector by
    default; the vector itself can't be kept, and columns named like a new one are replaced.
    """
    if not 1 <= n_entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    ensure_checkpoint_dir(df.sparkSession)
    vector = F.col(f"`{vector_col}`")
    kept = df.filter(usable(vector) & (F.size(vector) > 0) & (F.size(vector) % n_parts == 0))
    first = lambda rows: [r[0] for r in rows.orderBy(F.col(f"`{id_col}`").asc_nulls_last(), vector)
                          .select(vector).limit(n_entries).collect()]
    seeds = first(kept)
    width = len(seeds[0]) if seeds else n_parts
    kept = kept.filter(F.size(vector) == width)
    if any(len(v) != width for v in seeds):
        seeds = first(kept)
    codebooks = whole_numbers(np.array(seeds).reshape(-1, width)).reshape(len(seeds), n_parts, width // n_parts).swapaxes(0, 1)
    columns = [c for c in (df.columns if keep is None else keep) if c.lower() not in ("code", "error") and c != vector_col]
    trees = build_trees(kept.select(*[f"`{c}`" for c in columns], vector), vector_col, n_parts).checkpoint()
    for _ in range(rounds if seeds else 0):
        codebooks = move_entries(trees, codebooks)
    return encode(trees, codebooks), codebooks
