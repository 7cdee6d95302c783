"""Nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is filed under one of its leaves. A
query visits leaves best bin first: a priority queue holds the branches passed by, and the
closest one is opened next. How many leaves it visits is calibrated on vectors whose true
neighbours are known from a full comparison, so that the wanted recall is reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetally.llm.common import stored


@dataclass
class Tree:
    """``centres`` of each inner node's children, and what they are: a child ``c`` is the
    inner node ``c``, or if negative the leaf ``-c - 1``. Node 0 is the root."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the closest centres."""
        out = np.zeros(len(vectors), np.int32)
        todo = [(0, np.arange(len(vectors)))] if self.children else []
        while todo:
            node, rows = todo.pop()
            nearest = _squares(vectors[rows], self.centres[node]).argmin(1)
            for i, child in enumerate(self.children[node]):
                own = rows[nearest == i]
                if child < 0:
                    out[own] = -child - 1
                elif len(own):
                    todo.append((child, own))
        return out

    def visits(self, vector: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves in best-bin-first order."""
        if not self.children:
            return [0]
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(-node - 1)
                continue
            for distance, child in zip(_squares(vector[None], self.centres[node])[0].tolist(), self.children[node]):
                heapq.heappush(queue, (distance, child))
        return found


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def fit_tree(sample: np.ndarray, branches: int = 8, leaf_rows: int = 48, rounds: int = 8) -> Tree:
    """Splits the sample by k-means, and each part again, down to ``leaf_rows`` rows."""
    tree, random = Tree(), np.random.default_rng(7)

    def split(rows: np.ndarray) -> int:
        points = sample[rows]
        different = np.unique(points, axis=0)
        if len(rows) <= leaf_rows or len(different) < branches:
            tree.leaves += 1
            return -tree.leaves
        centres = different[random.choice(len(different), branches, replace=False)]
        for _ in range(rounds):
            nearest = _squares(points, centres).argmin(1)
            centres = np.stack([points[nearest == i].mean(0) if (nearest == i).any() else centres[i]
                                for i in range(branches)])
        nearest = _squares(points, centres).argmin(1)
        used = np.unique(nearest)
        if len(used) == 1:
            tree.leaves += 1
            return -tree.leaves
        node = len(tree.children)
        tree.centres.append(centres[used])
        tree.children.append([])
        tree.children[node].extend(split(rows[nearest == i]) for i in used)
        return node

    split(np.arange(len(sample)))
    return tree


def _matrix(column: pa.Array) -> np.ndarray:
    values = np.asarray(column.flatten(), np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def _nearest(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, sizes: np.ndarray, k: int,
             visited: list[np.ndarray] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the places in ``ids`` of its ``k`` nearest and their Euclidean distances.

    ``sizes`` says how many ids each row has, one after the other; ``visited``, which rows a query
    may find. Ties go to the smaller id. One matrix product picks the rows that can be among the
    nearest, allowing for its rounding; only their distances are worked out exactly.
    """
    ends, length = np.cumsum(sizes), (rows * rows).sum(1)
    for start in range(0, len(queries), step := max(1, (4 << 20) // max(len(rows), 1))):
        for q, square in enumerate(length - 2 * queries[start:start + step] @ rows.T, start):
            query = queries[q]
            near = np.arange(len(rows)) if visited is None else np.flatnonzero(visited[q])
            if len(near) > k:
                most = np.partition(square[near], k - 1)[k - 1] + 1e-10 * (length[near].max() + query @ query)
                near = near[square[near] <= most] if np.isfinite(most) else near
            difference = rows[near] - query
            distance = np.repeat(np.sqrt(np.einsum("ij,ij->i", difference, difference)), sizes[near])
            at = np.concatenate([np.arange(ends[r] - sizes[r], ends[r]) for r in near]) if len(near) else np.zeros(0, np.int64)
            best = np.lexsort((ids[at], distance))[:k]
            yield at[best], distance[best]


def _bins(leaves: dict[int, int], block: int) -> dict[int, tuple[int, int]]:
    """Puts leaves side by side into bins of about ``block`` rows: the bin of each leaf, and into how
    many parts the bin is split. Only a leaf that is larger by itself is split, in a bin of its own."""
    found, number, filled = {}, 0, 0
    for leaf, rows in sorted(leaves.items()):
        if filled and filled + rows > block:
            number, filled = number + 1, 0
        found[leaf], filled = (number, -(-rows // block)), filled + rows
    return found


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, all components finite, one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.97,
                       sample: int = 20_000, checked: int = 200, block: int = 16_384) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest other rows of each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on its columns.
    ``score`` is the Euclidean distance in double precision, ranks start at 1, and ties go to
    the smaller ``vec_id``. The tree is fitted on about ``sample`` vectors and calibrated on
    about ``checked``; all vectors are indexed. Neighbouring leaves share a bin of about ``block``
    rows, and a larger leaf is spread over several tasks. There a query is compared with all
    leaves it visits at once, and one row with its best comes back. Equal vectors are searched
    once, and of each only the ``k + 1`` smallest ids can matter.

    Left out are rows without id and vectors that are null or zero, that hold a null or
    non-finite component, or whose length is not the most common one. Rows that share the
    query's id never count as its neighbours. Fewer than ``k`` other rows give fewer ranks.
    """
    number = "float" if isinstance(vectors.schema["embedding"].dataType.elementType, T.FloatType) else "double"
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{number}>"), F.coalesce(is_query, F.lit(False)).alias("query"))
    sizes = rows.groupBy(F.size("embedding").alias("d")).agg(F.count(F.lit(1)).alias("n")).collect()
    if not sizes:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    dimension = max(sizes, key=lambda r: (r.n, r.d)).d
    n = sum(r.n for r in sizes)
    rows = rows.where(F.size("embedding") == dimension)

    def drawn(most: int, seed: int) -> np.ndarray:
        chosen = rows.where(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(2 ** 31)) < int(min(1.0, most / n) * 2 ** 31))
        return np.array([r.embedding for r in chosen.select("embedding").collect()], np.float64).reshape(-1, dimension)

    tree = fit_tree(drawn(sample, 1))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaf_of(_matrix(batch["embedding"]))))

    order = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    members = (rows.select("vec_id", "embedding").withColumn("place", order).where(F.col("place") <= k + 1)
               .groupBy("embedding").agg(F.collect_list("vec_id").alias("ids"))
               .mapInArrow(file, f"embedding array<{number}>, ids array<long>, leaf int"))
    members = stored(members, "leaves")
    most = _calibrated(members, tree, drawn(checked, 2), k, recall)

    # At most as many rows as the tree has leaves.
    bins = _bins({r.leaf: r["count"] for r in members.groupBy("leaf").count().collect()}, block)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, found, leaves, parts = [], [], [], []
            for i, vector in enumerate(_matrix(batch["embedding"])):
                inside = {}
                for leaf in tree.visits(vector, most):
                    if leaf in bins:
                        inside.setdefault(bins[leaf], []).append(leaf)
                for (bin_, split), visited in inside.items():
                    for part in range(split):
                        own.append(i), found.append(bin_), parts.append(part), leaves.append(visited)
            out = batch.take(pa.array(own, pa.int64()))
            for name, values, kind in (("bin", found, pa.int32()), ("part", parts, pa.int32()), ("leaves", leaves, pa.list_(pa.int32()))):
                out = out.append_column(name, pa.array(values, kind))
            yield out

    asked = stored(rows.where("query").groupBy("embedding").agg(F.min("vec_id").alias("asked")), "queries")
    groups = max(1, -(-asked.count() // block))
    left = (asked.mapInArrow(visit, f"embedding array<{number}>, asked long, bin int, part int, leaves array<int>")
            .withColumn("group", F.pmod(F.xxhash64("asked"), F.lit(groups)).cast("int")))
    places = rows.sparkSession.createDataFrame([(leaf, *own) for leaf, own in bins.items()], "leaf int, bin int, parts int")
    right = (members.join(F.broadcast(places), "leaf").withColumn("part", F.pmod(F.xxhash64(F.col("ids")[0]), "parts").cast("int"))
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).drop("parts"))

    def compare(queries: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(own):
            return pd.DataFrame({"asked": [], "near": [], "scores": []})
        ids, leaf = np.concatenate(own.ids.tolist()), own.leaf.to_numpy()
        found = list(_nearest(np.stack(queries.embedding).astype(np.float64), np.stack(own.embedding).astype(np.float64), ids,
                              own.ids.map(len).to_numpy(), k + 1, [np.isin(leaf, x) for x in queries.leaves]))
        return pd.DataFrame({"asked": queries.asked.to_numpy(), "near": [ids[at] for at, _ in found],
                             "scores": [score for _, score in found]})

    key = ["bin", "part", "group"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(
        compare, "asked long, near array<long>, scores array<double>")
    # k + 1 for each bin that a query visits.
    found = found.groupBy("asked").agg(F.slice(F.array_sort(F.flatten(F.collect_list(F.arrays_zip(
        F.col("scores").alias("score"), F.col("near").alias("vec_id"))))), 1, k + 1).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (rows.where("query").select(F.col("vec_id").alias("query_id"), "embedding").join(asked, "embedding")
            .join(found, "asked").select("query_id", F.posexplode(others).alias("place", "near"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score"))


def _calibrated(members: DataFrame, tree: Tree, checked: np.ndarray, k: int, recall: float) -> int:
    """How many leaves to visit so that the checked vectors find ``recall`` of their true
    nearest rows, which a comparison with all members gives."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf, at = np.asarray(batch["leaf"]), np.arange(batch.num_rows)
                for q, (row, score) in enumerate(_nearest(checked, _matrix(batch["embedding"]), at, np.ones_like(at), k + 1)):
                    yield pa.RecordBatch.from_pydict({"query": np.full(len(row), q), "leaf": leaf[row], "score": score})
    if not len(checked):
        return tree.leaves
    best = F.row_number().over(Window.partitionBy("query").orderBy("score"))
    true = (members.select("embedding", "leaf").mapInArrow(run, "query long, leaf int, score double")
            .withColumn("place", best).where(F.col("place") <= k + 1).collect())
    places = [{leaf: i for i, leaf in enumerate(tree.visits(x, tree.leaves))} for x in checked]
    needed = np.sort([places[r["query"]][r.leaf] + 1 for r in true])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])
