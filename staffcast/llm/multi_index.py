"""Near-duplicate vectors through an inverted multi-index.

Each unit vector is cut into halves with a codebook of their own; the pairs of
nearest codewords form the cells of a grid. A vector lies in one cell and visits
further cells in order of their distance, as far as a target recall needs; that
is measured on the neighbours of some vectors in the whole table. Within a cell every visitor is compared exactly; large cells are
cut into blocks of members, past which the cell's vectors stream.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.components import components
from staffcast.llm.streams import spanning_edges, stored
from staffcast.sources.tables import read_table


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    vectors = vectors.astype(float)
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def codebook(points: np.ndarray, size: int, seed: int = 5, rounds: int = 12) -> np.ndarray:
    """Centres of a k-means clustering of the points."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances between points and centres."""
    return np.maximum((points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1), 0)


def margins(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each point from the border beyond which each other centre is the nearest."""
    square = distances(points, centres)
    own = square.argmin(axis=1)
    apart = np.sqrt(distances(centres, centres))[own]
    gap = square - square[np.arange(len(points)), own][:, None]
    return np.where(apart > 0, gap / np.maximum(2 * apart, 1e-12), 0) ** 2


def visits(left: np.ndarray, right: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Cells of one vector in order of distance, its own first, up to a squared distance of ``reach``.

    ``left`` and ``right`` are its squared margins to the codewords of the
    halves. The two sorted sequences are merged by their sums.
    """
    i, j = np.flatnonzero(left <= reach), np.flatnonzero(right <= reach)
    sums = left[i][:, None] + right[j][None, :]
    a, b = np.nonzero(sums <= reach)
    order = np.argsort(sums[a, b], kind="stable")
    return i[a[order]], j[b[order]]


ASKED = 1000  # vectors whose neighbours are measured
STEPS = 64  # steps in which the reach is measured


def reach_for(vectors: DataFrame, asked: np.ndarray, labels: np.ndarray, books: tuple[np.ndarray, np.ndarray],
              threshold: float, recall: float) -> tuple[float, float]:
    """How far vectors must visit cells for a target recall, and the recall measured there.

    All neighbours of the ``asked`` vectors are found in the whole table, and
    for each the squared distance at which one of the two visits the other's
    cell. Every asked vector counts the same, however many neighbours it has.

    Two neighbours lie on either side of the borders between their cells, one
    border for each half, so the squared distances at which either visits the
    other add up to no more than their own, 2 (1 - threshold); half of it always
    suffices. That is taken where a recall of 1 is asked for, or where too few
    vectors have neighbours.
    """
    limit, half = 1 - threshold, books[0].shape[1]
    own = margins(asked[:, :half], books[0]), margins(asked[:, half:], books[1])
    cell = distances(asked[:, :half], books[0]).argmin(axis=1), distances(asked[:, half:], books[1]).argmin(axis=1)
    if recall >= 1:
        return limit, 1.0

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(asked), STEPS), np.int64)
        for frame in frames:
            frame = frame[frame["vector"].str.len() == asked.shape[1]]
            for start in range(0, len(frame), 2000):
                part = frame.iloc[start:start + 2000]
                points = unit(np.stack(part["vector"]))
                cosine = asked @ points.T
                near = (cosine >= threshold) & (cosine < 1 - 1e-12) & (labels[:, None] == part["label"].to_numpy()[None, :])
                kept = np.flatnonzero(near.any(axis=0))
                a, b = np.nonzero(near[:, kept])
                points = points[kept]
                theirs = margins(points[:, :half], books[0]), margins(points[:, half:], books[1])
                at = distances(points[:, :half], books[0]).argmin(axis=1), distances(points[:, half:], books[1]).argmin(axis=1)
                needed = np.minimum(theirs[0][b, cell[0][a]] + theirs[1][b, cell[1][a]], own[0][a, at[0][b]] + own[1][a, at[1][b]])
                np.add.at(counts, (a, np.minimum(np.ceil(needed / limit * (STEPS - 1)), STEPS - 1).astype(int)), 1)
        a, step = np.nonzero(counts)
        yield pd.DataFrame({"asked": a, "step": step, "links": counts[a, step]})

    found = vectors.select("label", "vector").mapInPandas(measure, "asked int, step int, links long").groupBy("asked", "step").agg(
        F.sum("links").alias("links")).toPandas()
    share = np.zeros((len(asked), STEPS))
    share[found["asked"], found["step"]] = found["links"]
    share = share[share.any(axis=1)]
    if len(share) < 20:
        return limit, 1.0
    reached = (share / share.sum(axis=1, keepdims=True)).mean(axis=0).cumsum()
    # One step more, for neighbours unlike those measured.
    step = min(int(np.argmax(reached >= min(recall, reached[-1]))) + 1, STEPS - 1)
    return limit * step / (STEPS - 1), float(reached[step])


def near_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", recall: float = 0.999, sample_rows: int = 20_000, cell_rows: int = 500,
                 block_rows: int = 1000) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``, and group what is linked.

    Equal vectors are compared once. The codebooks are fitted on at most
    ``sample_rows`` vectors and grow with the table, so cells hold about
    ``cell_rows``. Cells are visited as far as finds the share ``recall`` of
    links (see :func:`reach_for`); 1 finds every link. Only vectors of at
    least ``threshold`` are ever linked.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (the row
    whose id that is). Vectors that are null, zero or hold null or non-finite
    components, and those without a label, link with nothing. Vectors of
    different lengths are not compared. Repeated ids are not expected.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    keyed = rows.select("vec_id", F.when(usable, F.struct("label", "vector")).alias("key"))
    single = stored(keyed.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
                    .select("rep", "copies", "key.label", "key.vector"), "vectors")
    found = _links(single, threshold, recall, sample_rows, cell_rows, block_rows)
    classes = single.select(F.struct("label", "vector").alias("key"), "rep", "copies")
    if found is not None:
        links = found.where("other is null").groupBy("rep").agg(F.sum("links").alias("links"))
        groups = components(found.where("other is not null"), "rep", "other").withColumnRenamed("node", "rep")
        classes = classes.join(links, "rep", "left").join(groups, "rep", "left")
    else:
        classes = classes.withColumns({"links": F.lit(0), "component": F.lit(None).cast("long")})
    own = classes.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "rep").alias("component_id"))
    joined = keyed.join(own, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return joined.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _links(single: DataFrame, threshold: float, recall: float, sample_rows: int, cell_rows: int, block_rows: int) -> DataFrame | None:
    """Numbers of links (``rep``, ``links``) and edges (``rep``, ``other``) that connect whatever is linked."""
    total = single.count()
    sample = single.orderBy(F.xxhash64("rep")).limit(sample_rows).select("label", "vector").toPandas()
    labels, sample = sample["label"], sample["vector"]
    if total < 2:
        return None
    width = sample.map(len).mode()[0]
    fits = sample.map(len) == width
    points = unit(np.stack(sample[fits]))
    half, codes = width // 2 or 1, int(min(1024, max(1, round(sqrt(total / cell_rows)))))
    books = codebook(points[:, :half], codes), codebook(points[:, half:], codes)
    reach, _ = reach_for(single, points[:ASKED], labels[fits].to_numpy()[:ASKED], books, threshold, recall)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 2000):
                part = frame.iloc[start:start + 2000]
                same = np.array([len(v) == width for v in part["vector"]])
                cells = [[-len(v)] for v in part["vector"]]
                if same.any():
                    points = unit(np.stack(part["vector"][same]))
                    left, right = margins(points[:, :half], books[0]), margins(points[:, half:], books[1])
                    for at, a, b in zip(np.flatnonzero(same), left, right):
                        i, j = visits(a, b, reach)
                        cells[at] = (i * len(books[1]) + j).tolist()
                yield part.assign(cells=cells)

    placed = stored(single.mapInPandas(place, f"rep long, copies long, label string, vector {dict(single.dtypes)['vector']}, cells array<int>"), "cells")
    sizes = placed.groupBy("label", F.col("cells")[0].alias("cell")).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    visiting = placed.withColumn("cell", F.explode("cells")).join(sizes, ["label", "cell"])
    own = F.pmod(F.xxhash64("rep"), F.col("blocks"))
    dealt = visiting.withColumns({
        "home": F.col("cells")[0] == F.col("cell"),
        "at": F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)),
    }).withColumn("member", F.col("home") & (own == F.col("at")))
    dealt = dealt.withColumn("block", F.xxhash64("label", "cell", "at")).drop("label", "blocks", "at")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return meetings(frames, threshold)

    sort = dealt.repartition("block").sortWithinPartitions("block", F.desc("member"), "rep")
    return stored(sort.mapInPandas(compare, "rep long, other long, links long"), "links")


def pieces(frames: Iterable[pd.DataFrame], rows: int = 1000) -> Iterator[tuple[int, bool, pd.DataFrame]]:
    """Cut sorted frames into pieces of at most ``rows`` members or other rows of one block."""
    for frame in frames:
        block, member = frame["block"].to_numpy(), frame["member"].to_numpy()
        cuts = np.flatnonzero((block[1:] != block[:-1]) | (member[1:] != member[:-1])) + 1
        for first, last in zip([0, *cuts], [*cuts, len(frame)]):
            for start in range(first, last, rows):
                yield block[start], member[start], frame.iloc[start:min(start + rows, last)]


def meetings(frames: Iterable[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Links between each block's members and all its rows, which are sorted by block, members first.

    Only the members are held; the other rows pass by, however many there are.
    """
    for _, block in groupby(pieces(frames), key=lambda x: x[0]):
        members = None
        for member, parts in groupby(block, key=lambda x: x[1]):
            found = (part for _, _, part in parts)
            if member:
                held = list(found)
                members, found = Members(pd.concat(held)), iter(held)
            if members is None:
                break
            for part in found:
                yield from members.meet(part, threshold)
        if members is not None:
            yield from members.met_alone()


class Members:
    """A block's members, which count each link of two vectors once on either side.

    Vectors at home in one cell meet there in both orders. A visitor meets a
    member in the member's cell; if the member visits the visitor's cell too,
    each of the meetings counts for the visitor alone.
    """

    def __init__(self, members: pd.DataFrame) -> None:
        self.ids, self.copies = members["rep"].to_numpy(), members["copies"].to_numpy()
        self.targets = unit(np.stack(members["vector"]))
        self.visited = [set(c) for c in members["cells"]]
        self.extra = np.zeros(len(members), np.int64)

    def meet(self, part: pd.DataFrame, threshold: float) -> Iterator[pd.DataFrame]:
        """Links and connecting edges of some rows of the block with its members."""
        reps, home, ids = part["rep"].to_numpy(), part["home"].to_numpy(), self.ids
        hit = (unit(np.stack(part["vector"])) @ self.targets.T >= threshold) & (reps[:, None] != ids)
        linked = hit.any(1)
        if not linked.any():
            return
        cells = part["cells"].tolist()
        for cell in {c[0] for c, own in zip(cells, home) if not own}:
            rows = np.flatnonzero([c[0] == cell and not own for c, own in zip(cells, home)])
            alone = np.array([cell not in v for v in self.visited])
            self.extra += (hit[rows] * part["copies"].to_numpy()[rows][:, None]).sum(0) * alone
        nodes, at = np.unique(np.concatenate([reps, ids]), return_inverse=True)
        edges = spanning_edges(hit, at[:len(reps)], at[len(reps):], len(nodes))
        yield pd.DataFrame({"rep": reps[linked], "other": None, "links": (hit * self.copies).sum(1)[linked]}).astype({"other": "Int64"})
        if edges:
            a, b = np.array(edges).T
            yield pd.DataFrame({"rep": nodes[a], "other": pd.array(nodes[b], "Int64"), "links": 0})

    def met_alone(self) -> Iterator[pd.DataFrame]:
        """Links of members with visitors whose own cells they don't visit."""
        more = self.extra > 0
        if more.any():
            yield pd.DataFrame({"rep": self.ids[more], "other": None, "links": self.extra[more]}).astype({"other": "Int64"})


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return near_vectors(read_table(spark, folder, "embeddings"))
