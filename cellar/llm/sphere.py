"""Embedding near-duplicates by spherical-cap filters.

Every vector is keyed by the filter directions it leans towards by more than a
threshold; two vectors at a small angle share most of them. The directions form a
random product code: the space is turned at random and cut into blocks, each block has
its own list of directions, and a filter is one choice per block. A vector's filters are
then found by list decoding, from one short list of inner products per block, and never
by trying every filter.

Two random vectors also share a filter now and then. So the filters get narrower as the
vectors get more, and every vector has a sketch of 128 signs, by which nearly all of those
pairs are left out before a vector is moved.

Vectors that lean towards the same direction and are linked to one of them travel as one
group, which has the filters of all its members. Groups that share a filter are compared
exactly, member by member, as one product of matrices. Thousands of near copies are a few
groups, so no table ever holds a row for each of their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.jobs.context import materialize
from cellar.llm.batches import parts
from cellar.llm.components import connected_components

MIN_COSINE = 0.93
#: Most vectors in a group; more near copies make more groups.
GROUP = 256
#: Directions per block among which a vector's home is chosen; few, so that near copies have the same one.
HOMES = 32
#: Signs in a sketch. Two vectors differ in a share of them that is their angle as a part of a half turn.
SIGNS = 128


@dataclass(frozen=True)
class Filters:
    """``codes ** 2`` filters; a vector takes those it exceeds by ``threshold`` standard deviations.

    The threshold is lower for a vector that few directions lie near, so that every vector
    has ``least`` filters. At the defaults random vectors of 64 dimensions take about 50, and
    under one in a thousand random pairs at cosine 0.93 shares none. More codes with a higher threshold
    make the filters narrower, which suits more vectors. Below 16 dimensions the directions are
    too few to tell vectors apart well, and more pairs are missed.
    """

    codes: int = 256
    threshold: float = 3.1
    least: int = 24
    seed: int = 7


def filters_for(vectors: int) -> Filters:
    """Narrower filters for more vectors, and more of them for each vector, so that as many links are found."""
    if vectors <= 5_000:
        return Filters()
    if vectors <= 200_000:
        return Filters(codes=512, threshold=3.7, least=32)
    return Filters(codes=1024, threshold=4.1, least=40)


@lru_cache(maxsize=8)
def _directions(filters: Filters, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation and, for each of two blocks, its unit directions."""
    rng = np.random.default_rng(filters.seed)
    turn = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
    half = dims // 2
    codes = [rng.standard_normal((filters.codes, max(1, d))) for d in (half, dims - half)]
    return turn, [c / np.linalg.norm(c, axis=1, keepdims=True) for c in codes]


def _sketches(unit: np.ndarray, seed: int) -> np.ndarray:
    """On which side of 128 random planes each vector lies, as the bits of two numbers."""
    planes = np.random.default_rng([seed, 1]).standard_normal((unit.shape[1], SIGNS))
    return np.packbits(unit @ planes > 0, axis=1).view(np.int64)


def _most_signs(min_cosine: float) -> int:
    """Signs in which two vectors at the least cosine differ at most, but for one pair in some 100,000."""
    share = np.arccos(min_cosine) / np.pi
    return int(np.ceil(SIGNS * share + 4.5 * np.sqrt(SIGNS * share * (1 - share))))


def list_decode(unit: np.ndarray, filters: Filters) -> tuple[np.ndarray, np.ndarray]:
    """``(row, filter)`` for every filter that a unit vector exceeds."""
    n, dims = unit.shape
    turn, (first, second) = _directions(filters, dims)
    turned, half = unit @ turn, dims // 2
    x = turned[:, :half] @ first[:, : max(half, 1)].T if half else np.zeros((n, filters.codes))
    y = turned[:, half:] @ second.T
    order = np.argsort(-y, axis=1)
    y = np.take_along_axis(y, order, axis=1)
    top = min(filters.least, filters.codes)  # the best sums are sums of these
    best = (-np.sort(-x, axis=1)[:, :top, None] + y[:, None, :top]).reshape(n, -1)
    least = np.minimum(filters.threshold * np.sqrt(2 / dims), np.partition(best, -top, axis=1)[:, -top])
    rows, codes = np.nonzero(x + y[:, :1] >= least[:, None] - 1e-12)
    need = least[rows] - x[rows, codes] - 1e-12
    out_rows, out_filters = [], []
    for rank in range(filters.codes):  # ends once no vector's next best direction suffices
        enough = y[rows, rank] >= need
        rows, codes, need = rows[enough], codes[enough], need[enough]
        if not len(rows):
            break
        out_rows.append(rows)
        out_filters.append(codes * filters.codes + order[rows, rank])
    return np.concatenate(out_rows), np.concatenate(out_filters)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(-1, dims)


def _by_dims(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each vector length."""
    sizes = np.asarray(pc.list_value_length(batch[column]))
    for dims in np.unique(sizes):
        yield int(dims), batch.take(pa.array(np.flatnonzero(sizes == dims)))


def _group_up(unit: np.ndarray, min_cosine: float) -> Iterator[np.ndarray]:
    """Rows in groups: a first vector and those of the later ones that link to it."""
    rest = np.arange(len(unit))
    while len(rest):
        near = unit[rest] @ unit[rest[0]] >= min_cosine
        near[0] = True
        near[np.flatnonzero(near)[GROUP:]] = False
        yield rest[near]
        rest = rest[~near]


def near_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE, filters: Filters = Filters()) -> DataFrame:
    """``group, label, dims, members, copies, vecs, filters, signs, more_signs, reach``: each unit ``vec`` in one group of linked vectors.

    ``group`` is the first of ``members``, and all others link to it. ``signs`` and ``more_signs`` are the sketch of the first, and
    ``reach`` the number of signs by which the others may differ from it. Vectors are sorted by
    the direction that they lean towards most, so that near copies stand together; a
    direction with very many vectors is spread over tasks.
    """
    label = vectors.schema["label"].dataType.simpleString()

    def housed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, part in _by_dims(batch, "vec"):
                turn, (first, second) = _directions(filters, dims)
                turned, half = _matrix(part["vec"], dims) @ turn, dims // 2
                x = (turned[:, :half] @ first[:HOMES, : max(half, 1)].T).argmax(axis=1) if half else 0
                home = (x * HOMES + (turned[:, half:] @ second[:HOMES].T).argmax(axis=1)) * 4096 + dims
                yield part.append_column("home", pa.array(home, pa.int64()))

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 2000):
            for dims, part in _by_dims(batch, "vec"):
                unit = _matrix(part["vec"], dims)
                rows, keys = list_decode(unit, filters)
                keys = np.split(keys[np.argsort(rows, kind="stable")], np.cumsum(np.bincount(rows, minlength=len(unit)))[:-1])
                places = pc.rank(part["label"], tiebreaker="min").to_numpy(), part["home"].to_numpy()
                starts = np.flatnonzero(np.any([np.diff(p) != 0 for p in places], axis=0)) + 1
                found = [
                    at[0] + group
                    for at in np.split(np.arange(len(unit)), starts)
                    for group in _group_up(unit[at], min_cosine)
                ]
                node, copies = part["node"].to_numpy(), part["copies"].to_numpy()
                heads = np.array([g[0] for g in found])
                first = part.take(pa.array(heads))
                least = np.array([(unit[g] @ unit[g[0]]).min() if len(g) > 1 else 1.0 for g in found])
                sketch = _sketches(unit[heads], filters.seed)
                reach = np.ceil(1.2 * SIGNS * np.arccos(np.clip(least, -1, 1)) / np.pi)
                yield pa.RecordBatch.from_arrays(
                    [
                        first["node"],
                        first["label"],
                        pa.array(np.full(len(found), dims)),
                        pa.array([node[g] for g in found], pa.list_(pa.int64())),
                        pa.array([copies[g] for g in found], pa.list_(pa.int64())),
                        pa.array([unit[g].tobytes() for g in found], pa.binary()),
                        pa.array([np.unique(np.concatenate([keys[i] for i in g])) for g in found], pa.list_(pa.int64())),
                        pa.array(sketch[:, 0]),
                        pa.array(sketch[:, 1]),
                        pa.array(reach.astype(np.int32)),
                    ],
                    names=["group", "label", "dims", "members", "copies", "vecs", "filters", "signs", "more_signs", "reach"],
                )

    homes = vectors.select("node", "copies", "label", "vec").mapInArrow(
        housed, f"node long, copies long, label {label}, vec array<double>, home long"
    )
    place = ["label", "home", "node"]
    return homes.repartitionByRange(*place).sortWithinPartitions(*place).mapInArrow(
        grouped,
        f"group long, label {label}, dims long, members array<long>, copies array<long>, vecs binary, filters array<long>, "
        "signs long, more_signs long, reach int",
    )


def close_groups(groups: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``a, b``: pairs of ``near_groups`` that share a filter and whose sketches allow a link between them."""
    keys = groups.select("group", "label", "dims", "signs", "more_signs", "reach", F.explode("filters").alias("filter"))
    x, y = keys.alias("x"), keys.alias("y")
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("filter", "label", "dims")]
    differ = sum(F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in ("signs", "more_signs"))
    close = differ <= _most_signs(min_cosine) + F.col("x.reach") + F.col("y.reach")
    return x.join(y, [*same, F.col("x.group") < F.col("y.group"), close]).select(
        F.col("x.group").alias("a"), F.col("y.group").alias("b")
    ).distinct()


def near_links(groups: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``node, other, n``: links between ``near_groups``.

    Where ``other`` is null, ``n`` is the number of vectors, copies counted, that ``node``
    links to, its own copies left out. Else some member of group ``node`` links to one of
    group ``other``.
    """

    def rows(nodes: np.ndarray, others: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), others, pa.array(n, pa.int64())], names=["node", "other", "n"])

    def single(pairs: pa.RecordBatch, dims: int) -> Iterator[pa.RecordBatch]:
        """Pairs of groups of one vector each, compared all at once."""
        x, y = (np.frombuffer(b"".join(pairs[c].to_pylist())).reshape(-1, dims) for c in ("va", "vb"))
        near = pairs.filter(pa.array(np.einsum("ij,ij->i", x, y) >= min_cosine))
        if near.num_rows:
            none = pa.nulls(near.num_rows, pa.int64())
            yield rows(near["a"], near["b"], np.zeros(near.num_rows))
            yield rows(near["a"], none, near["cb"].flatten())
            yield rows(near["b"], none, near["ca"].flatten())

    def several(pair: dict, dims: int) -> Iterator[pa.RecordBatch]:
        x, y = (np.frombuffer(pair[c]).reshape(-1, dims) for c in ("va", "vb"))
        near = x @ y.T >= min_cosine
        if pair["a"] == pair["b"]:
            np.fill_diagonal(near, False)
        sides = [(pair["ma"], near @ np.array(pair["cb"]))]
        if pair["a"] != pair["b"] and near.any():
            sides.append((pair["mb"], np.array(pair["ca"]) @ near))
            yield rows([pair["a"]], pa.array([pair["b"]], pa.int64()), [0])
        for members, n in sides:
            yield rows(np.array(members)[n > 0], pa.nulls(int((n > 0).sum()), pa.int64()), n[n > 0])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one = pc.equal(pc.add(pc.list_value_length(batch["ma"]), pc.list_value_length(batch["mb"])), 2)
            for dims in pc.unique(batch["dims"]).to_pylist():
                same = pc.equal(batch["dims"], dims)
                yield from single(batch.filter(pc.and_(same, one)), dims)
                for part in parts([batch.filter(pc.and_(same, pc.invert(one)))], 1):
                    yield from several(part.to_pylist()[0], dims)

    within = groups.where(F.size("members") > 1).select(F.col("group").alias("a"), F.col("group").alias("b"))
    left = groups.select(F.col("group").alias("a"), "dims", F.col("members").alias("ma"), F.col("copies").alias("ca"), F.col("vecs").alias("va"))
    right = groups.select(F.col("group").alias("b"), F.col("members").alias("mb"), F.col("copies").alias("cb"), F.col("vecs").alias("vb"))
    found = close_groups(groups, min_cosine).unionByName(within).join(left, "a").join(right, "b")
    return found.mapInArrow(compared, "node long, other long, n long").groupBy("node", "other").agg(F.sum("n").alias("n"))


def near_duplicates(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = MIN_COSINE,
    filters: Filters | None = None,
) -> DataFrame:
    """``id, n_links, component_id`` for every row of ``embeddings``.

    Vectors link when their labels are equal and not null, and their cosine, in double
    precision, is at least ``min_cosine``. A vector that is null, empty or zero, or holds a
    null, NaN or infinite component, links with nothing, and neither does one without an
    id. Rows with equal vectors and labels are one class and are counted, never paired. Rows
    that repeat an id are vectors of their own. Without ``filters``, they are chosen by the number of vectors.
    """
    v = F.col("vec")
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vec")
    ).withColumn("norm", norm)
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    # Adding zero turns -0.0 into 0.0, so that equal vectors have equal keys.
    rows = rows.select("id", "label", F.when(F.col("usable"), F.transform(v, lambda x: x / F.col("norm") + F.lit(0.0))).alias("vec"))
    # A class is found again by 128 bits of its vector and label, not by the vector itself.
    key = F.when(F.col("vec").isNotNull(), F.struct(F.xxhash64("vec", "label"), F.xxhash64(F.lit(1), "vec", "label")))
    classes = materialize(
        rows.where("vec is not null")
        .groupBy("vec", "label")
        .agg(F.min("id").alias("least_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    groups = materialize(near_groups(classes, min_cosine, filters or filters_for(classes.count())))
    links = materialize(near_links(groups, min_cosine))
    counts = links.where("other is null").select("node", "n")
    components = connected_components(links.where("other is not null"), "node", "other").withColumnRenamed("node", "group")
    members = (
        groups.select("group", F.explode("members").alias("node"))
        .join(components, "group", "left")
        .select("node", F.coalesce("component", "group").alias("component"))
    )
    found = classes.select("node", "least_id", "copies", key.alias("key")).join(members, "node").join(counts, "node", "left")
    first = found.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = found.join(first, "component").select(
        "key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return rows.select("id", key.alias("key")).join(found, "key", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
