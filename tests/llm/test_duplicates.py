"""Near-duplicate operators against brute force, on small made-up rows."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cellar.jobs.context import materialize
from cellar.llm import simhash, sphere
from cellar.llm.components import connected_components
from cellar.llm.golay import BITS, fuzzy_keys


def components_of(nodes, links) -> dict:
    """Smallest node reachable from each node, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_connected_components(spark):
    rng = np.random.default_rng(3)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 150, (110, 2))]
    links += [(i, i + 1) for i in range(200, 260)] + [(300, i) for i in range(301, 330)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(links + links[:20], "a long, b long"))
    real = [(a, b) for a, b in links if a is not None and a != b]
    want = components_of({n for link in real for n in link}, real)
    assert {r.node: r.component for r in found.collect()} == want


def test_connected_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_words_two_bits_apart_share_a_golay_key():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << BITS, 500, dtype=np.uint32)
    others = words ^ (1 << rng.integers(0, BITS, 500)).astype(np.uint32) ^ (1 << rng.integers(0, BITS, 500)).astype(np.uint32)
    keys = []
    for w in (words, others):
        rows, k = fuzzy_keys(w)
        keys.append([set(k[rows == i].tolist()) for i in range(500)])
    assert all(a & b for a, b in zip(*keys))
    assert {len(k) for k in keys[0]} == {1, 6}


def test_every_spread_of_three_errors_shares_a_key():
    rng = np.random.default_rng(2)
    base = rng.integers(-(2**63), 2**63, 1, dtype=np.int64)
    spots = rng.choice(64, (3000, 3))
    masks = np.array([np.bitwise_or.reduce(np.uint64(1) << s.astype(np.uint64)) for s in spots], dtype=np.uint64).view(np.int64)
    mine = set(simhash.match_keys(base)[1].tolist())
    rows, keys = simhash.match_keys(base ^ masks)
    shared = {r for r, k in zip(rows.tolist(), keys.tolist()) if k in mine}
    assert len(shared) == len(masks)


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in (text or "").encode().lower().split() if w]
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.fixture(scope="module")
def copies(spark):
    """Made-up texts: exact copies, copies with a changed word, texts without words, repeated rows, null ids."""
    rng = np.random.default_rng(5)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 5000, 400)) for _ in range(12)]
    texts = [*base, *base[:4], *(t.replace(t.split()[7], "Changed", 1) for t in base), None, "", " \n ", "ÀB c", "Àb C"]
    rows = [(t, 100 - i, "en", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (base[3], None, "en", 0)], "text string, doc_id long, lang string, fp int")


def test_text_groups_equal_brute_force(copies):
    found = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.near_duplicates(copies).collect() if r.doc_id}
    prints = {r.doc_id: plain_fingerprint(r.text) for r in copies.collect() if r.doc_id}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = components_of(prints, links)
    assert found == {i: (prints[i], want[i]) for i in prints}
    assert len(set(want.values())) < len(want) - 10


def test_one_row_of_each_group_stays(copies):
    kept = simhash.keep_one_of_each(copies)
    want = {r.component_id for r in simhash.near_duplicates(copies).collect()}
    assert kept.columns == copies.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == sorted(want)


def test_embedding_groups_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((150, 16))
    near = base[:60] + 0.12 * rng.standard_normal((60, 16))
    vectors = [*base.tolist(), *near.tolist(), *base[:9].tolist(), (3 * base[10]).tolist()]
    rows = [(v, i, i % 60 % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(v, 500 + i, 0) for i, v in enumerate(odd)] + [(base[0].tolist(), 600, None), (base[0].tolist(), 601, 0)]
    frame = spark.createDataFrame(rows, "embedding array<double>, vec_id long, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in sphere.near_duplicates(frame).collect()}

    def linked(a, b):
        x, y = np.array(a[0]), np.array(b[0])
        return a[2] == b[2] and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93

    good = [r for r in rows if (r[1] < 500 or r[1] > 600)]
    links = [(a[1], b[1]) for a, b in combinations(good, 2) if linked(a, b)]
    want = components_of([r[1] for r in rows], links)
    assert found == {i: (sum(i in link for link in links), want[i]) for i in want}


def unit_vectors(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def test_links_at_the_least_cosine_are_found(spark):
    """Pairs of made-up vectors just above the limit, the hardest to find, in 64 dimensions."""
    rng = np.random.default_rng(6)
    x = unit_vectors(rng.standard_normal((1500, 64)))
    side = rng.standard_normal((1500, 64))
    side = unit_vectors(side - (side * x).sum(axis=1, keepdims=True) * x)
    y = 0.931 * x + np.sqrt(1 - 0.931**2) * side
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([x, y]))]
    found = sphere.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert found.where("n_links = 1 and component_id = vec_id % 1500").count() >= 0.99 * 3000


def test_near_copies_store_few_rows(spark):
    """2,000 made-up near copies have two million links, but the tables stay small and the counts exact."""
    rng = np.random.default_rng(8)
    vectors = unit_vectors(unit_vectors(rng.standard_normal((1, 64))) + 0.025 * rng.standard_normal((2000, 64)))
    classes = spark.createDataFrame(
        [(i, 1, 0, v.tolist()) for i, v in enumerate(vectors)], "node long, copies long, label int, vec array<double>"
    )
    groups = materialize(sphere.near_groups(classes))
    links = {(r.node, r.other): r.n for r in sphere.near_links(groups).collect()}
    near = vectors @ vectors.T >= 0.93
    np.fill_diagonal(near, False)
    assert groups.count() < 200
    assert len(links) < 10 * len(vectors)
    got = np.array([links.get((i, None), 0) for i in range(2000)])
    assert abs(got - near.sum(axis=1)).sum() <= 0.001 * near.sum()


def test_few_unrelated_vectors_are_compared(spark):
    """Made-up random vectors share filters by chance, but hardly any of those pairs are looked at."""
    vectors = unit_vectors(np.random.default_rng(11).standard_normal((4000, 64)))
    classes = spark.createDataFrame(
        [(i, 1, 0, v.tolist()) for i, v in enumerate(vectors)], "node long, copies long, label int, vec array<double>"
    )
    assert sphere.close_groups(materialize(sphere.near_groups(classes))).count() < 400


def test_vectors_that_share_an_id_stay_apart(spark):
    x, y = np.random.default_rng(9).standard_normal((2, 32))
    rows = [(i, v.tolist(), 0) for i, v in [(1, x), (2, y), (2, x + 0.05 * y), (3, y + 0.05 * x)]]
    found = sphere.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1), (2, 1, 1), (2, 1, 2), (3, 1, 2)]


def test_no_rows(copies, spark):
    assert simhash.near_duplicates(copies.limit(0)).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert sphere.near_duplicates(empty).count() == 0
