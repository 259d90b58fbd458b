"""Repeated strings, integer k-means and hard negatives against plain statements of their rules."""

import hashlib
import math
import random

import numpy as np
import pytest

from boxoffice.llm.clusters import cluster_vectors
from boxoffice.llm.negatives import hard_negatives, strassen
from boxoffice.llm.suffixes import equal_strings, remove_repeated_strings, suffix_order


def without_repeats(docs, width):
    """Bytes left of each text, and the number removed, going through all strings in order."""
    seen, out = set(), {}
    for key in sorted(docs, key=lambda k: -math.inf if k is None else k):
        data = (docs[key] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if data[i:i + width] in seen:
                gone[i:i + width] = b"\1" * width
            seen.add(data[i:i + width])
        out[key] = bytes(c for c, g in zip(data, gone) if not g), sum(gone)
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that copy stretches of each other, around the least length that counts."""
    rng = random.Random(3)
    words = ["".join(rng.choice("aeioubdklm nrstéш") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    docs = {}
    for i in range(90):
        docs[i] = " ".join(rng.choices(words, k=rng.choice([0, 3, 40, 100])))
        if i > 5 and rng.random() < .6:
            other = docs[rng.randrange(i)]
            at = rng.randrange(len(other) + 1)
            docs[i] += other[at:at + rng.choice([50, 98, 99, 100, 101, 102, 150, 400, 5000])] + " x"
        if rng.random() < .1:
            docs[i] += "ab " * rng.randint(10, 200)
    return docs | {200: "", 201: None, 202: "a" * 1000, 203: "a" * 1001, 204: docs[8] * 30, None: docs[7]}


@pytest.mark.parametrize("crowded", [200_000, 3])
@pytest.mark.parametrize("width", [100, 8])
def test_repeated_strings_go_and_first_ones_stay(spark, texts, width, crowded):
    rows = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, anchor int").repartition(5)
    out = remove_repeated_strings(rows, width, crowded).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), sum(s["stop"] - s["start"] for s in r["spans"])) for r in out} == without_repeats(texts, width)
    assert all(a["stop"] < b["start"] for r in out for a, b in zip(r["spans"], r["spans"][1:]))


def test_repeated_rows_are_one_document(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=300))
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (1, text + "more")], "doc_id long, text string")
    out = sorted((r["doc_id"], r["n_bytes"], len(r["kept"])) for r in remove_repeated_strings(rows).collect())
    assert [x for x in out if x[0] == 2] == [(2, 300, 0)]
    one, also, longer = (x[2] for x in out if x[0] == 1)
    assert one == also and one + longer in (304, 4 + 99)
    assert remove_repeated_strings(rows.where("doc_id > 5")).count() == 0


def test_suffix_order_of_small_collections():
    for seed in range(120):
        rng = random.Random(seed)
        # Made-up bytes, some of which never occur in UTF-8.
        held = [bytes(rng.choice(b"ab\xff\x00" if seed % 2 else b"abcd") for _ in range(rng.randint(3, 12))) for _ in range(rng.randint(1, 7))]
        suffixes = sorted(t[i:] for t in held for i in range(len(t) + 1))
        shared = [0] + [next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in zip(suffixes, suffixes[1:])]
        assert suffix_order(held, 5)[1].tolist() == [min(5, n) for n in shared]
        groups = {}
        for text, start, group in zip(*equal_strings(held, 3)):
            groups.setdefault(int(group), []).append(held[text][start:start + 3])
        assert all(len(set(g)) == 1 for g in groups.values())
        assert sorted(x for g in groups.values() for x in g) == sorted(t[i:i + 3] for t in held for i in range(len(t) - 2))
        assert len(groups) == len({g[0] for g in groups.values()})


def vectors(count, seed, spread=6):
    """Made-up vectors on a coarse grid around some centres, so that distances and scores tie."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(-5, 6, (spread, 64)) / 16
    return [(i, int(c), (centres[c] + rng.integers(-3, 4, 64) / 64).tolist()) for i, c in enumerate(rng.integers(0, spread, count))]


ODD_VECTORS = [(9000, 1, None), (9001, 2, [None] + [0.5] * 63), (9002, 3, [float("nan")] * 64), (9003, 1, [float("inf")] * 64), (None, 1, [0.1] * 64)]


@pytest.mark.parametrize("count,rounds", [(700, 10), (400, 2), (5, 3)])
def test_clusters_equal_plain_k_means(spark, count, rounds):
    data = vectors(count, count)
    rows = spark.createDataFrame(data + ODD_VECTORS + [(9004, 1, [0.5] * 3)], "vec_id long, cluster long, embedding array<double>").repartition(3)
    points = {i: [math.floor(1024 * x) for x in v] for i, _, v in data}
    centres = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for point in points.values():
            groups.setdefault(nearest(point)[1], []).append(point)
        centres = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centres)]
    found = {i: nearest(p) for i, p in points.items()}
    own = {n: sum(d for d, m in found.values() if m == n) for n in range(8)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    out = {r["vec_id"]: tuple(r)[1:] for r in cluster_vectors(rows, rounds=rounds).collect()}
    assert out == {i: (n, d, own[n], sum(own.values()), digest[n]) for i, (d, n) in found.items()}


def test_no_vectors_give_no_clusters(spark):
    assert cluster_vectors(spark.createDataFrame(ODD_VECTORS, "vec_id long, label int, embedding array<double>")).count() == 0


def test_strassen_is_exact():
    rng = np.random.default_rng(5)
    for shape in ((1, 1, 1), (97, 131, 70), (200, 64, 333)):
        for size in (300, 1 << 28):
            a, b = rng.integers(-size, size, shape[:2]), rng.integers(-size, size, shape[1:])
            assert (strassen(a, b) == a @ b).all()


@pytest.mark.parametrize("block", [20_000, 5])
def test_negatives_equal_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr("boxoffice.llm.negatives.BLOCK_ANCHORS", block)
    data = vectors(600, 4) + [(7001, 2, [0.25] * 10), (7002, 2, []), (7050, 1, [0.0] * 64)]
    noise = ODD_VECTORS + [(9005, None, [0.1] * 64)] + data[:40]
    rows = spark.createDataFrame(data + noise, "vec_id long, label int, embedding array<double>").repartition(4)
    points = {i: (c, [math.floor(256 * x) for x in v]) for i, c, v in data}
    expected = set()
    for anchor in (i for i in points if i % 50 == 0):
        label, own = points[anchor]
        scores = sorted((-sum(a * b for a, b in zip(own, p)), i, c) for i, (c, p) in points.items() if i != anchor)
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(-s, i) for s, i, c in scores if c != label and 50 * -score <= 100 * -s <= 95 * -score]
            expected |= {(anchor, positive, n, i, -score, s) for n, (s, i) in enumerate(fits[:3], 1)}
    out = [tuple(r) for r in hard_negatives(rows, rows["vec_id"] % 50 == 0).collect()]
    assert len(out) == len(set(out)) and set(out) == expected and expected


def test_no_anchors_give_no_negatives(spark):
    rows = spark.createDataFrame([(1, 1, [0.5])], "vec_id long, label int, embedding array<float>")
    assert hard_negatives(rows, rows["vec_id"] % 50 == 0).count() == 0
