"""Vector codes and whitening against plain integer arithmetic, on small made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from relata.llm import queries, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, row string, found string, x string"


def floor_grid(vector):
    return [math.floor(256 * c) for c in vector]


@pytest.fixture(scope="module")
def rows():
    """Vectors made up for the tests: copies, ties, unusable ones, and null keys; names clash with the operators' own."""
    draw = random.Random(8)
    vectors = [[float(np.float32(draw.gauss(0, 0.4))) for _ in range(32)] for _ in range(150)]
    vectors += [vectors[0]] * 40 + [vectors[1], [0.0] * 32, [-0.125] * 32, [3000.0] + [0.0] * 31]
    bad = [None, [], [None] + [0.0] * 31, [math.nan] * 32, [math.inf] + [0.0] * 31]
    found = [(k if k % 50 else None, v, k % 3 or None, "r", "f", "x") for k, v in enumerate(vectors + bad, 1)]
    return found + found[:2]  # repeated rows


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def usable(rows):
    return [r for r in rows if r[1] and all(c is not None and math.isfinite(c) for c in r[1])]


def plain_codes(rows, parts, entries, rounds):
    """Codebooks, codes and errors by loops over whole numbers."""
    kept = [(r[0], floor_grid(r[1])) for r in usable(rows)]
    width = len(kept[0][1]) // parts
    cut = [[x[p * width : (p + 1) * width] for p in range(parts)] for _, x in kept]
    first = sorted(range(len(kept)), key=lambda k: (kept[k][0] is None, kept[k][0] or 0, kept[k][1]))[:entries]
    books = [[list(cut[k][p]) for k in first] for p in range(parts)]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(x[p], e)), k) for k, e in enumerate(books[p])) for p in range(parts)] for x in cut]

    for _ in range(rounds):
        nearest = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                mine = [x[p] for x, n in zip(cut, nearest) if n[p][1] == e]
                if mine:
                    books[p][e] = [sum(c) // len(mine) for c in zip(*mine)]
    nearest = assign()
    return books, [[k for _, k in n] for n in nearest], [sum(d for d, _ in n) for n in nearest]


def test_codes_equal_plain_arithmetic(table, rows):
    books, codes, errors = plain_codes(rows, parts=8, entries=20, rounds=2)
    fitted = vector_codes.fit_codebooks(table, parts=8, entries=20, rounds=2)
    assert fitted.tolist() == books
    got = vector_codes.encode_vectors(table, fitted).select("row.vec_id", "row.embedding", "row.found", "found.*").collect()
    want = sorted(((str(r[0]), tuple(r[1]), tuple(c), e) for r, c, e in zip(usable(rows), codes, errors)))
    assert sorted((str(r.vec_id), tuple(r.embedding), tuple(r.code), r.error) for r in got) == want
    assert {r.found for r in got} == {"f"}


@pytest.mark.parametrize("bits", [8, 26, 40])
def test_products_of_large_integers_are_exact(bits):
    draw = np.random.default_rng(1)
    a = draw.integers(-(1 << bits), (1 << bits) + 1, (30, 5))
    b = draw.integers(-(1 << 20), 1 << 20, (5, 7))
    want = a.astype(object) @ b.astype(object)
    assert (vector_codes.dot_products(a, b) == want).all()


def test_bit_planes_give_exact_products():
    draw = np.random.default_rng(2)
    for low, high, rows in ((-150, 150, 1), (-5, 5, 64), (0, 1, 65), (-(1 << 26), 1 << 26, 200)):
        x = draw.integers(low, high, (rows, 6))
        assert (whitening.bit_products(x) == x.T @ x).all()


def test_whitened_vectors_have_unit_covariance(table, rows):
    model = whitening.fit_whitening(table, components=4)
    distinct = np.array(sorted({tuple(floor_grid(r[1])) for r in usable(rows)}), float)
    centred = distinct - distinct.mean(0)
    covariance = centred.T @ centred / len(distinct)
    assert model.count == len(distinct)
    assert model.sums == [int(s) for s in distinct.sum(0)]
    np.testing.assert_allclose(model.variances, np.linalg.eigvalsh(covariance)[::-1][:4], rtol=1e-9)
    np.testing.assert_allclose(model.explained, model.variances / covariance.trace(), rtol=1e-9)

    got = whitening.whiten_vectors(table, model).select("row.vec_id", "row.embedding", "found.*").collect()
    assert len(got) == len(usable(rows))
    values = {tuple(floor_grid(r.embedding)): r.whitened for r in got}
    white = np.array([values[tuple(int(c) for c in x)] for x in distinct])
    np.testing.assert_allclose(white.T @ white / len(distinct), np.eye(4), atol=1e-9)
    for r in got:
        x, n = floor_grid(r.embedding), model.count
        assert int(r.deviation) == sum((n * a - s) ** 2 for a, s in zip(x, model.sums))


def test_directions_without_variance_stay_unscaled(spark):
    flat = spark.createDataFrame([(1, [0.5, 0.25, 0.0]), (2, [0.25, 0.25, 0.0])], "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(flat)
    got = {r.vec_id: r.whitened for r in whitening.whiten_vectors(flat, model).select("row.vec_id", "found.whitened").collect()}
    assert sorted(abs(v[0]) for v in got.values()) == [1.0, 1.0] and all(v[1:] == [None, None] for v in got.values())
    assert model.identity_error < 1e-12


def test_tables_without_usable_vectors_give_no_rows(spark):
    for rows in ([], [(1, None, None), (None, [math.nan], 2)]):
        none = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
        assert vector_codes.encode_vectors(none, vector_codes.fit_codebooks(none)).count() == 0
        assert whitening.whiten_vectors(none, whitening.fit_whitening(none)).count() == 0


def test_vectors_of_different_lengths_are_refused(spark):
    mixed = spark.createDataFrame([(1, [0.5] * 16), (2, [0.5] * 32)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="different lengths"):
        vector_codes.fit_codebooks(mixed)


@pytest.fixture(scope="module")
def folder(spark, table, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("vectors"))
    table.write.parquet(f"{path}/embeddings.parquet")
    return path


def test_compressed_vectors_report(spark, folder, rows):
    books, codes, errors = plain_codes(rows, parts=16, entries=64, rounds=2)
    got = queries.compressed_vectors(spark, folder).collect()
    by_label = {}
    for r, e in zip(usable(rows), errors):
        by_label[r[2]] = by_label.get(r[2], 0) + e
    text = ",".join(str(c) for book in books for entry in book for c in entry)
    want = [
        (r[0], "".join(f"{c:02x}" for c in code), e, by_label[r[2]], hashlib.sha256(text.encode()).hexdigest())
        for r, code, e in zip(usable(rows), codes, errors)
    ]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_whitened_vectors_report(spark, folder, rows):
    got = queries.whitened_vectors(spark, folder).collect()
    assert len(got) == 4 * len(usable(rows)) and {r.component for r in got} == {1, 2, 3, 4}
    assert all(r.deviation == int(r.deviation_exact) and r.identity_error < 1e-4 for r in got)
    assert len({r.n for r in got}) == 1 and len({r.explained for r in got}) == 4
