"""Vector codes equal plain k-means on integers. The vectors are made up."""

import hashlib
import os

import numpy as np
import pytest

from flotaspark.llm import vector_codes as V

KIND = "vec_id long, embedding array<float>, label int, key string, kept int"


def plain(rows, entries=256, rounds=4, parts=4):
    """Codes, errors and codebooks by measuring every distance."""
    kept = [(i, v) for i, v in rows if v is not None and all(
        x is not None and np.isfinite(x) for x in v)]
    kept.sort()
    whole = np.floor(1024 * np.array([v for _, v in kept], dtype=np.float32).astype(float)).astype(int)
    codes, error, books = [""] * len(kept), np.zeros(len(kept), dtype=int), []
    for part in np.split(whole, parts, axis=1):
        book = part[:entries].copy()
        for last in range(rounds + 1):
            distance = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            found = distance.argmin(axis=1)
            if last < rounds:
                for e in set(found.tolist()):
                    own = part[found == e]
                    book[e] = own.sum(axis=0) // len(own)
        codes = [c + f"{e:02x}" for c, e in zip(codes, found)]
        error += distance.min(axis=1)
        books.append(book)
    return sorted(zip([i for i, _ in kept], codes, error.tolist())), np.array(books)


def vectors(rng, n, size=8, spread=0.2):
    centres = rng.standard_normal((12, size))
    return (centres[rng.integers(0, 12, n)] + spread * rng.standard_normal((n, size))).tolist()


def table(spark, rows):
    return spark.createDataFrame([(i, v, i % 3, "x", 1) for i, v in rows], KIND)


@pytest.mark.parametrize("spread, entries", [(0.01, 16), (0.5, 40), (0.0, 256)])
def test_codes_equal_plain_k_means(spark, monkeypatch, spread, entries):
    monkeypatch.setattr(V, "BLOCK_ROWS", 500)
    rows = list(enumerate(vectors(np.random.default_rng(4), 1500, spread=spread)))
    rows += [(2000 + i, rows[3][1]) for i in range(200)]  # many equal vectors
    rows += [(3000, None), (3001, [1.0] * 7 + [None]), (3002, [float("nan")] * 8),
             (3003, [float("inf")] * 8)]
    want, want_books = plain(rows, entries)
    codes, books = V.vector_codes(table(spark, rows).repartition(3), "vec_id", "embedding",
                                  entries=entries, keep=["key", "kept"])
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == want
    assert np.array_equal(books, want_books)
    assert codes.columns == ["vec_id", "key", "kept", "code", "error"]


def test_few_rows_none_and_wrong_lengths(spark):
    rows = [(5, [0.0, 1.0, 2.0, 3.0]), (5, [0.0, 1.0, 2.0, 3.0]), (7, [0.5, 1.0, 2.0, 3.0])]
    codes, books = V.vector_codes(table(spark, rows), "vec_id", "embedding")
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == plain(rows)[0]
    codes, books = V.vector_codes(table(spark, []), "vec_id", "embedding")
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        V.vector_codes(table(spark, [(1, [1.0, 2.0])]), "vec_id", "embedding")
    with pytest.raises(Exception):
        V.vector_codes(table(spark, [*rows, (8, [1.0])]), "vec_id", "embedding")


def test_embeddings_of_a_folder(spark, small):
    got = V.embedding_codes(spark, small).collect()
    source = spark.read.parquet(os.path.join(small, "embeddings.parquet")).collect()
    want, books = plain([(r.vec_id, r.embedding) for r in source])
    assert sorted((r.vec_id, r.code, r.error) for r in got) == want
    label = {r.vec_id: r.label for r in source}
    total = {}
    for i, _, error in want:
        total[label[i]] = total.get(label[i], 0) + error
    assert all(r.label_error == total[label[r.vec_id]] for r in got)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel().tolist()).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in got} == {digest}
