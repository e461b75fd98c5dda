import math

import numpy as np

from tessera.llm.vector_codes import assign, build_tree, compress_vectors, whole_numbers

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(vectors, n_parts, n_entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    parts = np.stack(np.split(whole_numbers(np.array(vectors, np.float32)), n_parts, axis=1))
    books = [part[:n_entries].copy() for part in parts]
    nearest = lambda part, book: ((part[:, None] - book) ** 2).sum(axis=2)
    for _ in range(rounds):
        for part, book in zip(parts, books):
            owner = nearest(part, book).argmin(axis=1)
            for entry in set(owner.tolist()):
                book[entry] = part[owner == entry].sum(axis=0) // (owner == entry).sum()
    distances = np.stack([nearest(part, book) for part, book in zip(parts, books)])
    return distances.argmin(axis=2).T, distances.min(axis=2).sum(axis=0), np.stack(books)


def test_codes_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, 12))
    vectors = [(centres[i % 9] + rng.normal(scale=0.01 if i % 2 else 1, size=12)).astype(np.float32).tolist() for i in range(700)]
    vectors[100:300] = [vectors[3]] * 200
    rows = [(i, v, i % 3, "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, 1, "x"), (-2, [None] + vectors[0][1:], 1, "x"), (-3, [math.nan] + vectors[0][1:], 1, "x"),
           (-4, [math.inf] + vectors[0][1:], 1, "x"), (900, vectors[0][:4], 1, "x"), (901, [], None, None)]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    coded, books = compress_vectors(df, "vec_id", "embedding", n_parts=4, n_entries=16, rounds=4)
    codes, errors, want = brute_force(vectors, 4, 16, 4)
    got = {r["vec_id"]: r for r in coded.collect()}
    assert coded.columns == ["vec_id", "label", "code", "error"] and len(got) == len(vectors)
    assert (books == want).all()
    assert all(list(got[i]["code"]) == codes[i].tolist() and got[i]["error"] == errors[i] for i in range(len(vectors)))


def test_balls_far_from_all_but_one_entry_are_owned_whole():
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.integers(-50, 50, (400, 3)), rng.integers(9950, 10050, (400, 3))])
    tree = build_tree(points)
    owned, places, _ = assign(tree, np.array([[0, 0, 0], [10000, 10000, 10000]]))
    assert len(places) == 0 and [int(tree.count[b].sum()) for b in owned] == [400, 400]
    # Lists, not points, decide: with two equal entries nothing can be owned, and ties go to the first.
    owned, places, nearest = assign(tree, np.array([[0, 0, 0], [0, 0, 0]]))
    assert len(places) == 800 and not nearest.any()


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1e30, 0.5], 0, None), (1, [1e30, 0.5], 0, None), (None, [0.0, 0.0], None, None)], SCHEMA)
    coded, books = compress_vectors(df, "vec_id", "embedding", n_parts=2, n_entries=16, rounds=2)
    assert books.shape == (2, 3, 1) and sorted(r["error"] for r in coded.collect()) == [0, 0, 0]
    coded, books = compress_vectors(df.limit(0), "vec_id", "embedding")
    assert coded.count() == 0 and coded.columns == ["vec_id", "label", "code", "error"]
