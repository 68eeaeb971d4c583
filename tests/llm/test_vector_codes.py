"""Vector compression against plain rounds of means in whole numbers."""

import math
import random

import numpy as np

RNG = random.Random(13)
SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def plain(vectors, entries, rounds):
    """Codes, errors and codebooks of ``{id: vector}``, one comparison at a time."""
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // 4
    codes, errors, books = {i: "" for i in whole}, {i: 0 for i in whole}, []
    for p in range(4):
        parts = {i: v[p * width : (p + 1) * width] for i, v in whole.items()}
        book = [parts[i] for i in sorted(parts)[:entries]]
        for last in [False] * rounds + [True]:
            members = [[] for _ in book]
            for i, part in parts.items():
                error, nearest = min((sum((a - b) ** 2 for a, b in zip(part, entry)), j) for j, entry in enumerate(book))
                members[nearest].append(part)
                if last:
                    codes[i], errors[i] = codes[i] + f"{nearest:02x}", errors[i] + error
            if not last:
                book = [[sum(c) // len(m) for c in zip(*m)] if m else entry for m, entry in zip(members, book)]
        books.append(book)
    return codes, errors, books


def test_codes_equal_plain_rounds(spark):
    from formweave.llm.vector_codes import compress
    from formweave.session import ensure_importable

    ensure_importable(spark)
    centres = [[RNG.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    vectors = {i: [x + RNG.gauss(0, 0.2) for x in centres[i % 6]] for i in range(300)}
    vectors |= {400 + i: vectors[i] for i in range(30)} | {500: [0.0] * 8, 501: [250_000.0] * 8, 502: [-1e-9] * 8}
    rows = [(i, v, i % 3 or None, "clash", 1) for i, v in vectors.items()]
    rows += [(-1, None, 1, None, None), (-2, [1.0] * 7 + [None], 1, None, None), (-3, [float("nan")] * 8, 1, None, None)]
    rows += [(-4, [float("-inf")] + [0.0] * 7, 1, None, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for entries, rounds in ((16, 4), (1, 2), (256, 3)):
        coded, books = compress(table, entries=entries, rounds=rounds)
        codes, errors, want = plain(vectors, entries, rounds)
        found = {r.vec_id: (r.code, r.error) for r in coded.collect()}
        assert found == {i: (codes[i], errors[i]) for i in vectors}
        assert books.tolist() == want
    assert compress(table.limit(0))[0].count() == 0 and compress(table.filter("vec_id < 0"))[0].count() == 0


def test_odd_lengths_count_as_padded_and_huge_numbers_as_the_limit(spark):
    from formweave.llm.vector_codes import compress

    rows = [(1, [1.0, 2.0], 1, "", 1), (2, [1.0, 2.0, 0.0, 0.0, 0.0], 1, "", 1), (3, [3e38], 1, "", 1), (4, [], 1, "", 1)]
    found = {r.vec_id: (r.code, r.error) for r in compress(spark.createDataFrame(rows, SCHEMA), rounds=0)[0].collect()}
    assert found == {1: ("00000000", 0), 2: ("00000000", 0), 3: ("02000000", 0), 4: ("03000000", 0)}


def test_bounds_spare_comparisons():
    from formweave.llm.vector_codes import assign

    rng = np.random.default_rng(1)
    centres = rng.integers(-9000, 9000, (20, 4))
    own = centres[rng.integers(0, 20, 5000)] + rng.integers(-200, 200, (5000, 4))
    books, state, compared = [centres + 50], (), []
    for _ in range(4):
        *state, _, seen = assign(own, books, *state)
        compared.append(len(seen))
        code = state[0]
        books.append(np.stack([own[code == j].mean(0).astype(np.int64) for j in range(20)]))
    assert compared[0] == 5000 and max(compared[1:]) < 500
