"""Fingerprints against the exact similarity of weighted words."""

import collections
import hashlib
import random

import numpy as np
import pyarrow as pa

# Made-up words, frequent ones first.
RNG = random.Random(12)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 7))) for _ in range(400)]


def prose(n):
    return " ".join(WORDS[int(RNG.random() ** 3 * len(WORDS))] for _ in range(n))


def similarity(a, b):
    a, b = (collections.Counter(t.lower().split()) for t in (a, b))
    return (a & b).total() / max((a | b).total(), 1)


def test_collisions_estimate_the_similarity_of_weighted_words():
    from formweave.llm.fingerprints import SAMPLES, fingerprints, likeness

    pairs = []
    for _ in range(300):
        text = prose(RNG.randint(30, 300)).split()
        at = RNG.randint(0, len(text))
        pairs.append((" ".join(text), " ".join(text[:at]) + " " + prose(len(text) - at)))
    a, b = (fingerprints(pa.array(texts)) for texts in zip(*pairs))
    none = np.zeros(len(pairs), bool)
    error = likeness(a, b, none, none) - np.array([similarity(*p) for p in pairs])
    assert abs(error.mean()) < 0.01 and error.std() < 0.6 / SAMPLES**0.5


def test_documents_and_their_edited_texts(spark):
    from formweave.llm.fingerprints import fingerprint_documents
    from formweave.session import ensure_importable

    ensure_importable(spark)
    texts = [prose(RNG.randint(40, 200)) for _ in range(60)]
    texts[7], texts[8], texts[20], texts[21], texts[22], texts[30] = texts[3].upper(), texts[3], None, "", " \n", "é" * 9
    rows = [(i * 3, t, "clash", 1.0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, part double").repartition(7)
    found = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    assert len(found) == len(texts)
    texts = [t or "" for t in texts]
    for i, text in enumerate(texts):
        row, after, quarter = found[i * 3], texts[(i + 1) % len(texts)], len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint == "") == (not text.split())
        if text.split() and i != 30:
            assert abs(row.near_edited - similarity(text, edited)) < 0.25 and abs(row.near_next - similarity(text, after)) < 0.25
    assert found[9].fingerprint == found[21].fingerprint == found[24].fingerprint
    assert (found[60].near_next, found[57].near_next) == (1.0, 0.0)
    one = fingerprint_documents(docs.filter("doc_id = 9")).collect()
    assert [(r.doc_id, r.near_next) for r in one] == [(9, 1.0)]
    assert fingerprint_documents(docs.limit(0)).count() == 0
    assert fingerprint_documents(docs.union(docs)).count() == 2 * len(texts)
