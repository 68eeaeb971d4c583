"""Phrase mining against a plain count of every phrase."""

import collections
import random
import re

import pytest

# Made-up words; few of them, so that phrases repeat.
RNG = random.Random(11)
WORDS = "ka lo mi ter Un sa vel dor ri po gan esh été".split()
COLUMNS = "lang rank phrase a l r n score".split()


def sentence():
    return " ".join(RNG.choices(WORDS, k=RNG.randint(1, 9)))


PASSAGE = " ".join(RNG.choices(WORDS, k=60))
ROWS = [(i, ". ".join(sentence() for _ in range(12)), RNG.choice(["en", "de", None])) for i in range(60)]
ROWS += [(i, f"{sentence()}\n{PASSAGE}, {sentence()}", "en") for i in range(60, 90)]
ROWS += [(90, None, "en"), (91, "", None), (92, " \t\n.,", "fr"), (93, "one", "fr"), (94, "so so " * 3000, "de")] + ROWS[:5]


def plain(rows, least, top):
    """Count all phrases one by one."""
    found, total = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, count in found.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q in often for i in range(len(q)) for j in range(i + 2, len(q) + 1) if 100 * often[q] >= 80 * count[q[i:j]] and j - i < len(q)}
        scored = []
        for p in often.keys() - inside:
            score, k = min((2_000_000 * often[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -often[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, top", [(5, 40), (30, 2000)])
def test_phrases_equal_a_plain_count(spark, least, top):
    from formweave.llm.phrases import collocations
    from formweave.session import ensure_importable

    ensure_importable(spark)
    rows = [(*r, "clash", 7) for r in ROWS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string, a long").repartition(4)
    found = collocations(docs, least=least, top=top)
    want = plain(ROWS, least, top)
    assert found.columns == COLUMNS and len(want) > 20
    assert sorted(map(tuple, found.collect())) == want
    assert collocations(docs.limit(0)).count() == 0


def test_numbers_beyond_64_bits(spark):
    from pyspark.sql import functions as F

    from formweave.llm.phrases import _ranked

    a = 3 * 10**15
    counts = spark.createDataFrame([(1, "en", "a b", a, [a + 1, a], [a + 2, a])], "key long, lang string, phrase string, a long, firsts array<long>, lasts array<long>")
    totals = spark.range(1).select(F.lit("en").alias("lang"), F.lit(5 * a).alias("n"))
    assert _ranked([counts], totals, 9).first()["score"] == 2_000_000 * a // (2 * a + 3)
