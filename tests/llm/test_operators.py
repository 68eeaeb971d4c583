"""Each corpus operator against a brute-force version, a round trip or held-out texts, odd rows included."""

import hashlib
import itertools
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

# Made-up texts: words of random syllables, long enough to be compared by shingles.
RNG = random.Random(5)
SYLLABLES = "ka lo mi ter un sa vel dor ri po gan esh".split()


def prose(n):
    return " ".join("".join(RNG.choices(SYLLABLES, k=RNG.randint(1, 4))) for _ in range(n))


def edited(text, n):
    words = text.split()
    for at in RNG.sample(range(len(words)), n):
        words[at] = prose(1) + "x"
    return " ".join(words)


BASE = prose(300)
TEXTS = [
    (1, BASE),
    (2, BASE.upper()),
    (3, edited(BASE, 4)),
    (4, edited(BASE, 60)),
    (5, prose(200)),
    (6, None),
    (7, ""),
    (8, " \n\t "),
    (9, "one two"),
    (10, "One  TWO"),
    (11, prose(20_000)),
    (12, "123 456 !!"),
    (12, "123 456 !!"),
]


@pytest.fixture(scope="module")
def docs(spark):
    from formweave.session import ensure_importable

    ensure_importable(spark)
    rows = [(i, t, "en", None if i % 3 == 0 else f"s{i % 3}", 7, "clash") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long, kept string").repartition(5)


def test_exact_duplicates(spark, docs):
    from formweave.llm.exact_dedup import exact_duplicates

    groups = {}
    for i, t in TEXTS:
        groups.setdefault((t or "").lower(), []).append(i)
    for keep, best in (("largest", max), ("smallest", min)):
        rows = exact_duplicates(docs, keep=keep, fan_in=2).collect()
        want = sorted((i, best(g), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
        assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == want
        assert sum(r.kept for r in rows) == len(groups)
        assert all(r.doc_id == r.keep_id for r in rows if r.kept)
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_similar_documents(docs):
    from formweave.llm.similar_documents import similar_documents

    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    sets = {i: shingles(t) for i, t in TEXTS}
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    rows = similar_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert len(rows) == len(TEXTS) and component[3] == 1 and component[4] == 4
    assert similar_documents(docs.limit(0)).count() == 0


def test_a_notice_shared_by_many_makes_no_candidates(spark):
    from formweave.llm.similar_documents import _candidates, prefixes

    notice = prose(60)
    rows = [(i, f"{prose(RNG.randint(60, 200))} a{i} {notice} b{i} {prose(20)}") for i in range(1000)]
    found = prefixes(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert _candidates(found.selectExpr("doc_id as node", "n", "rare", "prefix")).count() < 10


def test_mix_meets_targets(docs):
    from formweave.llm.mixing import mix_sources

    mix = mix_sources(docs, weights=[5, 2, 1], share=1.5, block_words=64)
    rows = mix.taken().collect()
    assert len(rows) == len(TEXTS) and all(r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert abs(sum(r.taken for r in rows) - 1.5 * sum(r["size"] for r in rows)) <= 3
    assert mix_sources(docs.limit(0), [1], 1.5).taken().count() == 0


def test_schedule_points_are_exact_for_any_number_of_slots(spark):
    from formweave.llm.mixing import GOLDEN, UNIT, point

    slots = [0, 1, 10**9, 10**12 + 7, 2**62]
    found = spark.createDataFrame([(s,) for s in slots], "slot long").select("slot", point(F.col("slot"))).collect()
    assert {tuple(r) for r in found} == {(s, s * GOLDEN % UNIT) for s in slots}
    # Slots beyond a billion still leave no gap as wide as twice their mean distance.
    n = 2000
    points = sorted(r[0] for r in spark.range(10**10, 10**10 + n).select(point(F.col("id"))).collect())
    assert max(b - a for a, b in zip(points, points[1:])) < 2 * UNIT / n


def test_a_source_of_one_block_gets_it(spark):
    from formweave.llm.mixing import _schedule

    slots = [1, 5000, 2, 40_000, 1]
    sources = spark.createDataFrame(list(enumerate(slots)), "source_no int, slots long")
    found = _schedule(sources).groupBy("source_no").agg(F.count_distinct("rank"), F.max("rank")).collect()
    assert {tuple(r) for r in found} == {(i, n, n - 1) for i, n in enumerate(slots)}


def test_benchmark_items_are_found_with_edits(spark, docs):
    from formweave.llm.decontaminate import find_items

    items = [prose(40) for _ in range(30)]
    bench = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    leaks = [(i, f"{prose(50)}\n{edited(t, i % 7).upper()}, {prose(30)}") for i, t in enumerate(items)]
    found = find_items(spark.createDataFrame(leaks, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(30)}
    text = dict(leaks)
    exact = [r for r in found if r.edits == 0]
    assert exact and all(text[r.doc_id][r.from_char : r.to_char].lower() == items[r.item_id] for r in exact)
    assert find_items(docs, bench).count() == 0
    assert find_items(docs, bench.limit(0)).count() == 0


def test_languages_are_told_apart(spark, docs):
    from formweave.llm.language_id import fit, identify

    # Made-up languages with syllables of their own.
    kinds = {"aa": "ka lo mi".split(), "bb": "ter un sa".split()}
    rows = [(" ".join("".join(RNG.choices(s, k=3)) for _ in range(30)), k) for k, s in kinds.items() for _ in range(40)]
    texts = spark.createDataFrame(rows, "text string, lang string")
    found = identify(texts.filter(F.pmod(F.hash("text"), F.lit(3)) == 0), fit(texts.filter(F.pmod(F.hash("text"), F.lit(3)) > 0)))
    assert found.count() and found.filter("lang != lang_pred or score < 0.5").count() == 0
    odd = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, fit(texts)).collect()}
    assert {i for i, (lang, _) in odd.items() if lang == "und"} == {6, 7, 8, 12} and odd[6] == ("und", 0.0)
    assert identify(docs, fit(texts.limit(0))).filter("lang_pred != 'und'").count() == 0


def test_licences(spark):
    from formweave.llm.known_licenses import KNOWN, MIT
    from formweave.llm.license_scan import license_scan

    rows = [
        (1, MIT.replace("<year> <copyright holders>", "2020 A. Person").upper()),
        (2, "Some text.\nreleased under the MIT licence\nMore."),
        (3, "It is not released under the MIT License at all."),
        (4, None),
        (5, ""),
    ]
    docs, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(KNOWN, "license string, text string")
    found = {r.doc_id: (r.licenses, r.whole_text) for r in license_scan(docs, known).collect()}
    assert found == {1: (["MIT"], "MIT"), 2: (["MIT"], None), 3: ([], None), 4: ([], None), 5: ([], None)}


def test_copyright_lines_do_not_matter_and_line_breaks_neither(spark):
    from formweave.llm.known_licenses import KNOWN, MIT
    from formweave.llm.license_scan import license_scan

    line = "Copyright (c) <year> <copyright holders>"
    holders = ["(c) 2020 A. Person", "© A. Person", "Copyright 2020 A. Person", "Copyright A. Person", "# Copyright © 2020 A. Person\nAll rights reserved."]
    texts = [MIT.replace(line, h) for h in holders]
    texts += [MIT.replace(f" {word}", f"\n{word}") for word in ("COPYRIGHT HOLDERS", "copyright notice")]
    docs, known = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(KNOWN, "license string, text string")
    assert {r.doc_id for r in license_scan(docs, known).collect() if r.whole_text == "MIT"} == set(range(len(texts)))


def test_whole_texts_of_common_licences(spark):
    from importlib.resources import files

    from formweave.llm.known_licenses import KNOWN
    from formweave.llm.license_scan import license_scan

    names = "Apache-2.0 BSD-2-Clause BSD-3-Clause CC0-1.0 GPL-2.0-only GPL-3.0-only LGPL-2.1-only LGPL-3.0-only MPL-2.0".split()
    texts = {n: files("formweave.llm").joinpath("licenses", f"{n}.txt").read_text("utf-8") for n in names}
    rows = [(n, t.replace("[yyyy] [name of copyright owner]", "2020 A. Person")) for n, t in texts.items()]
    # Without title and numbers, as in many packages.
    rows.append(("BSD-3-Clause", texts["BSD-3-Clause"].partition("\n\n")[2].replace("\n1. ", "\n* ").replace("\n2. ", "\n* ").replace("\n3. ", "\n* ")))
    docs, known = spark.createDataFrame(rows, "name string, text string"), spark.createDataFrame(KNOWN, "license string, text string")
    found = license_scan(docs, known, id_col="name").collect()
    assert len(found) == len(rows) and all(r.whole_text == r.doc_id for r in found)


def test_repeated_passages_stay_once(spark, docs):
    from formweave.llm.line_dedup import remove_repeated_lines

    passage = "\n".join(prose(20) for _ in range(6))
    rows = [(i, f"{prose(15)}\n{prose(9)}\n{passage}\n{prose(12)}") for i in range(1, 9)] + [(20, prose(80)), (21, None)]
    found = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        assert found[i] == (text if i in (1, 20, 21) else text.replace(passage + "\n", ""))
    assert remove_repeated_lines(docs).count() == len(TEXTS)


def test_a_passage_goes_everywhere_or_nowhere(spark):
    from formweave.llm.line_dedup import remove_repeated_lines

    for lines, words, goes in ((2, 9, False), (3, 9, True), (2, 25, True)):
        passage = "\n".join(prose(words) for _ in range(lines))
        rows = [(i, f"{prose(8)}\n{prose(7)}\n{passage}\n{prose(9)}\n{prose(5)}") for i in range(40)]
        found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {r.doc_id for r in found if r.lines_removed} == (set(range(1, 40)) if goes else set())
        assert {r.lines_removed for r in found} <= {0, lines}


def test_every_short_passage_is_found_wherever_it_stands():
    from formweave.llm.line_dedup import line_chunks

    for lines, words in ((3, 6), (4, 13), (2, 25), (1, 50)):
        for _ in range(100):
            passage = "\n".join(prose(words) for _ in range(lines))
            texts = [passage, f"{prose(7)}\n\n{passage}\n{prose(9)}", f"{prose(60)}\n{passage}\n\n{prose(3)}"]
            owner, _, _, high, low = line_chunks(pa.array([*texts, None, "", "\n\n"]))
            chunks = [{(h, l) for o, h, l in zip(owner, high, low) if o == i} for i in range(3)]
            assert chunks[0] & chunks[1] & chunks[2]


def test_main_text_of_pages(spark):
    from formweave.llm.html_text import main_texts

    def page(i, inner):
        menu = "<nav><a href=/>Home</a></nav><header>Site</header><div class='cookie-notice'>We use cookies</div>"
        return f"<html><head><title>T</title></head><body>{menu}{inner}<footer>&copy; us</footer></body>"

    rows = [(i, f"http://a.org/{i}", page(i, f"<article><h1>T{i}</h1><p>a&amp;b<b>c</b>\n d{i}<p>e<div class=comments>no</div></article>")) for i in range(5)]
    rows += [(10 + i, f"http://b.org/{i}", page(i, f"<div id=x><p>text {i} {'word ' * 30}</p></div>")) for i in range(5)]
    rows += [(20, None, None), (21, "x", ""), (22, "http://c.org", "<div>" * 3000 + "deep")]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {i: f"T{i} a&bc d{i} e" for i in range(5)} | {10 + i: f"text {i} {'word ' * 30}".strip() for i in range(5)}
    assert found == want | {20: "", 21: "", 22: "deep"}


def main_text_of(pages):
    from formweave.llm.html_text import extract, induce

    wrapper = induce(pages)
    return [extract(page, wrapper) for page in pages]


def test_title_and_lead_beside_the_body_are_kept():
    pages = [f"<body><div class=top>Our site</div><h1>T{i}</h1><p class=lead>L{i}</p><div class=body><p>{'w ' * 90}{i}</p></div>" for i in range(5)]
    assert main_text_of(pages) == [f"T{i} L{i} {'w ' * 90}{i}" for i in range(5)]


@pytest.mark.parametrize("around", ["div class=has-sidebar", "div class='page with-sidebar'", "form id=search-form"])
def test_wrappers_of_the_whole_page_do_not_hide_it(around):
    inner = "<div class='left-sidebar'>menu {0}</div><article><h1>T{0}</h1><p>text {0}</p></article>"
    pages = [f"<body><{around}>{inner.format(i)}</{around.split()[0]}>" for i in range(5)]
    assert main_text_of(pages) == [f"T{i} text {i}" for i in range(5)]


def test_teasers_in_article_tags_do_not_replace_the_text():
    pages = [f"<body><div class=story><p>{'w ' * 90}{i}</p></div><div><article class=card>More {i}</article></div>" for i in range(5)]
    assert all(text.startswith("w w") and text.split()[89:91] == ["w", str(i)] for i, text in enumerate(main_text_of(pages)))


def test_long_pages_of_alternating_blocks_are_aligned_quickly():
    import time

    pages = ["<body>" + "".join(f"<p>a{i}{k}</p><div>b{i}{k}</div>" for k in range(5000)) for i in range(3)]
    begin = time.process_time()
    texts = main_text_of(pages)
    assert time.process_time() - begin < 20
    assert texts[1].split() == [f"{x}1{k}" for k in range(5000) for x in "ab"]


def test_url_rules_and_templates(spark):
    from formweave.llm.url_filter import RULES, judge_urls

    urls = {
        1: ("https://WWW.Example.com/en/1?x", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("http://a.example.com/en/2#t", "a.example.com", "/en/2", "example.com/en/", "block"),
        3: ("http://a.example.com/de/2", "a.example.com", "/de/2", "com/", "allow"),
        4: ("http://b.net/fr/9.html", "b.net", "/fr/9.html", "net/fr/", "block"),
        5: ("http://b.org/fr/9", "b.org", "/fr/9", None, "allow"),
        6: (None, "", "", None, "allow"),
        7: ("no address", "", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u[0]) for i, u in urls.items()], "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert found == {i: u[1:] for i, u in urls.items()}
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_unlabelled_sections_stay_allowed_however_many(spark):
    from formweave.llm.url_filter import RULES, judge_urls

    urls = [f"http://b.net/{s}/{i}" for s in ("es", "fr") for i in range(100)]
    urls += [f"http://b.net/part-{chr(97 + i // 26)}{chr(97 + i % 26)}/{i}" for i in range(60)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == set(range(200)) and len(found) == len(urls)


def test_token_coder_round_trip():
    import numpy as np

    from formweave.llm.token_coder import decode, encode

    rng = np.random.default_rng(3)
    for n, most, width in ((0, 2, 16), (1, 65536, 16), (2049, 9, 4), (7000, 65536, 16), (9000, 1, 16), (9000, 1 << 20, 20), ((1 << 20) + 5, 700, 10)):
        ids = rng.integers(0, most, n) // rng.integers(1, 50, n)  # small ids come more often
        blocks, checks = encode(ids, width)
        assert (decode(blocks, checks, n, width) == ids).all()
    middle = len(blocks[0]) // 2
    for damaged in (blocks[0][:middle] + b"\x77\x01" + blocks[0][middle + 2 :], b"\x77\x01" + blocks[0][2:], b""):
        with pytest.raises(ValueError):
            decode([damaged, blocks[1]], checks, n, width)


def test_repeated_passages_cost_little():
    import numpy as np

    from formweave.llm.token_coder import encode

    ids = np.random.default_rng(4).integers(0, 40_000, 300)
    once, often = (sum(map(len, encode(np.tile(ids, n), 16)[0])) for n in (1, 500))
    assert often < 25 * once


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_words_have_the_ids_that_whole_texts_give_them():
    from formweave.llm.token_files import WordTokenizer

    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up texts with apostrophes, marks, digits, other scripts and the names of special tokens.
    texts = ["it's 9's,'s o'ne ''t I'LL we'll-'re", "\u00e1 e\u0301.x x\u0301,y", "a b \x1c c\x85d \x00e \x0b", "\u0130STANBUL \u03a3\u0391\u03a3. \ufb01", "", " \n"]
    for column in (texts, [*texts, "x<|endoftext|> a"]):
        ids, sizes = tokenizer.encode(pa.array(column), 1)
        want = [[*tokenizer.tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in column]
        assert ids.tolist() == sum(want, []) and sizes.tolist() == [len(w) for w in want]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_known_words_take_little_memory():
    import tracemalloc

    from formweave.llm.token_files import WordTokenizer

    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up words, all different.
    letters = itertools.islice(itertools.product("abcdefghij", repeat=5), 50_000)
    column = pa.array([" ".join(map("".join, letters))])
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        tokenizer.encode(column, 1)
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    finally:
        tracemalloc.stop()
    assert len(tokenizer.known) == 50_000
    assert held < 50 * len(tokenizer.known)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_token_files_hold_what_the_tokenizer_says(docs):
    import zlib

    import numpy as np
    from tokenizers import Tokenizer

    from formweave.llm.token_files import written_tokens

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want, start = [], 0
    for i, text in sorted(TEXTS, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in written_tokens(docs).collect()) == want


def test_few_links_are_written_to_few_files(spark, monkeypatch):
    from formweave.llm import components

    files = []

    def stored(df, name):
        files.append(len((out := tables_stored(df, name)).inputFiles()))
        return out

    tables_stored = components.stored
    monkeypatch.setattr(components, "stored", stored)
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        # A chain of 400 numbers, and 200 pairs.
        links = spark.range(400).selectExpr("id a", "id + 1 b").union(spark.range(200).selectExpr("1000 + id a", "2000 + id b"))
        found = dict(components.connected_components(links).collect())
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)
    assert found == {i: 0 for i in range(401)} | {k + i: 1000 + i for i in range(200) for k in (1000, 2000)}
    assert len(files) > 2 and max(files[1:]) <= spark.sparkContext.defaultParallelism
