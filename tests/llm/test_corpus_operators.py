"""Corpus operators against brute force, library results and held-out accuracy, on small rows made here."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from tessellake.llm import bpe, lengths, licenses, packing, quality, search, simhash, templates, toxicity

WORD = re.compile("[^\x20\x09-\x0D]+")
SYLLABLES = "ka lo mi ré tu vo né sha dra bel".split()


def sentence(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [sentence(rng, rng.randint(60, 200)) for _ in range(60)]
    odd = [None, "", " \n\t", "x", "a" * 50_000, "it's 12<|endoftext|> we'll \U0001f600  end ", "same line\n" * 40]
    return base + odd + [base[0], base[0].upper(), base[1] + " tail"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # extra columns carry names that the operators use themselves
    rows = [(i, t, "k", float(i)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, score double").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


def test_tokens_equal_the_tokenizer_library(docs, texts, tokenizer):
    found = {r.doc_id: r for r in bpe.token_digests(docs, "doc_id", "text").collect()}
    whole = {r.doc_id: r for r in bpe.encode_documents(docs, "doc_id", "text").collect()}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        back = tokenizer.decode(ids, skip_special_tokens=False)
        assert whole[i].ids == ids and whole[i].decoded == back == (text or "")
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(back.encode()).hexdigest()


def test_top_k_equals_full_scan(spark):
    rng = np.random.default_rng(5)
    m = rng.integers(-9, 9, (900, 12)).astype(float)
    m[100:200] = m[0]  # ties
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "id long, vector array<double>")
    found = search.top_k(df.filter("id % 50 = 0"), df, 7, shard_rows=250, block_rows=5).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 900, 50):
        scores = m @ m[q]
        best = [int(i) for i in np.lexsort((np.arange(900), -scores)) if i != q][:7]
        want += [(q, r, i, int(scores[i])) for r, i in enumerate(best, 1)]
    assert [tuple(r) for r in found] == want
    assert search.top_k(df.filter("id = 0"), df.filter("id < 3"), 7).count() == 2
    assert search.top_k(df.limit(0), df, 7).count() == 0


def test_near_duplicates_equal_brute_force(docs, texts):
    def fingerprint(text):
        words = [w.encode() for w in WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))]
        runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 4) for a in marks]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{m:016x}", g) for i, (m, g) in enumerate(zip(marks, group, strict=True))}
    kept = simhash.keep_first_of_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == docs.columns


def test_fuzzy_links_lose_no_close_pair(spark):
    rng = random.Random(9)
    marks = set()
    for _ in range(150):
        one = rng.getrandbits(64)
        marks |= {one, one ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))}
    # a chain of steps of four bits each
    step = rng.getrandbits(64)
    for b in range(0, 60, 4):
        marks.add(step := step ^ (15 << b))
    signed = [int(np.array(m, dtype=np.uint64).view(np.int64)) for m in marks]
    edges = simhash.fingerprint_links(spark.createDataFrame([(m,) for m in signed], "fp long")).collect()
    mask, parent = (1 << 64) - 1, {m: m for m in signed}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        parent[root(a)] = root(b)
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 4]
    assert len(close) > 100 and all(root(a) == root(b) for a, b in close)


def test_toxicity_is_learned_and_leaves_clean_texts(spark):
    # insults made up for the test
    rng, rows = random.Random(1), []
    for i in range(600):
        words = sentence(rng, 40).split()
        if bad := i % 4 == 0:
            for w in rng.sample(["grubwit", "slopjaw,", "Mudbrain"], 2):
                words.insert(rng.randrange(40), w)
        rows.append((i, " ".join(words), int(bad)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df, df.filter("doc_id < 400"))
    scored = toxicity.score_toxicity(df.drop("toxic"), model).filter("doc_id >= 400").collect()
    right = [(r.score >= toxicity.THRESHOLD) == (r.doc_id % 4 == 0) for r in scored]
    assert sum(right) / len(right) > 0.97
    empty = toxicity.score_toxicity(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert all(0 <= r.score < toxicity.THRESHOLD for r in empty)
    assert toxicity.fit_toxicity(df, df.limit(0))[2] == 0.0


def test_quality_counts_equal_brute_force(docs, texts):
    found = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words, seen, again = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        runs = list(zip(words, words[1:], words[2:]))
        times = Counter(runs)
        covered = {j + k for j, r in enumerate(runs) if times[r] > 1 for k in range(3)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), again, len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and not (r.kept and r.base_failed)
    kept = quality.filter_by_rules(docs)
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept} and kept.columns == docs.columns


def test_pieces_cover_documents_and_fill_sequences(docs, texts, tokenizer):
    rows = packing.pack_documents(docs, capacity=64).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in mine] == list(np.cumsum([0, *(r.length for r in mine)])[:-1])
        assert sum(r.length for r in mine) == len(ids) == mine[0].doc_tokens
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in mine)
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (s, o, n), (s2, o2, _) in zip(places, places[1:]):
        assert (o2 == o + n and o2 < 64) if s == s2 else o2 == 0
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_packing_wastes_little():
    lengths_ = np.clip(np.exp(np.random.default_rng(0).normal(6.5, 1, 20_000)).astype(int), 1, 2048)
    plan = packing.plan_sequences(dict(zip(*(x.tolist() for x in np.unique(lengths_, return_counts=True)))))
    assert lengths_.sum() / 2048 / (plan["sequence"] + plan["count"]).max() > 0.99
    assert plan["count"].sum() == len(lengths_)


def test_context_limits_equal_direct_sums(docs, texts, tokenizer):
    sizes = np.array([len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts])
    found = lengths.context_limits(lengths.length_histogram(docs)).collect()
    assert {r.length: r.documents for r in found} == Counter(sizes.tolist())
    for r in found:
        assert (r.truncated_tokens, r.documents_longer, r.total_tokens) == (np.minimum(sizes, r.length).sum(), (sizes > r.length).sum(), sizes.sum())


def test_licenses_are_inherited_from_the_nearest_directory(spark):
    apache, gpl = licenses.NOTICES["Apache-2.0"], licenses.NOTICES["GPL-3.0-only"]
    rows = [("a/LICENSE", apache + "."), ("a/b/c.py", "x = 1"), ("a/b/d/COPYING", gpl), ("a/b/d/e/f.py", None), ("g.py", "one"),
            ("a/own.py", licenses.NOTICES["MIT"] + "\n" + "more words here " * 9), (None, "z")]
    found = {r.path: (r.license, r.licensed_by) for r in
             licenses.license_scan(spark.createDataFrame(rows, "path string, text string"), "path").collect()}
    assert found == {"a/LICENSE": ("Apache-2.0", None), "a/b/c.py": ("Apache-2.0", "a"), "a/b/d/COPYING": ("GPL-3.0-only", None),
                     "a/b/d/e/f.py": ("GPL-3.0-only", "a/b/d"), "g.py": (None, None), "a/own.py": ("MIT", None), None: (None, None)}


def test_columns_with_result_names_are_replaced(spark, docs):
    files = spark.createDataFrame([("a/LICENSE", licenses.NOTICES["MIT"] + ".", "old", 7.0)], "path string, text string, license string, cosine double")
    found = licenses.license_scan(files, "path")
    assert len(set(found.columns)) == len(found.columns) and found.first().license == "MIT"
    assert licenses.license_scan(files.limit(0), "path").count() == 0
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, toxic int")))
    assert scored.columns == ["doc_id", "text", "key", "score"] and all(0 <= r.score <= 1 for r in scored.collect())


def test_full_licence_texts_and_headers_are_recognised(spark):
    # holders and code made up for the test
    texts = dict(licenses.full_texts())
    rows = [(f"{name}/LICENSE", "Copyright (c) 2020 Some Body\n\n" + text) for name, text in texts.items()]
    rows += [(f"{name}/src/code.py", "x = 1") for name in texts]
    header = "\n".join(" * " + line for line in re.findall(r".{1,70}(?:\s|$)", dict(licenses.HEADERS)["GPL-3.0-or-later"]))
    rows += [("MIT/src/own.c", f"/*\n * Copyright 2021 Some Body\n *\n{header}\n */\n" + "int total = next + other;\n" * 90)]
    rows += [(f"prose/{i}", sentence(random.Random(i), 50)) for i in range(200)]
    found = {r.path: (r.license, r.licensed_by) for r in
             licenses.license_scan(spark.createDataFrame(rows, "path string, text string"), "path").collect()}
    assert {name: found[f"{name}/LICENSE"] for name in texts} == {name: (name, None) for name in texts}
    assert {name: found[f"{name}/src/code.py"] for name in texts} == {name: (name, name) for name in texts}
    assert found["MIT/src/own.c"] == ("GPL-3.0-or-later", None) and found["prose/7"] == (None, None)


def test_page_text_leaves_out_template_and_surroundings(spark):
    page = ("<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><a href='/'>Home</a></nav><div class=\"ad\">buy</div>"
            "<article><h1>Title {0}</h1><p>One  {0} &amp;\n two<br>three<p>Follow us today<div class='comments'>nice</div></article>"
            "<aside>side</aside><footer>&copy; x</footer></body></html>")
    rows = [(i, f"http://h.example.com/{i}", page.format(i)) for i in range(12)] + [
        (90, "http://one.example.com/", page.format(90)), (91, None, None), (92, "x", ""), (93, "http://h.example.com/", "<p>cut <b")]
    found = {r.page_id: r.text for r in templates.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\nOne 3 & two three"  # a text that all pages of the host share is template
    assert found[90] == "Title 90\nOne 90 & two three\nFollow us today"
    assert found[91] == found[92] == "" and found[93] == "cut"


def test_each_kind_of_page_has_its_own_template(spark):
    plain = "<html><body><article><p>Story {0}</p><p>Write to us</p></article></body></html>"
    review = "<html><body><article><p>Story {0}</p><section><p>Our verdict</p><p>Good {0}</p></section><p>Write to us</p></article></body></html>"
    copied = "<html><body><article><blockquote>Said once</blockquote></article></body></html>"
    pages = [plain.format(i) for i in range(60)] + [review.format(i) for i in range(60, 80)] + ["<html><body><p>Gone</p></body></html>"]
    rows = [(i, "http://h.example.com/", page) for i, page in enumerate(pages)]
    rows += [(i, "http://c.example.com/", plain.format(i)) for i in range(100, 200)] + [(i, "http://c.example.com/", copied) for i in range(200, 211)]
    found = {r.page_id: r.text for r in templates.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (found[5], found[70], found[80]) == ("Story 5", "Story 70\nGood 70", "Gone")
    assert (found[150], found[205]) == ("Story 150", "Said once")  # copies of one page are no template


def test_marks_on_page_containers_keep_the_article():
    page = ('<body class="has-sidebar menu"><main class="with-nav"><div class="comments-closed no-ads"><article class="post comments-open widget">'
            '<p>Story</p><div class="ad-slot-3">buy</div><div id="comments">nice</div><ul class="big share-buttons">send</ul></article></div></main>'
            '<div class="site-header">Name</div><div class="widget-area">more</div></body>')
    assert [text for text, inside in templates.page_blocks(page)[0] if inside] == ["Story"]


@pytest.mark.parametrize(("page", "article"), [
    ('<p class="ad">buy<p>Story<p>More', ["Story", "More"]),
    ('<ul><li class="ad">buy<li>One<li>Two</ul><p>End', ["One", "Two", "End"]),
    ('<div class="ad"><p>buy<p>now</div><p>Story', ["Story"]),
    ('<table><tr><td class="ad">buy<td>cell<tr><td>next</table>', ["cell", "next"]),
    ('<ul><li class="menu">x<ul><li>y</ul>z<li>Story</ul>', ["Story"]),
    ("<b title=don't>Bold</b> it's <a href='x>y'>here</a> <i title=\"a>b\">x</i>", ["Bold it's here x"]),
    ("<p title='cut>Story", ["Story"]),
    ("a < b and c > d <em", ["a < b and c > d"])])
def test_omitted_end_tags_and_quotes(page, article):
    assert [text for text, inside in templates.page_blocks(page)[0] if inside] == article


def test_only_the_template_tells_article_and_frame_apart(spark):
    page = "<html><body><section><p>Read {0}</p></section><section><p>Best of the web</p><p>Since 1999</p></section></body></html>"
    rows = [(i, "http://t.example.com/", page.format(i), "old") for i in range(30)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert {r.page_id: r.text for r in templates.main_text(df).collect()} == {i: f"Read {i}" for i in range(30)}
    assert templates.main_text(df.limit(0)).count() == 0


def test_pipeline_stages_keep_columns(spark, docs, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 0), (None, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table, str(tmp_path)).columns == docs.columns
        assert stage(spark, table.limit(0), str(tmp_path)).count() == 0
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert packed == set(range(60))
