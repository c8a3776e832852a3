"""The text operators on small made-up rows, against brute force or exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cargoledger.llm import (
    contamination, fingerprints, language, near_duplicates, packing, page_text, quotations,
    repeated_passages, toxicity,
)

SCHEMA = "doc_id bigint, text string, rank string"


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, a shared passage, null, empty and very long ones."""
    base, shared = words(1, 120), words(2, 60)
    near = base.split()
    near[50] = "changed"
    texts = [base, " ".join(near), base, shared + " " + words(3, 40), words(4, 40) + " " + shared, None, "", "one two", "One  Two", "é" * 90, "ab" * 300, words(5, 20_000)]
    return [(i, t, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repeated_passages_match_brute_force(docs, rows):
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    seen = set()
    for i, text, _ in rows:
        b = (text or "").encode()
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - 99):
            if b[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(b[p : p + 100])
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        assert (got[i].n_removed, got[i].kept_text, got[i].rank) == (gone.sum(), kept.decode("utf-8", "ignore"), "x")


def test_near_duplicates_match_brute_force(docs, rows):
    sets = {}
    for i, text, _ in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}


def test_groups_meet_once_per_shingle(spark):
    """Forty sets of different components in two groups share a shingle: one group asks the other, not each set by itself."""
    shared = spark.createDataFrame([(7, n, 50 + n) for n in range(40)], "shingle bigint, node bigint, n_shingles bigint")
    groups = shared.selectExpr("node", "n_shingles", "node div 20 AS member_of")
    known = groups.withColumn("label", groups.node)
    met = [(r.own, r.member_of, r.least, r.low) for r in near_duplicates._meetings(shared, known).collect()]
    assert met == [(1, 0, 70, 0)]


def test_packing_is_an_exact_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces: dict[int, list] = {}
    for r in packing.pack(docs, packing.read_ranks(), max_length=64).orderBy("doc_id", "start").collect():
        assert r.length & (r.length - 1) == 0 and r.length <= 64 and r.offset == 0
        pieces.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert pieces == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in rows}


def test_fingerprints_tell_equal_from_edited(spark, docs, rows):
    got = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    texts = [t or "" for _, t, _ in rows]
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[0].fingerprint == got[2].fingerprint != got[1].fingerprint
    assert got[0].near_next > 0.8 > 0.2 > got[3].near_next


def test_next_texts_across_ranges_and_repeated_ids(spark):
    rows = [(i * 10, words(40 + i, 12)) for i in range(40)] + [(50, "another"), (None, "no id"), (2**63 - 1, None)]
    named = sorted((i, t or "") for i, t in rows if i is not None)
    got = fingerprints.compare_with_next(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)).collect()
    found = sorted((r.doc_id if r.doc_id is not None else -1, r.edited_sha256) for r in got)
    expected = [(-1, hashlib.sha256(b"no ").hexdigest())]
    for i, text in named:
        later = min((n for n in named if n[0] > i), default=named[0])[1]
        half = len(text) // 2
        expected.append((i, hashlib.sha256((text[: len(text) - half] + later[:half]).encode()).hexdigest()))
    assert found == sorted(expected)


def test_edits_are_located(spark):
    text = "".join(f"This is sentence number {i}. " for i in range(60))
    row = spark.createDataFrame([(text, text.replace("number 7.", "no. 7."))], "a string, b string").select(
        fingerprints.edited_leaves(*(fingerprints.fingerprint(F.col(c)) for c in "ab")).alias("at")
    )
    assert row.first().at == [7]


def test_benchmark_items_are_found_whole(spark):
    items = [(i, words(100 + i, 30)) for i in range(8)]
    texts = [words(9, 200) + " " + items[3][1].upper() + " " + words(10, 50), words(11, 300), None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    found = contamination.benchmark_matches(docs, spark.createDataFrame([*items, (99, None)], "item_id bigint, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(0, 3)]
    none = contamination.benchmark_matches(docs, spark.createDataFrame([], "item_id bigint, text string"))
    assert none.count() == 0


def test_shards_of_items_change_no_match(spark):
    """Items share words unevenly, so statistics of one shard alone would shift scores around the threshold."""
    r = random.Random(5)
    items = [(i, words(i % 3, r.randint(4, 9)) + " " + words(100 + i, r.randint(5, 20))) for i in range(40)]
    # Made-up documents that hold more or less of an item.
    docs = [(i, " ".join(text.split()[: r.randint(len(text.split()) // 2, len(text.split()))]) + " " + words(900 + i, 30)) for i, text in items]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    whole, parts = (
        {(m.doc_id, m.item_id): m.score for m in contamination.benchmark_matches(docs, benchmark, shard_items=n).collect()} for n in (40, 7)
    )
    assert 0 < len(whole) < 40 and parts == pytest.approx(whole)


def test_wand_finds_what_a_full_scan_finds():
    index = contamination.build_index([(i, words(i % 40, 12) + " common words " + words(1000 + i, 6)) for i in range(300)])
    for i in range(0, 300, 37):
        query = set(index.words[i].tolist())
        full = {}
        for t in query:
            for item, score in zip(*index.postings[t][:2]):
                full[int(item)] = full.get(int(item), 0) + float(score)
        assert dict(contamination.search(index, query, 0.4)) == pytest.approx({k: v for k, v in full.items() if v >= 0.4})


def test_language_and_toxicity_learn_from_labels(spark):
    # Invented languages of different letters; "scumword" marks the made-up toxic texts.
    rows = []
    for i in range(240):
        r, letters = random.Random(i), "aeiourst" if i % 2 else "oklmnzyx"
        text = " ".join("".join(r.choices(letters, k=5)) for _ in range(40))
        rows.append((i, text + " scumword" * (i % 5 == 0), "v" if i % 2 else "k", int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "123 !")], "doc_id bigint, text string")
    model = language.fit_languages(docs.where("doc_id < 160"))
    got = language.predict_languages(docs.where("doc_id >= 160").select("doc_id", "lang", "text"), model)
    assert got.where("lang <> lang_pred").count() == 0
    assert {r.lang_pred for r in language.predict_languages(odd, model).collect()} == {"und"}
    toxic = toxicity.fit_toxicity(docs.where("doc_id < 160").select("doc_id", "text"), docs.select("doc_id", "toxic"))
    scored = toxicity.segment_evidence(docs.where("doc_id >= 160").select("doc_id", "toxic", "text"), toxic)
    low = scored.where("toxic = 0").agg(F.max("score")).first()[0]
    assert low < scored.where("toxic = 1").agg(F.min("score")).first()[0]
    assert toxicity.segment_evidence(odd, toxic).where("score > 0.3").count() == 0


def test_maximal_segments():
    assert toxicity.maximal_segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_segments_match_a_search_over_all_sums():
    r = random.Random(6)
    for _ in range(200):
        scores = [r.uniform(-3, 3) for _ in range(r.randint(1, 14))]

        def split(a, b):
            """The best segment within a range (the shortest of equals), then those on either side of it."""
            sums = [(-sum(scores[i:j]), j - i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            if not sums or min(sums)[0] >= 0:
                return []
            _, _, i, j = min(sums)
            return [*split(a, i), (i, j), *split(j, b)]

        assert [(i, j) for i, j, _ in toxicity.maximal_segments(np.array(scores))] == split(0, len(scores))


def test_many_segments_take_linear_time():
    def seconds(n):
        began = time.process_time()
        toxicity.maximal_segments(np.tile([1.0, -1.5], n // 2))
        return time.process_time() - began

    assert seconds(400_000) < 40 * max(seconds(40_000), 0.005)


def test_page_text_drops_site_and_side_parts(spark):
    page = "<html><body><nav>Menu</nav><div class='box'>Our site</div><article><h1>T {0}</h1><p>One &amp; <b>two</b>\n {0}<p>Three {0}</article><div class=comments>No</div><script>var a='<p>';</script></body>"
    plain = "<div class='box'><p>Our site</p></div><p>Body {0}</p>"
    rows = [(i, "https://a.example/x", page.format(i)) for i in range(6)] + [(10 + i, "http://b.example/", plain.format(i)) for i in range(6)]
    pages = spark.createDataFrame([*rows, (98, None, None), (99, "http://b.example", "")], "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got[2] == "T 2\nOne & two 2\nThree 2" and got[12] == "Body 2" and got[98] == got[99] == ""


def test_copies_of_an_article_are_no_site_template(spark):
    page = "<nav>Menu</nav><div>Our site</div><h1>{0}</h1><p>Body of {0}</p>"
    names = ["Copied"] * 12 + [f"Page {i}" for i in range(6)]
    pages = spark.createDataFrame([(i, f"https://a.example/{i}", page.format(n)) for i, n in enumerate(names)], "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract_text(pages).collect()} == {i: f"{n}\nBody of {n}" for i, n in enumerate(names)}


def test_side_parts_never_hide_the_article():
    body = "<p>" + "Long text. " * 20 + "</p>"
    text = " ".join(["Long text."] * 20)
    for page in (
        f"<body><form><nav>Menu</nav>{body}</form>", f"<div class='has-sidebar'>{body}<div class='sidebar'>No</div></div>",
        f"<article class='comments-open'>{body}</article><aside>No</aside>", f"<form><main>{body}</main></form><footer>{'No ' * 200}</footer>",
        f"<form><article>{body}</article></form><div class='cookie-banner'>No</div>",
    ):
        assert page_text.read_page(page)[0] == text
    assert page_text.read_page(f"<header><h1>Site</h1></header><article><header><h1>Title</h1>3 May</header>{body}</article>")[0] == "Title\n" + text
    assert page_text.read_page(f"<article><p>Short</p></article><div class='comments'><article>{body}</article></div>")[0] == "Short"


BODY = "<h1>Title</h1><p>The harbour was closed for three days, and every ship had to wait outside the bay.</p>"
BODY_TEXT = "Title\nThe harbour was closed for three days, and every ship had to wait outside the bay."


@pytest.mark.parametrize("side", [
    "<ol><li><b>Ann</b> <time>yesterday</time><p>Good text.</p></li><li><b>Bo</b> <time>today</time><p>I agree.</p></li></ol>",
    "<div><a href='/u/1'>Ann</a> <i>3 May 2020</i><p>So true.</p></div><div><a href='/u/2'>Bo</a> <i>4 May 2020</i><p>No.</p></div>",
    "<ol class='comment-list'><li>Only one opinion</li></ol>",
    "<div class='ad-slot'>Buy now</div><div class='newsletter-signup'>Get our news</div><div class='cookie-bar'>We use cookies</div>",
    "<div class='related-posts'><b>Related</b><ul><li><a href='/a'>Storm over the bay</a></li><li><a href='/b'>Ships at sea</a></li></ul></div>",
    "<div class='share-buttons'><a href='https://x.test/?u=https://site.test/p'>Post</a> <a href='https://y.test/?u=https://site.test/p'>Send</a></div>",
])
def test_side_parts_inside_an_article_go(side):
    """Comments, adverts and links made up for the test."""
    assert page_text.read_page(f"<article>{BODY}{side}<p>The end.</p></article>", host="site.test")[0] == BODY_TEXT + "\nThe end."


@pytest.mark.parametrize("part, text", [
    ("<ul><li><b>3 May 2020</b> Ann arrives <i>by ship</i></li><li><b>4 May 2020</b> Bo leaves <i>by train</i></li></ul>",
     "3 May 2020 Ann arrives by ship\n4 May 2020 Bo leaves by train"),
    ("<ul><li><a href='https://a.test/'>Port office</a></li><li><a href='https://b.test/'>Weather</a></li></ul>", "Port office\nWeather"),
    ("<table><tr><td>Ann</td><td>3 May 2020</td><td>Paris</td></tr><tr><td>Bo</td><td>4 May 2020</td><td>Rome</td></tr></table>",
     "Ann\n3 May 2020\nParis\nBo\n4 May 2020\nRome"),
    ("<p><a href='/a'>See</a> <a href='/b'>also</a></p>", "See also"),
    ("<div><div><b>Ann</b> <i>3 May 2020</i><p>One report with a byline.</p></div></div>", "Ann 3 May 2020\nOne report with a byline."),
])
def test_lists_of_an_article_stay(part, text):
    assert page_text.read_page(f"<article class='comments-open'>{BODY}{part}</article>", host="site.test")[0] == f"{BODY_TEXT}\n{text}"


def test_a_forum_keeps_its_posts():
    posts = "".join(f"<div><b>{n}</b> <i>3 May 2020</i><p>{n} writes this.</p></div>" for n in ("Ann", "Bo"))
    assert page_text.read_page(f"<h1>Thread</h1>{posts}")[0] == "Thread\nAnn 3 May 2020\nAnn writes this.\nBo 3 May 2020\nBo writes this."


def test_page_columns_with_the_names_used_inside(spark):
    pages = spark.createDataFrame(
        [("http://a.test/", "<p>Hi</p>", "h", [1], "old", 7), (None, None, None, None, None, None)],
        "url string, html string, host string, template array<int>, text string, kept int",
    )
    got = {tuple(r) for r in page_text.extract_text(pages).select("host", "kept", "text").collect()}
    assert got == {("h", 7, "Hi"), (None, None, "")}


def test_replies_link_to_the_latest_message_with_the_quoted_text(spark):
    # Made-up mails.
    rows = [
        (1, 10, 0, "a", "Thanks"), (1, 11, 1, "b", "> Thanks\nSee you"), (1, 12, 2, "a", "> See you\nThanks"), (1, 13, 3, "b", "> Thanks\nBye"),
        (1, 14, 4, "a", "Thanks\nand a longer line"), (1, 15, 5, "b", "> and a longer line\nYes"), (1, 16, 6, "a", "> Thanks\nThanks"),
    ]
    messages = spark.createDataFrame(rows, "mailbox bigint, message_id bigint, position int, role string, text string")
    got = {r.message_id: (r.parent_id, r.depth) for r in quotations.reply_threads(messages).collect()}
    assert got == {10: (None, 0), 11: (10, 1), 12: (11, 2), 13: (12, 3), 14: (None, 0), 15: (14, 1), 16: (12, 3)}


def test_a_template_with_a_template_inside_goes_whole(spark):
    page = "<div>Our site<p>Tel. 123</p></div><p>Body {0}</p>"
    pages = spark.createDataFrame([(i, "https://a.example/", page.format(i)) for i in range(6)], "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract_text(pages).collect()} == {i: f"Body {i}" for i in range(6)}


def test_one_row_of_each_group_of_near_copies_stays(spark):
    copied, other = words(31, 80), words(32, 80)
    rows = [(1, copied), (1, copied), (2, other), (None, copied), (2, copied + " end"), (None, words(33, 80)), (3, None)]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id bigint, text string, row_key bigint")
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert got.columns == ["doc_id", "text"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [rows[0], rows[2], rows[5], rows[6]]))


def test_quotes_link_messages_into_threads(spark):
    # Made-up mails.
    rows = [
        (1, 10, 0, "a", "Shall we meet?"), (1, 11, 1, "b", "On Monday, a wrote:\n> Shall we  meet?\n\nYes."),
        (1, 12, 2, "a", "> Yes.\n>> Shall we meet?\nGood"), (1, 13, 3, "c", "Something else"), (2, 14, 1, "d", "> Shall we meet?\nNo"), (1, 15, 4, "c", None),
    ]
    messages = spark.createDataFrame(rows, "mailbox bigint, message_id bigint, position int, role string, text string")
    got = {r.message_id: (r.thread_id, r.depth, r.text) for r in quotations.reply_threads(messages).collect()}
    assert got == {10: (10, 0, "Shall we meet?"), 11: (10, 1, "Yes."), 12: (10, 2, "Good"), 13: (13, 0, "Something else"), 14: (14, 0, "No"), 15: (15, 0, "")}
