"""Mixing, sharding, search, page extraction and URL filters on made-up rows, and the whole pipeline."""

from __future__ import annotations

import random
from datetime import date, datetime

import numpy as np
import pytest

import corpus_pipeline
from fitloom.llm import html_extraction, sharding, simhash_dedup, source_mixing, url_filters, vector_search
from fitloom.session import read_table


def share_out(total, sizes, weights, max_passes=2):
    """Targets by weight; sources above their limit are filled and the excess is shared out again."""
    targets, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size]
    while open_:
        per_weight = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if per_weight * weights[i] > max_passes * sizes[i]]
        for i in full or open_:
            targets[i] = max_passes * sizes[i] if full else per_weight * weights[i]
        total -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def test_shares_respect_the_limit():
    assert share_out(60, [100, 100, 100], [3, 1, 2]) == [30, 10, 20]
    targets = share_out(150, [10, 40, 50, 0], [3, 1, 2, 3])
    assert targets[0] == 20 and targets[3] == 0 and np.isclose(sum(targets), 150)
    assert np.isclose(targets[2] / 2, targets[1]) or targets[2] == 100


@pytest.mark.parametrize("broadcast_up_to", ["10MB", "-1"])
def test_targets_of_many_sources(spark, broadcast_up_to):
    draw = random.Random(4)
    names = sorted({"".join(draw.choices("aZ\u00e9\uffee\U0001f600-", k=4)) for _ in range(150)}) + [None]
    sizes = [draw.choice([0, 1, 3, 40, 900]) for _ in names]
    rows = [(i, "w " * (size // 3 + (part < size % 3)), name) for i, (name, size) in enumerate(zip(names, sizes)) for part in range(3)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_up_to)
    try:
        mix = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(mix) == len(rows)
    wanted = dict(zip(names, share_out(1.5 * sum(sizes), sizes, [(3, 1, 2)[i % 3] for i in range(len(names))])))
    for r in mix:
        assert r["target"] == pytest.approx(wanted[r["source"]]) and r["taken"] <= 2 * r["size"]


def test_mix_meets_its_targets_and_repeats(spark):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randrange(1, 40), "abc"[min(i % 5, 2)]) for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "", None), (5002, "x y z", None), (5003, "# # # $", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "9 AS n_copies", "1 AS size")
    mix = source_mixing.mix_sources(documents).collect()
    again = source_mixing.mix_sources(documents.repartition(7)).collect()
    assert sorted(mix, key=lambda r: r["doc_id"]) == sorted(again, key=lambda r: r["doc_id"])
    for source in ("a", "b", "c", None):
        own = [r for r in mix if r["source"] == source]
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 40
        copies = {r["n_copies"] for r in own if r["size"]}
        assert max(copies) - min(copies) <= 1 and max(copies) <= 2
    corpus = source_mixing.mixed_corpus(spark, documents, "")
    assert corpus.columns == documents.columns and corpus.count() == sum(r["n_copies"] for r in mix)
    assert source_mixing.mix_sources(documents.limit(0)).count() == 0


def test_rows_that_share_an_id_do_not_multiply(spark):
    rows = [(1 if i < 20 else i, f"word {'#' * (i % 7)} {i}", "ab"[i % 2]) for i in range(200)] + [(None, "no id here", "a")] * 3
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = sum(r["n_copies"] for r in source_mixing.mix_sources(documents).collect())
    mixed = source_mixing.mixed_corpus(spark, documents, "")
    assert mixed.count() == taken
    assert mixed.where("doc_id is not null").groupBy("doc_id", "text").count().where("count > 2").isEmpty()


def test_better_documents_are_likelier(spark):
    rows = [(i, "w " * 10 + ("#" * 12 if i % 2 else ""), "a") for i in range(4000)]
    mix = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.3).collect()
    good, bad = (sum(r["n_copies"] for r in mix if r["doc_id"] % 2 == odd) for odd in (0, 1))
    assert good > 3 * bad > 0


def test_differencing_beats_the_greedy_gap():
    draw = random.Random(8)
    sizes = [draw.randrange(1, 10_000) for _ in range(400)]
    bins = sharding.balanced_bins(sizes, 8)
    totals = np.bincount(bins, sizes, 8)
    assert totals.sum() == sum(sizes) and totals.max() - totals.min() < 100


@pytest.mark.parametrize("copies", [10, 3000])
def test_shards_are_even_and_keep_groups(spark, copies):
    # One text makes up to half of all bytes; it alone may be divided.
    rows = [(i, i % 700 + 1000, 10 + i % 50) for i in range(2000)] + [(10_000 + i, 1, 30) for i in range(copies)] + [(None, None, 5)]
    df = spark.createDataFrame(rows, "doc_id long, `group` long, size long").selectExpr("*", "'x' AS shard", "0 AS slot", "1 AS _piece", "2 AS _start", "3 AS row")
    placed = sharding.number_rows(sharding.assign_shards(df)).collect()
    assert len(placed) == len(rows)
    size, slots, of = np.zeros(16), {}, {}
    for r in placed:
        size[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        of.setdefault(r["group"], set()).add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for g, s in of.items() if g != 1 or copies == 10)
    assert size.max() - size.min() < 0.05 * size.mean()
    assert sharding.assign_shards(df.limit(0)).count() == 0


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 50)
    draw = np.random.default_rng(6)
    vectors = draw.integers(-3, 4, (300, 6)) * (draw.random((300, 6)) < 0.6)
    vectors[40:90] = vectors[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5)
    got = {}
    for r in vector_search.top_matches(df.where("vec_id % 10 = 0"), df).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["score"], r["vec_id"])
    for q in range(0, 300, 10):
        wanted = sorted((-int(s), i) for i, s in enumerate(vectors @ vectors[q]) if i != q)[:5]
        assert got[q] == {k + 1: (-s, i) for k, (s, i) in enumerate(wanted)}
    twice = vector_search.top_matches(df.where("vec_id = 0"), df.where("vec_id < 3").union(df.where("vec_id = 1"))).collect()
    assert sorted(r["vec_id"] for r in twice) == [1, 1, 2] and [r["rank"] for r in twice] == [1, 2, 3]
    assert vector_search.top_matches(df.limit(0), df).count() == 0
    assert vector_search.top_matches(df.where("vec_id = 0"), df.limit(0)).count() == 0


def test_page_text_without_its_surroundings():
    html = """<html><head><title>t</title><style>p{}</style></head><body><header>Site</header><nav><a>x</a></nav>
    <div class="cookie-notice">ok?</div><article><header><h1>Head &amp; more</h1></header><script>var a="</p>";</script>
    <p>One <b>bo</b>ld<br>line<p>Two&nbsp;&#33;<ul><li>a<li>b</ul><form>q</form><aside>s</aside>
    <div id="comments"><p>first!</p></div></article><footer>f</footer></body>"""
    assert html_extraction.page_text(html) == "Head & more One bold line Two ! a b"
    assert html_extraction.page_text("<p>a<p>b < c <div class=menu>m</div>") == "a b < c"
    assert html_extraction.page_text("") == ""


def test_names_and_forms_do_not_discard_the_article():
    text = lambda html: html_extraction.page_text(html)
    story = "<p>A story that goes on for quite a while.</p>"
    told = "A story that goes on for quite a while."
    small = "<div class='share'><p>Share it</p></div><form><p>Search</p></form>"
    comments = "<div id='comments'>" + "<article class='comment-body'><p>I agree.</p></article>" * 20 + "</div>"
    assert text(f"<div class='content has-sidebar'>{story}{small}</div>") == told
    assert text(f"<article class='post comments-open'>{story}{small}</article>") == told
    assert text(f"<form id='page'><div class='menu'>m</div>{story}{small}</form>") == told
    assert text(f"<div class='widget'><article>{story}</article></div><p>{'Other words. ' * 20}</p>") == told
    assert text(f"<div class='menu'><main>{story}</main></div><p>Footer</p>") == told
    assert text(f"<div class='menu'><p>{'Menu entry. ' * 20}</p></div><div class='no-sidebar'>{story}</div>") == told
    assert text(f"<div class='post'>{story}</div>{comments}") == told
    listing = "".join(f"<article class='post comments-open'><p>Post {i}</p></article>" for i in range(4))
    assert text(f"<main>{listing}</main>") == "Post 0 Post 1 Post 2 Post 3"
    assert text(f"<article>{story}{comments}</article>") == told


def test_names_within_the_article_lose_no_words():
    page = """<article><p class='share-price'>The share price rose by five percent.</p>
    <section id='social-history'><h2>History</h2><p>They met often.</p></section>
    <p>She joined <a class='related-link'>the Green party</a> in 1990.</p><div class='ad-slot-3'>Buy!</div>
    <div class='related-posts'><a>More</a></div><ul class='comment-list'><li>Nice!</ul></article>"""
    told = "The share price rose by five percent. History They met often. She joined the Green party in 1990."
    assert html_extraction.page_text(page) == told


def test_menus_without_any_names_go_by_their_shape(spark):
    # Made-up pages whose menus and adverts differ in their words and lack telling tags.
    menu = lambda i: "<div><ul>" + "".join(f"<li><a href='/{i}/{n}'>Go {i} {n}</a></li>" for n in range(3 + i % 3)) + "</ul></div>"
    story = lambda i: f"<p>Story number {i} goes on for a good while, longer than any menu could.</p><ul><li>point {i}</li></ul>" * 3
    rows = [(i, f"https://ex.com/{i}", f"<body>{menu(i)}<div>{story(i)}</div></body>") for i in range(12)]
    rows += [(50, "https://alone.com", f"<body>{menu(50)}<div>{story(50)}</div></body>")]
    found = html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert found.columns == ["page_id", "url", "text", "n_template"]
    for r in found.collect():
        own = " ".join([f"Story number {r['page_id']} goes on for a good while, longer than any menu could. point {r['page_id']}"] * 3)
        assert r["text"] == (own if r["page_id"] < 50 else "Go 50 0 Go 50 1 Go 50 2 Go 50 3 Go 50 4 " + own)
        assert r["n_template"] == (3 + r["page_id"] % 3 if r["page_id"] < 50 else 0)


def test_template_goes_and_repeated_paragraphs_stay(spark):
    template = "<div><span>Join our</span> club</div>"
    page = lambda i: f"<article><h1>T{i}</h1>{template}<p>Shared words.</p><p>Story number {i} goes on for a while.</p></article>"
    rows = [(i, "https://User@Ex.com:80/x", page(i)) for i in range(8)]
    rows += [(20, None, page(20)), (21, "https://other.com", page(21)), (22, "https://ex.com", None), (23, "https://ex.com", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS host", "2 AS text")
    got = {r["page_id"]: r["text"] for r in html_extraction.extract_text(pages).collect()}
    for i in range(8):
        assert got[i] == f"T{i} Shared words. Story number {i} goes on for a while."
    assert "Join our club" in got[20] and "Join our club" in got[21]
    assert got[22] == got[23] == ""
    assert html_extraction.extract_text(pages.limit(0)).count() == 0


def test_copied_articles_keep_their_lists_and_sections(spark):
    template = "<div>Join our club</div>"
    copied = f"""<article><h1>Copied</h1>{template}<section><p>First part.</p></section><section><p>Second part.</p></section>
    <ul><li>one<li>two</ul><table><tr><td>cell</table></article>"""
    other = lambda i: f"<article>{template}<p>Another story, number {i}.</p></article>"
    rows = [(i, f"https://ex.com/{i}", copied if i < 10 else other(i)) for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_extraction.extract_text(pages).collect()}
    for i in range(30):
        assert got[i] == ("Copied First part. Second part. one two cell" if i < 10 else f"Another story, number {i}.")


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    day = lambda m, d: date(2025, m, d)
    entries = [("spam", "Bad.com.", day(2, 1), "add"), ("spam", "bad.com", day(4, 1), "remove"), ("adult", "x.bad.com", day(3, 1), "add"),
               ("spam", "same.org", day(1, 1), "add"), ("spam", "same.org", day(1, 1), "remove"), ("spam", None, day(1, 1), "add"),
               ("spam", "bad.com", day(2, 1), "add"), (None, "ok.com", day(1, 1), "add")]
    lists = spark.createDataFrame(entries, "list_name string, domain string, changed_on date, action string")
    at = lambda m, d: datetime(2025, m, d, 23, 59)
    rows = [(1, "http://bad.com/a", at(1, 31)), (2, "http://www.BAD.com:8080/a", at(2, 1)), (3, "https://u:p@bad.com", at(4, 1)),
            (4, "//x.bad.com?q", at(5, 1)), (5, "http://notbad.com", at(3, 1)), (6, None, at(3, 1)), (7, "http://bad.com", None),
            (8, "http://same.org", at(6, 1)), (9, "http://ok.com", at(6, 1)), (2, "http://www.BAD.com:8080/a", at(2, 1))]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp").selectExpr("*", "'x' AS lists", "1 AS domain")
    got = url_filters.filter_urls(captures, lists).collect()
    assert len(got) == len(rows)
    assert {r["page_id"]: r["lists"] for r in got if r["blocked"]} == {2: ["spam"], 4: ["adult"]}
    assert url_filters.filter_urls(captures, lists.limit(0)).where("blocked").count() == 0
    assert url_filters.filter_urls(captures.limit(0), lists).count() == 0


def test_overlapping_lists_are_told_apart(spark):
    day = lambda m, d=1: date(2025, m, d)
    entries = [("spam", "bad.com", day(2), "add"), ("spam", "bad.com", day(5), "remove"), ("adult", "x.bad.com", day(3), "add"),
               ("adult", "x.bad.com", day(7), "remove"), ("adult", "bad.com", day(7), "add"), ("new", "bad.com", day(8), "add")]
    lists = spark.createDataFrame(entries, "list_name string, domain string, changed_on date, action string")
    rows = [(m, "http://x.bad.com/", datetime(2025, m, 15)) for m in range(1, 10)]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp")
    got = {r["page_id"]: (r["lists"], r["listed_from"]) for r in url_filters.filter_urls(captures, lists).collect()}
    both, adult, new = (["adult", "spam"], day(2)), (["adult"], day(3)), (["adult", "new"], day(3))
    assert got == {1: (None, None), 2: (["spam"], day(2)), 3: both, 4: both, 5: adult, 6: adult, 7: adult, 8: new, 9: new}


def test_pipeline_hands_documents_from_stage_to_stage(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    documents = read_table(spark, root, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, root).columns == documents.columns, name
        assert stage(spark, documents.limit(0), root).count() == 0, name
    encoded = corpus_pipeline.run(spark, root)
    assert 0 < encoded.count() and encoded.where("size(ids) = 0").count() == 0


def test_columns_may_have_any_names(spark):
    clashing = [f"{i} AS {c}" for i, c in enumerate("_id _no_id _text_hash row key host day _site boilerplate text_hash id no_id".split())]
    texts = [(1, "one text of some words", "a"), (1, "another text of other words", "a"), (2, "one text of some words", "b"), (None, None, None)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, source string").selectExpr("*", *clashing)
    kept = simhash_dedup.keep_one_of_each_group(spark, documents, "")
    assert kept.columns == documents.columns
    assert {tuple(r)[3:] for r in kept.collect()} == {tuple(range(12))} and kept.count() == 3
    entries = spark.createDataFrame([("spam", "ex.com", date(2025, 1, 1), "add")], "list_name string, domain string, changed_on date, action string")
    captures = documents.selectExpr("*", "'http://ex.com/' AS url", "timestamp'2025-02-01' AS fetched_at", "7 AS valid_from", "8 AS _from")
    judged = url_filters.filter_urls(captures, entries)
    assert judged.drop("blocked", "lists", "listed_from").columns == captures.columns
    assert {(r["blocked"], r["valid_from"], r["_from"], r["host"]) for r in judged.collect()} == {(True, 7, 8, 5)}


def test_documents_without_ids_are_drawn_one_by_one(spark):
    documents = spark.createDataFrame([(None, f"{'w ' * (i % 50)} {i}", "a") for i in range(2000)], "doc_id long, text string, source string")
    mix = source_mixing.mix_sources(documents, share=0.75).collect()
    assert abs(sum(r["taken"] for r in mix) - mix[0]["target"]) <= 60
