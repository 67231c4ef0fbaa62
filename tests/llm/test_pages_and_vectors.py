"""Operators on web pages and embeddings, against brute force, round trips and made-up pages."""

from __future__ import annotations

import gzip
import os

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from staffcast.llm import html_text, multi_index, url_templates, warc

PAGES = "page_id long, url string, html string, path string"


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(rows)], PAGES)


@pytest.mark.parametrize("block_rows", [40, 1000])
def test_near_vectors_equal_brute_force(spark, block_rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 24))
    vectors = np.concatenate([c + rng.normal(size=(n, 24)) * 0.12 for c, n in zip(centres, rng.choice([1, 3, 30], 60))])
    labels = rng.integers(0, 2, len(vectors))
    rows = [(i, v.tolist(), int(l)) for i, (v, l) in enumerate(zip(vectors, labels))]
    n = len(rows)
    rows += [(n, rows[0][1], rows[0][2]), (n + 1, [2 * x for x in rows[0][1]], rows[0][2]), (n + 2, None, 0), (n + 3, [0.0] * 24, 0),
             (n + 4, [float("nan")] * 24, 0), (n + 5, rows[0][1], None), (n + 6, [None] * 24, 1), (n + 7, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in multi_index.near_vectors(table, cell_rows=30, block_rows=block_rows).collect()}
    full = np.concatenate([vectors, [rows[n][1], rows[n + 1][1]]])
    kinds = np.append(labels, [rows[0][2]] * 2)
    unit = full / np.linalg.norm(full, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (kinds[:, None] == kinds)
    assert len(got) == len(rows)
    found = sum(got[i].n_links for i in range(n + 2))
    assert 0.98 * (near.sum() - n - 2) <= found <= near.sum() - n - 2
    for i in range(n + 2):
        assert got[i].n_links <= near[i].sum() - 1 and got[i].component_id <= i
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(n + 2, n + 8))
    assert multi_index.near_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("recall", [0.99, 1.0])
def test_recall_on_vectors_that_differ_in_few_directions(spark, recall):
    rng = np.random.default_rng(5)
    flat = np.hstack([rng.normal(size=(3000, 4)), np.zeros((3000, 60))]) @ np.linalg.qr(rng.normal(size=(64, 64)))[0]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(flat)], "vec_id long, embedding array<double>, label int")
    found = multi_index.near_vectors(table, recall=recall, cell_rows=30).agg({"n_links": "sum"}).first()[0]
    points = multi_index.unit(flat)
    links = int((points @ points.T >= 0.98).sum()) - len(flat)
    assert links > 10_000 and (recall - 0.01) * links <= found <= links
    assert recall < 1 or found == links


def test_large_cells_stream_past_their_members():
    vectors = list(np.random.default_rng(4).normal(size=(40, 8)) * 0.01 + 1)
    rows = [(7, i, 1, i < 4, True, v, [0]) for i, v in enumerate(vectors)] + [(8, 50, 1, False, True, vectors[0], [1])]
    table = pd.DataFrame(rows, columns=["block", "rep", "copies", "member", "home", "vector", "cells"])
    taken = []
    frames = (taken.append(i) or table.iloc[i:i + 3] for i in range(0, len(table), 3))
    found = multi_index.meetings(frames, 0.98)
    first = next(found)
    assert len(taken) < 4
    got = pd.concat([first, *found])
    assert got["links"].sum() == 4 * 39 and set(got["rep"]) == set(range(40)) and len(taken) == 14


def test_url_rules_and_templates(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "shop.com/ad/"), ("allow", "shop.com/item/")]
    rows = [("http://A.Example.ORG/es/1?x", ""), ("https://example.org/en/2#t", ""), (None, ""), ("no scheme", ""),
            ("http://badexample.org", ""), ("x://shop.com/ad/1", "")] + [(f"http://shop.com/ad/{i}", "") for i in range(30)]
    got = {r.page_id: r for r in url_templates.judge_urls(pages(spark, rows), rules).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1].rule == "org/" and got[1].verdict == "allow"
    assert (got[2].host, got[2].path, got[2].rule) == (got[3].host, got[3].path, got[3].rule) == ("", "", None)
    assert (got[4].path, got[4].rule) == ("", None)
    assert url_templates.judge_urls(pages(spark, []), rules).count() == 0
    assert url_templates.judge_urls(pages(spark, rows), []).count() == len(rows)


def test_unruled_urls_follow_their_template(spark):
    rules = [("block", "shop.com/ad/1"), ("allow", "shop.com/item/1")]
    rows = [(f"http://shop.com/{kind}/{i}", "") for kind in ("ad", "item") for i in range(10, 60)]
    got = url_templates.judge_urls(pages(spark, rows), rules).where("rule is null").collect()
    assert len(got) == 80 and all(r.verdict == ("block" if r.path.startswith("/ad/") else "allow") for r in got)


def test_unjudged_branches_are_not_held_against_blocked_siblings(spark):
    rules = [("block", "com/de/"), ("allow", "com/fr/"), ("allow", "org/"), ("block", "bad.com/a/"), ("block", "bad.com/b/"), ("block", "bad.com/c/")]
    counts = {"one.com": {"de": 60, "fr": 20, "en": 30}, "two.com": {"de": 8, "fr": 2, "en": 5}, "three.com": {"de": 40, "es": 5},
              "bad.com": {"a": 20, "b": 20, "c": 20, "d": 5}, "good.org": {"en": 300}}
    rows = [(f"http://{host}/{kind}/{i}", "") for host, kinds in counts.items() for kind, n in kinds.items() for i in range(n)]
    got = url_templates.judge_urls(pages(spark, rows), rules).where("rule is null").collect()
    assert len(got) == 45 and all(r.verdict == ("block" if r.host == "bad.com" else "allow") for r in got)


# Made-up pages.
ARTICLE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header>
<div class="cookie-notice">We use cookies</div><nav><ul><li><a href="/">Home</a></ul></nav>
<article class="has-sidebar"><header><h1>Title &amp; more</h1></header><p>First <b>bold</b>
 part.<p>Second &eacute; part<br>next line<div class="ad">Buy!</div><form>Name <input></form><p>End.</article>
<section id="comments"><p>A reader's comment that is long enough to look like an article paragraph.</section>
<aside>More</aside><footer>&copy; us</footer><script>var a = "<p>no</p>";</script></body></html>"""
PLAIN = "<body><div><a href=x>Home</a></div><div><a href=y>News</a></div>" + "<div></div>" * 4 + \
        "".join(f"<p>{'long sentence ' * 12}{i}</p>" for i in range(4)) + "<div></div>" * 4


def test_main_text(spark):
    assert html_text.main_text(ARTICLE) == "Title & more First bold part. Second é part next line End."
    plain = html_text.main_text(PLAIN)
    assert plain.startswith("long sentence") and plain.endswith("3") and "Home" not in plain
    rows = [("u", ARTICLE), (None, None), ("u", ""), ("u", "<<<>"), ("u", "just text"), ("u", "<b>" * 5000 + "deep")]
    got = [r.text for r in html_text.extract_text(pages(spark, rows)).orderBy("page_id").collect()]
    assert got[1:3] == ["", ""] and got[4:] == ["just text", "deep"]


def test_main_text_keeps_all_parts_of_an_unmarked_article():
    long, links = "<p>" + "long sentence " * 12, "".join(f"<li><a href=x>Link {i}</a>" for i in range(4))
    adverts = "<div class=ad>Buy!</div><div class=newsletter>Sign up</div><div class=related>More</div>"
    page = f"<ul>{links}</ul><h1>Headline</h1><div><a href=x>A. Writer</a></div><div>1 May</div>{long}1{adverts}<p>Short.{long}2<ul>{links}</ul>{long}3<ul>{links}</ul>"
    text = html_text.main_text(page)
    assert text.startswith("Headline A. Writer 1 May long") and "1 Short. long" in text and text.endswith("3")
    assert "Link" not in text and "Buy" not in text and text.count("long sentence") == 36


def test_main_text_inside_a_form_around_the_page():
    fields = "<form><p>Tell us more</p><label>Name</label><input><select><option>One</select></form>"
    page = "<body><form id=form1><div><a href=x>Home</a></div>{}<label>Search</label><input></form>"
    assert html_text.main_text(page.format(f"<article><p>Marked text.</p>{fields}<p>End.</article>")) == "Marked text. End."
    plain = html_text.main_text(page.format(f"<h1>Headline</h1><p>{'long sentence ' * 12}{fields}<p>End."))
    assert plain == "Headline " + "long sentence " * 12 + "End."
    assert html_text.main_text(f"<p>{'long sentence ' * 12}{fields}") == ("long sentence " * 12).strip()


def test_archives_round_trip(spark, tmp_path):
    rows = [("http://a/1", "<p>one</p>"), ("http://a/2", None), (None, "<p>é\r\n\r\nWARC/1.1</p>"), ("http://a/3\r\nX: y", "<p>one</p>"),
            ("u", ""), ("u", "x" * 300_000), ("u", "<p>one</p>")]
    archives = warc.write_archives(pages(spark, rows), str(tmp_path / "in"))
    index = warc.normalise(archives, str(tmp_path / "out"))
    got = {r.page_id: r for r in warc.read_pages(index).collect()}
    for i, (_, html) in enumerate(rows):
        payload = (html or "").encode()
        last = max(j for j, (_, h) in enumerate(rows) if (h or "") == (html or ""))
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), warc.digest(payload))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == last else ("revisit", last))
    entry = index.where("record_type = 'response'").first()
    with open(entry.path, "rb") as file:
        file.seek(entry.offset)
        assert gzip.decompress(file.read(entry.length)).startswith(b"WARC/1.1\r\nWARC-Type: response")
    short = warc.write_archives(pages(spark, rows), str(tmp_path / "in"), min_revisit=5)
    kinds = {r.page_id: r.record_type for r in warc.read_pages(warc.normalise(short, str(tmp_path / "out"))).collect()}
    assert kinds[1] == kinds[4] == "response" and kinds[0] == "revisit"
    assert warc.read_pages(warc.normalise(warc.write_archives(pages(spark, []), str(tmp_path / "in")), str(tmp_path / "out"))).count() == 0


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns and docs.count() > 0
    assert corpus_pipeline.run(spark, small_dir).count() > 0


LONG = "".join(f"<p>{'long sentence ' * 12}{i}</p>" for i in range(3))


@pytest.mark.parametrize("mark", ["right-sidebar", "layout sidebar-left", "job-search", "widget", "page-with-comments comments"])
def test_a_box_around_the_article_does_not_hide_it(mark):
    article = f"<article><h1>Headline</h1>{LONG}<div class='ad'>Buy!</div></article>"
    text = html_text.main_text(f"<body><nav>Home</nav><div class='{mark}'>{article}</div><div class='sidebar'>More</div></body>")
    assert text.startswith("Headline long") and text.endswith("2") and "Buy" not in text and text.count("long sentence") == 36
    assert html_text.main_text(f"<body><div class='{mark}'>{LONG}</div><p>Short</p></body>").count("long sentence") == 36


def test_marks_on_paragraphs_of_other_subjects():
    page = f"<article>{LONG}<p class='market-share'>Its share grew.<p id='job-search'>They seek work.<p class='site-search'>Find</article>"
    assert html_text.main_text(page).endswith("2 Its share grew. They seek work.")


def test_comments_and_teasers_in_their_own_article_element():
    teasers = "".join(f"<article><h2><a href=x>Story {i}</a></h2><p>A few words about story {i}.</article>" for i in range(5))
    comment = f"<article><p>I read this with {'great ' * 20} pleasure.</article>"
    page = f"<main><h1>Headline</h1><article>{LONG}<section>{comment}</section></article>{teasers}</main>" \
           f"<article class=comment>{LONG}</article><section id=comments><article>{LONG}</article></section>"
    text = html_text.main_text(page)
    assert text.startswith("Headline long") and text.endswith("2") and text.count("long sentence") == 36


def test_pages_without_rows(spark):
    assert html_text.extract_text(pages(spark, [])).count() == 0
