"""Main texts of made-up web pages."""

from __future__ import annotations

import random

import numpy as np

from tidemark.llm import main_text as module
from tidemark.llm.main_text import main_text, shared_tokens, text_blocks

SCHEMA = "page_id long, url string, html string, text string, host int"


def extract(spark, pages):
    df = spark.createDataFrame([(i, url, html, "other", 1) for i, (url, html) in enumerate(pages)], SCHEMA)
    result = main_text(df)
    assert result.columns == ["page_id", "url", "text", "n_chars"]
    rows = sorted(result.collect())
    assert [(r.page_id, r.url) for r in rows] == [(i, url) for i, (url, _) in enumerate(pages)]
    assert all(r.n_chars == len(r.text) for r in rows)
    return [r.text for r in rows]


def sentence(rng, n=30):
    return " ".join("".join(rng.choices("aeiounrst", k=rng.randint(2, 9))) for _ in range(n))


def test_article_without_its_surroundings(spark):
    page = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var t="</p><p>no</p>";</script></head>
    <body class="has-sidebar with-comments"><header>Logo</header><nav><ul><li><a href=/>Home</a></ul></nav>
    <div class="cookieNotice">We use cookies</div><!-- <p>hidden</p> --><div class="main-wrapper">
    <article class="post"><header><h1>A &amp; B&nbsp;&lt;C&gt;</h1></header><p>One   <b>two</b>
      three<br>four<p>F&eacute;e &#8364;5 &am <i>x</i>y<div class="ad">Buy</div><ul><li>first<li>second</ul>
    <form><input name=q>Send</form><aside>More</aside><footer>Tags</footer>
    <section id="comments"><article><p>Nice post!</p></article></section></article></div>
    <div class="sidebar"><p>Links</p></div><footer>&copy; Site</footer></body></html>"""
    want = "A & B <C>\nOne two three four\nFée €5 &am xy\nfirst\nsecond"
    assert extract(spark, [("http://a.example/1", page)]) == [want]


def test_odd_pages(spark):
    pages = [(None, None), ("", ""), ("x", "no markup at all"), ("http://b.example", "<p>a<p hidden>b</p>c<"),
             ("http://b.example", "<nav>only"), ("http://b.example", "<article></article>"), (None, "</div></p>&lt;"),
             ("http://c.example", "<main>" + "<div>" * 3000 + "deep" + "word " * 100_000)]
    texts = extract(spark, pages)
    assert texts[:7] == ["", "", "no markup at all", "a\nc<", "", "", "<"]
    assert texts[7] == "deep" + " ".join(["word"] * 100_000)
    assert main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_sequences_are_cut_from_pages_without_an_article(spark, monkeypatch):
    rng = random.Random(4)
    top, bottom, quote = sentence(rng, 12), sentence(rng, 9), sentence(rng, 15)
    bodies = [[sentence(rng), sentence(rng, 3), sentence(rng)] for _ in range(40)]
    bodies[1].append(quote)
    bodies[2].append(quote)
    bodies[5] = bodies[6] = [sentence(rng, 300)]  # a copied text, longer than any frame
    bodies[7] = bodies[6]

    def page(body):
        links = "".join(f"<div><a>{word}</a></div>" for word in top.split())
        return links + "".join(f"<div>{text}</div>" for text in body) + f"<div>{bottom}</div>"

    pages = [("https://Site.example/p%d" % i, page(b)) for i, b in enumerate(bodies)]
    pages.append(("https://other.example/", page(bodies[0])))  # the only page of its host
    want = ["\n".join(b) for b in bodies] + ["\n".join([*top.split(), *bodies[0], bottom])]
    assert extract(spark, pages) == want
    monkeypatch.setattr(module, "GROUP_BYTES", 12_000)  # several groups for the large host
    assert extract(spark, pages) == want


def test_text_does_not_depend_on_the_size_of_groups(spark, monkeypatch):
    rng = random.Random(8)
    frame, rare = sentence(rng, 12), sentence(rng, 12)
    # Made-up pages: one line on 8 of 60 different pages, one on 5 of them, and many copies of a page with the latter.
    bodies = [[sentence(rng, 20), *[frame] * (i % 8 == 0), *[rare] * (i % 12 == 1)] for i in range(60)]
    bodies += [bodies[1]] * 40
    pages = [("https://site.example/%d" % i, "".join(f"<p>{text}</p>" for text in body)) for i, body in enumerate(bodies)]
    want = ["\n".join(text for text in body if text != frame) for body in bodies]
    for size in (1 << 20, 6_000, 1_500):
        monkeypatch.setattr(module, "GROUP_BYTES", size)
        assert extract(spark, pages) == want


def test_shared_tokens_equal_a_search_of_all_sequences():
    rng = np.random.default_rng(5)
    for trial in range(30):
        content = rng.integers(0, 6, 8)
        streams = [rng.integers(0, 2, rng.integers(0, 60)) for _ in range(6)]
        tokens = np.concatenate([streams[c] for c in content])
        page = np.repeat(np.arange(8), [len(streams[c]) for c in content])
        least = int(rng.integers(2, 5))
        seen: dict[tuple, set] = {}
        windows = [(c, i) for c in range(6) for i in range(len(streams[c]) - module.RUN + 1) if c in content]
        for c, i in windows:
            seen.setdefault(tuple(streams[c][i:i + module.RUN]), set()).add(c)
        want = []
        for c in content:
            covered = np.zeros(len(streams[c]), bool)
            for i in range(len(streams[c]) - module.RUN + 1):
                if len(seen[tuple(streams[c][i:i + module.RUN])]) >= least:
                    covered[i:i + module.RUN] = True
            want.append(covered)
        assert (shared_tokens(tokens, page, content[page], least) == np.concatenate(want)).all()


def test_blocks_know_whether_they_lie_in_an_article():
    assert text_blocks("<p>a</p><article>b<table><tr><td>c<td>d</table></article>e") == (
        ["a", "b", "c", "d", "e"], [False, True, True, True, False])
