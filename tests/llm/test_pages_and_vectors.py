"""Page addresses, page texts and embeddings, on rows made up for the tests."""

from __future__ import annotations

import math
import time
from itertools import pairwise

import numpy as np

from ledgerflow.llm import components, embedding_dedup, html_text, url_filter


def test_addresses(spark):
    urls = ["http://a.com/x", "https://WWW.Example.com/en/1?q", "http://m.example.com/en/", "http://a.net/es/?", None,
            "no scheme", "http://bestcasinowin.org/en/1", "http://citylibrary.org/news#top", "x://b.net", "://q?://r/"]
    pages = spark.createDataFrame([(i, u, "<p>best city of the house</p>") for i, u in enumerate(urls)],
                                  "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_addresses(pages).collect()}
    assert found == {
        0: ("a.com", "/x", "com/", "allow"), 1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("m.example.com", "/en/", "example.com/en/", "block"), 3: ("a.net", "/es/", "net/es/", "block"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("bestcasinowin.org", "/en/1", None, "block"), 7: ("citylibrary.org", "/news", None, "allow"),
        8: ("b.net", "", None, "allow"), 9: ("q", "", None, "allow")}
    assert url_filter.judge_addresses(pages.limit(0)).isEmpty()


def test_labelled_names_judge_hosts_not_seen_before(spark):
    """Labels and hosts made up for the test; the pages' text has the words that the names are split into."""
    hosts = {"luckydice": "block", "dicetable": "block", "riverwalk": "allow", "walkinghills": "allow", "zzqx": "allow"}
    pages = spark.createDataFrame([(i, f"http://{h}.org/", "lucky dice table river walk walking hills " * 5)
                                   for i, h in enumerate(hosts)], "page_id long, url string, html string")
    found = url_filter.judge_addresses(pages, (), ["dice", "lucky jackpot", "table dice"], ["river", "hills", "walk", "long walking"])
    assert {r.host.split(".")[0]: r.verdict for r in found.collect()} == hosts


def test_splits_match_trying_all():
    rng = np.random.default_rng(8)
    for _ in range(60):
        name = "".join(rng.choice(list("ab"), rng.integers(1, 10)))
        spans = {(i, j): float(rng.integers(1, 60)) for i in range(len(name)) for j in range(i + 1, len(name) + 1)
                 if rng.random() < 0.4}
        def cost(cuts):
            return sum(spans.get(s, math.log(1000.0) + (s[1] - s[0]) * math.log(10)) for s in zip(cuts[:-1], cuts[1:]))
        ways = [[0, *(i for i in range(1, len(name)) if mask >> i & 1), len(name)] for mask in range(0, 2 ** len(name), 2)]
        words = url_filter.split_name(name, spans, 1000.0)
        assert "".join(words) == name
        assert math.isclose(cost([0, *np.cumsum([len(w) for w in words]).tolist()]), min(map(cost, ways)))


def test_names_split_at_the_likeliest_words():
    cost = -math.log(0.01)
    spans = {(0, 4): cost, (4, 8): cost, (0, 8): 3 * cost}
    assert url_filter.split_name("freebets", spans, 1000.0) == ["free", "bets"]


def test_repeated_runs_match_brute_force():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 3, 400).astype(np.uint64)
    page = np.sort(rng.integers(0, 6, 400))
    want = np.zeros(400, bool)
    size = html_text.RUN_WORDS
    runs = [i for i in range(401 - size) if page[i] == page[i + size - 1]]
    for i in runs:
        if any(page[i] != page[j] and (words[i:i + size] == words[j:j + size]).all() for j in runs):
            want[i:i + size] = True
    assert want.any() and not want.all()
    starts, ranks = html_text.suffix_array(words, page)
    assert sorted(starts) == runs
    beginnings = [tuple(words[i:i + size]) for i in starts]
    assert beginnings == sorted(beginnings)
    assert [a == b for a, b in pairwise(beginnings)] == [a == b for a, b in pairwise(ranks)]
    repeated = [i for i, r in zip(starts, ranks) if len(set(page[starts[ranks == r]])) > 1]
    assert (html_text.repeated_words(np.array(repeated), 400) == want).all()
    for n in range(size + 1):
        assert len(html_text.suffix_array(words[:n], np.zeros(n))[0]) == (n == size)


def test_repeated_runs_meet_across_tasks_as_in_brute_force(spark):
    """Pages without an article, of two hosts, over many tasks: a word stays unless a run of eight has it elsewhere too."""
    rng = np.random.default_rng(4)
    pages = [[f"w{k}" for k in rng.integers(0, 3, rng.integers(0, 60))] for _ in range(40)]
    size = html_text.RUN_WORDS
    want = {}
    for p, own in enumerate(pages):
        others = {tuple(o[i:i + size]) for q, o in enumerate(pages) if q != p and (q - p) % 2 == 0
                  for i in range(len(o) - size + 1)}
        want[p] = len({i + j for i in range(len(own) - size + 1) if tuple(own[i:i + size]) in others for j in range(size)})
    rows = spark.createDataFrame([(p, f"http://h{p % 2}.org/", f"<p>{' '.join(own)}") for p, own in enumerate(pages)],
                                 "page_id long, url string, html string").repartition(7)
    assert any(want.values())
    assert {r.page_id: r.n_repeated for r in html_text.extract_text(rows).collect()} == want
    assert html_text.extract_text(rows.limit(0)).isEmpty()


def test_page_text(spark):
    banner = "<div>please read the terms of this site before you go on</div>"
    page = ("<html><head><title>t</title><style>p{{}}</style></head><body><nav><a>Home</a></nav>{banner}"
            "<div class='ad'>buy</div>{own}<script>'</p>'</script><footer>&copy;</footer></body></html>")
    unique = [f"<p>page {i} tells  of&nbsp;its own<br>matter &amp; {' '.join(f'w{i}x{k}' for k in range(12))}</p>"
              for i in range(3)]
    rows = [(i, "http://h.org/", page.format(banner=banner, own=own)) for i, own in enumerate(unique)]
    rows += [(3, "http://h.org/", page.format(banner="", own=f"<article><h1>A</h1>{banner}</article>")),
             (4, None, None), (5, "u", "plain < text"), (6, "u", "<p>open <b>bold")]
    found = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    tail = [" ".join(f"w{i}x{k}" for k in range(12)) for i in range(3)]
    assert found == {**{i: f"page {i} tells of its own\nmatter & {tail[i]}" for i in range(3)},
                     3: "A\nplease read the terms of this site before you go on", 4: "", 5: "plain < text",
                     6: "open bold"}


def test_markup_never_hides_an_article():
    """Pages made up for the test: wrappers that look like boilerplate, missing end tags, stray quotes."""
    def text(html):
        return [t for t, _ in html_text.blocks(html)]
    article = "<article><p>Real text</p></article>"
    assert text(f'<div class="nav-open">{article}</div>') == ["Real text"]
    assert text(f'<div class="page has-sidebar sidebar"><form>{article}</form><nav>menu</nav></div>') == ["Real text"]
    assert text('<p class="share">Share this<p>Real text<p>and more') == ["Real text", "and more"]
    assert text("<article><p class='share-price'>a<div class='search-engines'>b</div><i class='social history'>c</i>") == [
        "a", "b", "c"]
    assert text("<article>one<ul><li class=ad>buy<li>two</ul><table><tr><td class=ad>x<td>three</table>") == ["one", "two", "three"]
    assert text('see <a href="x"">the page</a> now') == ["see the page now"]
    assert text(f"{article}<section id=comments><article>first!</article></section><aside>{article}</aside>") == ["Real text"]
    assert text(f'{article}<div class="related-posts"><article>Teaser</article></div></div>end</p>') == ["Real text", "end"]
    assert text("a < b &lt; c <3 <!-- <p> --> d <") == ["a < b < c <3 d <"]
    assert text("<p>x</p><script>'<p>no</p>'</script ><style>y") == ["x"] and text("") == [] and text("<a href='") == []


def test_parsing_time_grows_with_the_page():
    for piece in ('<a href="x>', "<b c='", "<div><p>", "<li><b>", "</p><", "<!--", "<td", "&#", '<p class="ad">x'):
        seconds = []
        for n in (20_000, 160_000):
            begin = time.process_time()
            html_text.blocks(piece * n)
            seconds.append(time.process_time() - begin)
        assert seconds[1] < 0.5 + 24 * seconds[0], piece


def test_rare_boilerplate_of_a_large_host_and_menus_of_short_pages(spark):
    """Two of 3000 pages share a notice, and two short pages a menu that is most of their text."""
    notice = "this offer ends soon so ask our staff about it today"
    menu = " ".join(f"section{i}" for i in range(40))
    own = {i: " ".join(f"w{i}x{k}" for k in range(12)) for i in range(3000)}
    rows = [(i, "http://h.org/", f"<p>{text}</p>" + (f"<div>{notice}</div>" if i in (5, 2900) else ""))
            for i, text in own.items()]
    rows += [(i, "http://h.org/", f"<div>{menu}</div><p>short page {i}</p>") for i in (3000, 3001)]
    rows += [(i, "http://h.org/", "<p>one text that two pages of the host hold as a whole</p>") for i in (3002, 3003)]
    found = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == own | {i: f"short page {i}" for i in (3000, 3001)} | {
        i: "one text that two pages of the host hold as a whole" for i in (3002, 3003)}


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    near = [c + rng.normal(size=16) * 0.12 * np.linalg.norm(c) / 4 for c in centres for _ in range(12)]
    vectors = [v.astype(np.float32).tolist() for v in near] + [near[0].astype(np.float32).tolist()] * 3
    n = len(vectors)
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, []]
    unit = np.array(vectors)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    component = np.arange(n)
    for _ in range(n):
        component = np.array([component[row].min() for row in linked])
    rows = list(enumerate([*vectors, *odd]))
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert len(found) == len(rows)
    links = np.array([found[i].n_links for i in range(n)])
    assert links.sum() >= 0.99 * (linked.sum() - n) and (links <= linked.sum(1) - 1).all()
    assert np.mean([found[i].component_id == component[i] for i in range(n)]) > 0.97
    assert all(found[i].n_links == 0 and found[i].kept for i in range(n, len(rows)))


def test_all_links_of_crowded_cells(spark, monkeypatch):
    """Many vectors of one region that are unlike each other, and a few pairs; also with cells split into blocks."""
    rng = np.random.default_rng(6)
    centre = rng.normal(size=64)
    centre /= np.linalg.norm(centre)
    vectors = centre + rng.normal(size=(1500, 64)) * 0.42 / 8
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    aside = rng.normal(size=(3, 64))
    aside -= (aside * vectors[-3:]).sum(1, keepdims=True) * vectors[-3:]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    vectors = np.vstack([vectors, 0.955 * vectors[-3:] + math.sqrt(1 - 0.955**2) * aside])
    vectors = vectors.astype(np.float32).astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cells = [set(c) for c in embedding_dedup.cells(unit).tolist()]
    linked = [(a, b) for a, b in np.argwhere(np.triu(unit @ unit.T >= 0.95, 1)).tolist() if cells[a] & cells[b]]
    component = np.arange(len(unit))
    for a, b in linked:
        component[component == max(component[a], component[b])] = min(component[a], component[b])
    assert 0 < len(linked) < 10
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    for members in (2048, 50):
        monkeypatch.setattr(components, "BLOCK_MEMBERS", members)
        found = {r.vec_id: r.component_id for r in embedding_dedup.near_vectors(rows).collect()}
        assert [found[i] for i in range(len(unit))] == component.tolist()
