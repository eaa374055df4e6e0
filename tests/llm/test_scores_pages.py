"""Cross-entropy difference and page text on small rows and the sf0.01 tables."""

import math
from collections import Counter
from html.parser import HTMLParser

import pytest

from crewbrief.llm.corpus_score import OPEN_WORDS, score_documents
from crewbrief.llm.page_text import extract_text, main_text


def test_scores_rank_like_the_target(spark):
    # Made-up rows: even keys are prose, odd ones a list of codes.
    rows = [(i, "the cat and the dog sat on the mat " * 3 if i % 2 == 0 else f"x{i} || the || q{i} == on " * 4) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as score", "2 as target")
    target = docs.where("doc_id % 4 = 0 and doc_id < 60").select("doc_id")
    got = {r.doc_id: r for r in score_documents(docs, target).collect()}
    assert len(got) == len(rows) and all(got[i].n_tokens == 1 for i in (100, 101, 102))
    assert max(got[i].score for i in range(0, 60, 2)) < 0 < min(got[i].score for i in range(1, 60, 2))
    assert got[0].n_tokens == 28
    assert score_documents(docs.limit(0), target).count() == 0
    assert all(r.score == 0 for r in score_documents(docs, target.limit(0)).collect())


def test_scores_equal_those_counted_by_hand(spark):
    # Made-up rows, with a repeated text and words in capitals.
    texts = ["a b a c", "A b", "c c b a", "", "a b a c", "d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in score_documents(docs, docs.where("doc_id in (0, 2)")).collect()}
    spelled = [["", *t.lower().split(), ""] for t in texts]

    def counts(members):
        pairs = Counter(p for i in members for p in zip(spelled[i], spelled[i][1:]))
        return pairs, Counter(t for i in members for t in spelled[i][1:])

    for i, tokens in enumerate(spelled):
        (near, near_tokens), (far, far_tokens) = counts({0, 2} - {i}), counts(set(range(len(texts))) - {i})
        n, every = near_tokens.total(), far_tokens.total()
        bits = [0.0, 0.0]
        for a, b in zip(tokens, tokens[1:]):
            base = (far_tokens[b] + 1) / (every + OPEN_WORDS)
            for k, (pairs, single, scale) in enumerate([(near, near_tokens, 1), (far, far_tokens, n / every)]):
                p = (single[b] * scale + 20 * base) / (n + 20)
                bits[k] -= math.log2((pairs[a, b] * scale + 20 * p) / (single[a] * scale + 20))
        assert got[i].n_tokens == len(tokens) - 1
        assert [got[i].target_loss, got[i].background_loss] == pytest.approx([x / (len(tokens) - 1) for x in bits])


@pytest.mark.parametrize("page, text", [
    ("", ""), ("<p>One <b>t</b>wo<br>three<p>four &amp;amp; &lt;b&gt;", "One two three four &amp; <b>"),
    ("<nav>menu</nav><header>head</header><article><header><h1>T</h1></header><p>a<script>'</p>'</script>b</p>"
     "<div class='share-box'>s</div><aside>x</aside></article><footer>f</footer>", "T a b"),
    ('<body><div class="cookie notice">c</div><div id=comments><p>no</div><div title="a > b">yes</div><form><p>f</form> end', "yes end"),
    ("<p>open <b>bold<p>next<ul><li>1<li>2</ul><!-- <p>gone -->\n\t tail <", "open bold next 1 2 tail <"),
    ("<article>1 < 2<p> x y</article><article class=comment>c</article>", "1 < 2 x y"),
    ('<div class="layout has-sidebar"><div class=sidebar>s</div><article>a</article></div>', "a"),
    ('<article class="post comments-open">a</article><div id=comments><article class=comment>c</article></div>', "a"),
    ('<div id="header-social"><main class="share"><p>a</main></div><article class="comment-free">b</article>', "a b"),
    ('<p>a<div id=comments><article class=comment>c</article></div>', "a"), ("<article class=comment>a</article>", "a"),
    ('<div style="overflow:hidden"><article>a</article></div>', "a"), ('<div aria-hidden="false"><article>a</article></div>', "a"),
    ("<p>a<p hidden>b<div hidden=''>c</div>", "a"), ("<form id=page><nav>n</nav><article>a<form>f</form></article></form>", "a"),
    ("<form id=page><header>h</header><p>a</p><form><p>f</form></form>", "a"), ("<article>a<svg-icon></svg-icon> b<svg class=x/> c<svg><title>t</title></svg> d</article>", "a b c d"),
    ('<article>a<section id="related-work">b</section><h2 id="social-effects">c</h2><h3 id=related>d</h3><div id=related>e</div><div class=ad>f</div></article>', "a b c d"),
    ("<div>" * 50_000 + "deep" + "</div>" * 50_000, "deep"),
])
def test_main_text(page, text):
    assert main_text(page) == text


def test_templates_of_a_host_go(spark):
    rows = [(i, f"http://a.example/{i}", f"<div>Follow us</div><div>text {i}</div>") for i in range(30)]
    rows += [(100, None, None), (101, "x", ""), (102, "http://b.example", "<div>Follow us</div>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text", "2 as host")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got == {**{i: f"text {i}" for i in range(30)}, 100: "", 101: "", 102: "Follow us"}


def test_templates_of_one_section_go_and_repeated_pages_stay(spark):
    rows = [(i, f"http://a.example/{i}", f"<div>text {i}</div>" + "<div>Our offers</div>" * (i < 12)) for i in range(100)]
    rows += [(100 + i, f"http://a.example/same?{i}", "<div>One page, many addresses</div>") for i in range(12)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"text {i}" for i in range(100)}, **{100 + i: "One page, many addresses" for i in range(12)}}


def test_headings_stay_and_deep_pages_have_templates(spark):
    deep = "<div>" * 3000 + "Follow us" + "</div>" * 3000
    rows = [(i, f"http://a.example/{i}", f"<h2>Introduction</h2><p>text {i}</p>{deep}") for i in range(12)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Introduction text {i}" for i in range(12)}


class ArticleReader(HTMLParser):
    """Another way to an article's text: the standard library's parser, for pages that mark all that does not belong."""

    SKIPPED = {"nav", "header", "footer", "aside", "form", "script", "style"}

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.text = [], []

    def handle_starttag(self, tag, attrs):
        if tag not in ("br", "img", "hr", "meta", "link", "input"):
            self.open.append((tag, tag in self.SKIPPED or "ad" in (dict(attrs).get("class") or "").split()))
        self.handle_data(" " if tag in ("p", "div", "li", "br", "h1", "h2", "h3", "tr", "td", "ul", "table", "section") else "")

    def handle_endtag(self, tag):
        while any(t == tag for t, _ in self.open) and self.open.pop()[0] != tag:
            pass
        self.handle_data("" if tag in ("a", "b", "i", "em", "strong", "span") else " ")

    def handle_data(self, data):
        if any(t == "article" for t, _ in self.open) and not any(skipped for _, skipped in self.open):
            self.text.append(data)


def test_pages_like_the_standard_parser(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    source = {r.page_id: r.html for r in pages.collect()}
    got = extract_text(pages).collect()
    assert len(got) == len(source) and all(r.n_chars == len(r.text) > 0 for r in got)
    for r in got:
        reader = ArticleReader()
        reader.feed(source[r.page_id])
        reader.close()
        assert r.text == " ".join("".join(reader.text).split())
