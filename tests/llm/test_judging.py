"""Quality rules, URL rules, the quality classifier, languages and main text on small rows."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter
from fractions import Fraction
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pytest

from crashlens.llm import boosted_trees
from crashlens.llm.labelled_pages import labelled_pages
from crashlens.llm.language_id import UNKNOWN, Vocabulary, fit_languages, identify, learn_pieces, text_likelihoods
from crashlens.llm.main_text import extract_main_text, fit, main_texts
from crashlens.llm.quality_classifier import fit_quality, keep_good_documents, score_quality, text_statistics
from crashlens.llm.quality_rules import Rule, judge
from crashlens.llm.url_rules import judge_urls


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_rules_match_plain_measures(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "é", "a b c a b c", "a a a a", "the\x1ccat\n\nthe\x1ccat\n", "<p> # $5 & 10%"]
    texts += ["".join(rng.choices(["of", "rain", " ", " ", "\n", "\t", "|", "x"], k=rng.randint(1, 400))) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in judge(rows).collect():
        want = plain_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (not r.base_failed and not r.failed_rules)
    assert all(not r.failed_rules for r in judge(rows, []).collect())
    assert judge(rows.limit(0)).count() == 0


def test_a_rule_has_two_bounds(spark):
    rows = spark.createDataFrame([(1, "aa bb"), (2, "aaaa bbbb"), (3, "aaaaaaaa")], "doc_id long, text string")
    failed = {r.doc_id: r.failed_rules for r in judge(rows, [Rule("mean_word_length", 3, 6)]).collect()}
    assert failed == {1: ["mean_word_length"], 2: [], 3: ["mean_word_length"]}


def test_stop_words_are_asked_for_in_their_languages(spark):
    """Sentences made up for the test, long enough for the other rules."""
    russian = "Утром мы пошли на рынок и купили свежий хлеб молоко сыр яблоки потом долго гуляли вдоль тихой реки "
    greek = "Το πρωί πήγαμε στην αγορά και αγοράσαμε φρέσκο ψωμί γάλα τυρί μήλα μετά περπατήσαμε δίπλα στο ποτάμι "
    finnish = "Aamulla menimme torille ostamaan tuoretta leipää maitoa juustoa omenoita sitten kävelimme joen rannalla "
    english, bare = "In the morning we went to market for fresh bread milk cheese apples then walked along ", "bread milk cheese apples river walk "

    def long(text):
        return " ".join(f"{text}{'abcdefgh'[i]}" for i in range(8))

    rows = [(russian, None), (russian, "ru"), (greek, None), (finnish, "fi"), (english, "en"), (english, None), (bare * 2, "en"), (bare * 2, None)]
    frame = spark.createDataFrame([(i, long(" ".join(reversed(t.split())) + " "), lang) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    failed = {r.doc_id: r.failed_rules for r in judge(frame).collect()}
    assert failed == {i: ["stop_word_ratio"] if i > 5 else [] for i in range(len(rows))}
    assert [r.failed_rules for r in judge(frame.drop("lang").where("doc_id in (0, 7)")).orderBy("doc_id").collect()] == [[], ["stop_word_ratio"]]


def plain_verdict(url, rules):
    """The longest rule whose domain holds the host and whose path begins the url's, tried one by one."""
    host, _, rest = (url.split("://", 1)[1] if "://" in url else "").partition("/")
    host, path = host.lower(), "/" + rest.partition("?")[0].partition("#")[0] if rest or url.endswith("/") else ""
    fitting = []
    for rule, verdict in rules:
        domain, _, start = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            fitting.append((len(rule), len(domain), rule, verdict))
    return max(fitting, key=lambda x: (x[0], x[1]))[2:] if fitting else (None, "allow")


def test_url_rules_match_a_plain_search(spark):
    rng = random.Random(16)
    hosts = ["a.org", "b.a.org", "B.ba.org", "org", "x.net", "a.x.net"]
    urls = [f"http://{rng.choice(hosts)}/{'/'.join(rng.choices(['p', 'pq', 'q'], k=rng.randint(0, 3)))}" for _ in range(200)]
    rules = {f"{rng.choice(hosts).lower()}/{'/'.join(rng.choices(['p', 'pq'], k=rng.randint(0, 2)))}": rng.choice(["allow", "block"]) for _ in range(12)}
    rows = judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), spark.createDataFrame(list(rules.items()), "rule string, verdict string")
    ).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in rows} == {i: plain_verdict(url, rules.items()) for i, url in enumerate(urls)}


def test_url_rules(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("a.org/x", "block"), ("org/xy/", "allow"), (None, "block")]
    want = {
        "http://Example.NET/en/1?q#f": ("example.net/en/", "allow"),
        "http://www.example.net/en": ("net/", "block"),
        "http://notexample.net/en/": ("net/", "block"),
        "http://example.net": (None, "allow"),
        "http://example.net?/en/": (None, "allow"),
        "https://b.a.org/xyz": ("a.org/x", "block"),
        "https://a.org/xy/": ("a.org/x", "block"),
        "https://c.org/xy/": ("org/xy/", "allow"),
        "example.net/en/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*want, *want])], "page_id long, url string, host string")
    rows = judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    assert len(rows) == 2 * len(want)
    for r in rows:
        assert (r.rule, r.verdict) == list(want.values())[r.page_id % len(want)]
    nothing = judge_urls(pages, spark.createDataFrame([], "rule string, verdict string"), "block")
    assert {r.verdict for r in nothing.collect()} == {"block"}
    assert {(r.host, r.path) for r in rows if r.page_id == 0} == {("example.net", "/en/1")}


def test_filter_passes_every_listed_rule(spark, monkeypatch):
    rules = spark.range(3000).selectExpr("concat('h', id, '.com/p/') as rule", "'block' as verdict")
    pages = spark.range(6000).selectExpr("id as page_id", "concat('http://h', id, '.com/p/q') as url")
    counts = judge_urls(pages, rules).groupBy("verdict").count().collect()
    assert {r.verdict: r["count"] for r in counts} == {"block": 3000, "allow": 3000}
    # A filter that is too small for its rules lets more pass to the join and changes nothing.
    monkeypatch.setattr("crashlens.llm.url_rules.MAX_BLOCKS", 2)
    assert judge_urls(pages, rules).where("verdict = 'block'").count() == 3000


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    table = rng.normal(size=(4000, 4))
    labels = ((table[:, 0] > 0) != (table[:, 2] > 0.5)).astype(int)
    trees = boosted_trees.fit(table[:3000], labels[:3000])
    assert ((trees.probability(table[3000:]) > 0.5) == labels[3000:]).mean() > 0.97
    assert len(trees.probability(table[:0])) == 0
    assert boosted_trees.fit(table[:0], labels[:0]).probability(table[:2]).tolist() == [0.5, 0.5]
    assert (boosted_trees.fit(table[:9], np.ones(9)).probability(table) > 0.9).all()


def quality_rows(spark):
    """Invented good sentences and shouted or repeated junk, with labels."""
    rng, texts = random.Random(2), []
    for i in range(300):
        words = ["".join(rng.choices("aeioklmnrst", k=rng.randint(2, 9))) for _ in range(60)]
        texts.append(" ".join(words) + "." if i % 3 else rng.choice([" ".join(w.upper() + "!!" for w in words), f"{words[0]} " * 60]))
    rows = [*enumerate(texts), (1000, None), (1001, ""), (None, "x"), (1, texts[1])]
    labels = [(i, int(i % 3 > 0)) for i in range(300)] + [(5, None), (None, 1), (77777, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_quality_classifier_on_held_out_documents(spark):
    documents, labels = quality_rows(spark)
    trees = fit_quality(documents, labels.where("doc_id % 4 > 0"))
    rows = score_quality(documents, trees).collect()
    assert len(rows) == 304 and all(0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.doc_id is not None and r.doc_id < 300 and r.doc_id % 4 == 0]
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 3 > 0) for r in tested]) > 0.95
    kept = keep_good_documents(documents.selectExpr("*", "1 as score"), labels)
    assert kept.columns == ["doc_id", "text", "score"] and 190 <= kept.count() <= 210


def test_statistics_of_odd_texts():
    table = text_statistics(pa.array([None, "", "  \n", "One one\n2!"]).slice(1))
    assert table.shape[0] == 3 and not table[0].any()
    assert table[2, 0] == pytest.approx(np.log(4)) and table[2, 3] == pytest.approx(1 / 3)


def all_segmentations(word, chances):
    return sum(chances.get(word[:i], 0) * (all_segmentations(word[i:], chances) if i < len(word) else 1) for i in range(1, len(word) + 1))


def test_likelihood_sums_all_segmentations():
    chances = {"▁": 0.1, "▁a": 0.2, "a": 0.15, "b": 0.05, "ab": 0.3, "▁ab": 0.1, "ba": 0.1}
    vocabulary = Vocabulary.of(list(chances))
    order = [int(np.searchsorted(vocabulary.hashes, Vocabulary.of([piece]).hashes[0])) for piece in chances]
    probabilities = np.zeros((len(chances), 1))
    probabilities[order, 0] = list(chances.values())
    texts = ["Abab", "ab ba", "aabba b", ""]
    want = [np.log([all_segmentations("▁" + w, chances) for w in t.lower().split()]).sum() for t in texts]
    assert text_likelihoods(vocabulary, probabilities, pa.array(texts))[:, 0] == pytest.approx(want)


def test_words_of_any_length_are_cut_in_all_ways():
    rng = random.Random(14)
    chances = {"▁": 0.1, "a": 0.15, "b": 0.05, "ab": 0.3, "ba": 0.1, "aab": 0.2, "कि": 0.05, "ि": 0.01, "▁क": 0.04}
    vocabulary = Vocabulary.of([*chances, "a1", "!"])
    assert len(vocabulary.hashes) == len(chances)
    order = [int(np.searchsorted(vocabulary.hashes, Vocabulary.of([piece]).hashes[0])) for piece in chances]
    probabilities = np.zeros((len(chances), 2))
    probabilities[order] = np.array(list(chances.values()))[:, None] * [1, 0.5]
    words = ["".join(rng.choices("aabbकि", k=k)) for k in (1, 33, 40, 64, 65, 700)] + ["ab" * 400, "किकि", "क"]

    def plain(word, factor):
        # Summed from the end on, in exact fractions.
        ways = [Fraction(1)]
        for start in range(len(word) - 1, -1, -1):
            found = Fraction(0)
            for n in range(1, min(3, len(word) - start) + 1):
                piece = word[start : start + n]
                chance = chances[piece] * factor if piece in chances else UNKNOWN if n == 1 else 0
                found += Fraction(chance) * ways[-n]
            ways.append(found)
        return math.log(ways[-1].numerator) - math.log(ways[-1].denominator)

    got = text_likelihoods(vocabulary, probabilities, pa.array(words))
    assert got == pytest.approx(np.array([[plain("▁" + word, factor) for factor in (1, 0.5)] for word in words]))


def test_learning_counts_every_way_to_cut_a_word():
    vocabulary = Vocabulary.of(["▁", "a", "b", "ab", "▁a"])
    learned = learn_pieces(vocabulary, ["ab", "b"], np.array([3.0, 1.0]), rounds=1, smoothing=0)
    # All pieces are as likely at first. "▁ab" is ▁+a+b, ▁+ab or ▁a+b with chances of 1/5 each, "▁b" is ▁+b.
    three, two = 1 / 125, 1 / 25
    ways = {("▁", "a", "b"): three, ("▁", "ab"): two, ("▁a", "b"): two}
    uses = Counter({"▁": 1.0, "b": 1.0})
    for way, chance in ways.items():
        for piece in way:
            uses[piece] += 3 * chance / sum(ways.values())
    for piece, used in uses.items():
        at = int(np.searchsorted(vocabulary.hashes, Vocabulary.of([piece]).hashes[0]))
        assert learned[at] == pytest.approx(used / uses.total())


def test_every_language_is_learned(spark):
    """Made-up languages of one syllable each."""
    syllables = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrs"][:260]
    vocabulary = Vocabulary.of(["▁", *"abcdefghijklmnopqrstuvwxyz", *syllables])
    rows = [(i, f"{x}{x} {x} {x}{x}{x}", f"l{i % 260:03d}") for i, x in enumerate(syllables * 2)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages, probabilities = fit_languages(frame, vocabulary)
    assert len(languages) == 260
    found = identify(frame.select("doc_id", "text"), vocabulary, languages, probabilities).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in found)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(4)
    parts = {"xx": "ka lo mi tu ré".split(), "yy": "sch ung ein ver ö".split(), "zz": "th ing er and wh".split()}

    def text(lang):
        return " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(12))

    rows = [(i, text(lang), lang) for i, lang in enumerate(list(parts) * 40)] + [(900, None, "xx"), (901, "text", None)]
    vocabulary = Vocabulary.of(["▁", *"abcdefghijklmnopqrstuvwxyzéö", *(p for x in parts.values() for p in x), "▁th"])
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages, probabilities = fit_languages(known, vocabulary)
    assert languages == ["xx", "yy", "zz"] and probabilities.sum(axis=0) == pytest.approx(1)
    new = [(i, text(lang)) for i, lang in enumerate(list(parts) * 20)] + [(60, None), (61, "12 — !"), (62, "x" * 5000), (62, "")]
    found = identify(spark.createDataFrame(new, "doc_id long, text string"), vocabulary, languages, probabilities).collect()
    assert [r.lang_pred for r in sorted(found, key=lambda r: r.doc_id)[:60]] == list(parts) * 20
    assert sorted((r.doc_id, r.lang_pred == "und") for r in found if r.doc_id >= 60) == [(60, True), (61, True), (62, False), (62, True)]
    assert all(0 <= r.score <= 1 for r in found)
    assert [r.lang_pred for r in identify(known.limit(1), vocabulary, [], np.zeros((len(vocabulary.hashes), 0))).collect()] == ["und"]


@pytest.fixture(scope="module")
def page_model():
    return fit(labelled_pages())


#: An invented page; the expected text is below.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><p>x";</script></head><body><header><h1>Site</h1>
<p>Best of all sites.</p></header><nav><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></nav><div class="cookie-notice">
<p>We use cookies to make this site better. Accept them all.</p></div><article><h1>A  title &amp; more</h1><p><b>First
line.<br>Second&nbsp;line.<!-- no --><p>Unclosed paragraph of some length, with a <a href=/c>link</a> in it.
<aside><p>Buy our product now.</p></aside><ul><li>one<li>two</ul><form><label>Mail</label><input><button>Go</button></form>
</article><section id=comments><h2>Comments</h2><div class=comment><p>I liked this very much. Thank you for the text.</p></div>
</section><footer><p>&copy; Site</p></footer>"""


def test_main_text_of_a_page(page_model):
    blocks = ["A title & more", "First line. Second line.", "Unclosed paragraph of some length, with a link in it.", "one", "two"]
    assert main_texts([PAGE], page_model) == ["\n\n".join(blocks)]


class MarkedText(HTMLParser):
    """The blocks of text in a well-formed page's elements marked as main text."""

    def __init__(self, page):
        super().__init__()
        self.marks, self.blocks = [False], [""]
        self.feed(page)
        self.text = "\n\n".join(" ".join(block.split()) for block in self.blocks if block.strip())

    def handle_starttag(self, tag, attributes):
        if tag not in ("a", "input"):
            self.blocks.append("")
        if tag not in ("br", "input"):
            self.marks.append({"1": True, "0": False}.get(dict(attributes).get("data-main"), self.marks[-1]))

    def handle_endtag(self, tag):
        self.marks.pop()
        if tag != "a":
            self.blocks.append("")

    def handle_data(self, data):
        self.blocks[-1] += data if self.marks[-1] else ""


def test_main_text_is_the_marked_text_of_unseen_pages(page_model):
    # A line break within a paragraph is a space there; the few pages with one are left out.
    pages = [page for page in labelled_pages(300, seed=99) if "<br>" not in page]
    got = main_texts([re.sub(r" data-main=[01]", "", page) for page in pages], page_model)
    want = [MarkedText(page).text for page in pages]
    assert np.mean([a == b for a, b in zip(got, want)]) > 0.9
    found, marked = (Counter(block for text in texts for block in text.split("\n\n")) for texts in (got, want))
    both = (found & marked).total()
    assert both > 0.99 * marked.total() and both > 0.97 * found.total()


def test_stray_quotes_in_tags_lose_no_text(page_model):
    whole = "The first isn't lost, we hope."
    for tag in ("<p title=it's>", "<p it's>", '<p title="a > b">', "<p title='\"'>", '<p title= "x>y" \'>', "<p a=b'c=\"d\">", "<p title=\"it's\">"):
        page = f"<body><article>{tag}{whole}</p><p class='x'>It's the second.</p></article>"
        assert main_texts([page], page_model) == [f"{whole}\n\nIt's the second."], tag


def test_time_grows_with_the_length_of_broken_pages(page_model):
    start = time.monotonic()
    for broken in ("<font>x", "<font></b>", "<li><b>", "<font><p>y", "<td></li>"):
        main_texts([broken * 100_000], page_model)
    assert time.monotonic() - start < 60


def test_main_text_of_odd_pages(spark, page_model):
    html = [None, "", "<", "<p>a<p>b", "<nav><a href=x>y</a></nav>", "<div " * 5, "</p></div>" * 3, PAGE, PAGE]
    pages = spark.createDataFrame([(i % 8, "u", h, "t") for i, h in enumerate(html)], "page_id long, url string, html string, text string")
    rows = extract_main_text(pages, page_model).collect()
    assert len(rows) == len(html) and all(r.n_chars == len(r.text) for r in rows)
    assert [r.text for r in rows][:2] == ["", ""] and [r.text for r in rows][3] == "a\n\nb"
    assert extract_main_text(pages.limit(0), page_model).count() == 0


def test_tokenizer_vocabulary_is_read(spark):
    from crashlens.llm.language_id import read_pieces

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    assert Vocabulary.of(read_pieces(spark, os.path.join(folder, "piece_bpe_32k.model"))).longest > 5
