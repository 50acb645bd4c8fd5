"""Page texts, web archives and preference pairs."""

import io
import pathlib
import random
import tempfile

import pytest

from versionline.llm import html_wrappers, preferences, web_archive

PAGE = """<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="top ad-banner ad">Buy {n}</div>
<article><header><h1>{title}</h1></header><p>First &amp; <b>bold {n}</b><br>line<p>Second {n}</p><div class="tagline">Read more of us</div>
<form><input><p>Your name</p></form><section id="comments"><p>Nice {n}</p></section></article><aside>Side</aside><footer>&copy; {n}</footer>"""


def test_main_text_of_pages(spark):
    # Made-up pages of one host, and some that are broken or empty.
    pages = [(n, "https://H.example/a", PAGE.format(title=f"Title {n}", n=n)) for n in range(5)]
    pages += [(10, "https://one.example/", "<p>Only  one<p>page &lt;"), (11, None, None), (12, "x", ""), (13, "https://deep.example", "<div>" * 3000 + "deep")]
    got = {r["page_id"]: r["text"] for r in html_wrappers.extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    # The same tag line on all pages is template text.
    assert got == {n: f"Title {n}\nFirst & bold {n} line\nSecond {n}" for n in range(5)} | {10: "Only one\npage <", 11: "", 12: "", 13: "deep"}


def test_near_copies_on_one_host_keep_their_text(spark):
    body = "<article><h1>T</h1><ul><li>x</li></ul><p>a</p><p>{}</p></article>"
    pages = spark.createDataFrame([(n, "http://h/", body.format(n)) for n in range(6)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in html_wrappers.extract_articles(pages).collect()} == {n: f"T\nx\na\n{n}" for n in range(6)}


@pytest.mark.parametrize(
    "html",
    [
        '<div id="header">Site</div><div class="content has-sidebar"><h1>T</h1><p>a</p></div><div class="left sidebar">S</div>',
        '<div class="social-layout"><main><div class="header"><h1>T</h1></div><p>a</p></main></div><div class="cookie-notice">C</div>',
        '<body class="comments-open"><div class="no-sidebar"><article><h1>T</h1><p>a<div role="search">Q</div></article></div><ol class="comment-list"><li>N</li></ol>',
    ],
)
def test_names_of_parts_and_of_layouts(html):
    # Made-up pages; their names mark asides in some places and the layout in others.
    tree = html_wrappers.parse(html)
    assert html_wrappers.main_text(tree) == "T\na"


@pytest.mark.parametrize(
    "html",
    [
        '<article class="post category-social tag-search comments-open"><h1>T</h1><p>a</p><article class="comment"><p>N</p></article></article>',
        '<form id="aspnetForm"><nav>M</nav><article><h1>T</h1><p>a</p></article><form class="login">L</form></form>',
        '<form><main><h1>T</h1><p>a</p></main></form><footer>F</footer>',
        '<div class="search-results"><article><h1>T</h1><p>a</p></article></div><aside><article>S</article></aside>',
        '<div><h1>T</h1></div><div class="related"><article><p>a</p></article></div>',
        '<article><h1>T</h1><p>a</p></article><div class="related"><article><p>R</p></article></div>',
    ],
)
def test_articles_are_kept_whatever_holds_them(html):
    tree = html_wrappers.parse(html)
    assert html_wrappers.main_text(tree) == "T\na"


def _merged(pages):
    whole = html_wrappers.Wrapper.of_page(html_wrappers.parse(pages[0]))
    for page in pages[1:]:
        whole.merge(html_wrappers.Wrapper.of_page(html_wrappers.parse(page)))
    return whole


def test_fixed_texts_go_by_the_wrapper():
    """Made-up pages of plain elements: no name tells the menu, notice and footer."""
    draw = random.Random(4)
    pages, expected = [], []
    for n in range(60):
        blocks = [f"Text {n} {k} {draw.random()}" for k in range(draw.randint(1, 12))]
        expected.append("\n".join([f"Title {n}", *blocks]))
        shown = [f"<{tag}>{text}</{tag}>" for text in blocks for tag in [draw.choice(["p", "p", "h2", "blockquote"])]]
        if n % 6:  # some pages go without the notice
            shown.insert(draw.randint(0, len(shown)), "<p>We use cookies.</p>")
        pages.append(f"<div><div>Home</div><div>News</div></div><div class='post-{n} topic{n % 7}x'><h1>Title {n}</h1>{''.join(shown)}</div><div>All rights reserved</div>")
    pages.append("")  # an empty page spoils nothing
    trees = [html_wrappers.parse(page) for page in pages]
    template = _merged(pages).template()
    assert [html_wrappers.main_text(tree, template) for tree in trees] == [*expected, ""]
    # Without the wrapper, these texts stay.
    assert all("All rights reserved" in html_wrappers.main_text(tree) for tree in trees[:-1])


def test_template_text_elsewhere_is_content():
    pages = [f"<div>Acme</div><ul><li>{n}</li><li>Acme</li></ul>" if n == 3 else f"<div>Acme</div><ul><li>{n}</li></ul>" for n in range(8)]
    assert html_wrappers.main_text(html_wrappers.parse(pages[3]), _merged(pages).template()) == "3\nAcme"


def test_wrappers_stay_small():
    """However many pages and class names there are."""
    page = "<h1>{n}</h1>" + "".join(f"<div class='c{{n}}-{k}'><p>{{n}} {k}</p></div>" for k in range(20)) + "<p>Fixed</p>"
    few, many = (_merged([page.format(n=n) for n in range(count)]) for count in (50, 500))
    sizes = [sum(len(slot.texts) for slot in whole.root.walk()) for whole in (few, many)]
    assert max(sizes) <= 2 * html_wrappers.KEPT_PER_BLOCK * 22
    assert [len(slot.texts) for slot in many.template().walk() if slot.texts] == [1]


def test_no_pages(spark):
    assert html_wrappers.extract_articles(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, "http://a/ b\n", "same"), (2, None, "same"), (7, "http://c", "same"), (3, "", None), (4, "u", ""), (5, "ü", "ä" * 3_000_000), (None, "n", "n")]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_archives_round_trip(spark, pages):
    folder = tempfile.mkdtemp(prefix="warc-", dir="/tmp")
    files = web_archive.write_archives(pages, f"file://{folder}")
    got = {r["page_id"]: r for r in web_archive.read_archives(files, with_payload=True).collect()}
    kinds = {i: (r["record_type"], r["refers_to"], r["payload_bytes"], r["problem"]) for i, r in got.items()}
    assert kinds == {
        1: ("revisit", 7, 4, None),
        2: ("revisit", 7, 4, None),
        7: ("response", None, 4, None),
        3: ("revisit", 4, 0, None),
        4: ("response", None, 0, None),
        5: ("response", None, 6_000_000, None),
        None: ("response", None, 1, None),
    }
    assert bytes(got[5]["payload"]).decode() == "ä" * 3_000_000 and bytes(got[7]["payload"]) == b"same"
    assert got[1]["payload_digest"] == web_archive.payload_digest(b"same") and got[1]["url"] == "http://a/%20b%0A"
    larger = web_archive.read_archives(web_archive.write_archives(pages, folder, revisit_bytes=5))
    assert {r["record_type"] for r in larger.collect()} == {"response"}


def test_archives_are_read_in_parallel(spark):
    """Many small archives, with pages that have no id."""
    folder = tempfile.mkdtemp(prefix="warc-", dir="/tmp")
    rows = [(n, "u", f"page {n % 30}") for n in range(80)] + [(None, "u", "page 1"), (None, None, "alone"), (None, None, "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(40)
    read = web_archive.read_archives(web_archive.write_archives(pages.hint("rebalance"), folder).repartition(40))
    files = spark.createDataFrame([(str(path),) for path in pathlib.Path(folder).iterdir()], "path string")
    assert web_archive.read_archives(files).rdd.getNumPartitions() == files.count()
    found = read.collect()
    assert len(found) == len(rows) and {r["problem"] for r in found} == {None}
    without = sorted((r["record_type"], r["refers_to"] or 0) for r in found if r["page_id"] is None)
    assert without == [("response", 0), ("response", 0), ("revisit", 61)]
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0), folder)).isEmpty()


def test_faulty_records_are_named():
    good = web_archive.build_record(1, "u", b"payload", None, "2024-01-01T00:00:00Z")
    assert web_archive.parse_record(good)["problem"] is None
    # Deliberately corrupted records, made up for the test.
    faults = {"version": good[4:], "headers": good.replace(b"WARC-Date", b"X-Date"), "record length": good + b"x", "payload digest": good.replace(b"payload\r\n\r\n", b"paYload\r\n\r\n")}
    assert {name: web_archive.parse_record(record)["problem"] for name, record in faults.items()} == {name: name for name in faults}
    out = io.BytesIO()
    assert web_archive.write_archive(out, iter([good] * 500)) == 500
    assert list(web_archive.read_archive(io.BytesIO(out.getvalue()))) == [good] * 500
    with pytest.raises(ValueError):
        list(web_archive.read_archive(io.BytesIO(out.getvalue()[:-5])))


def test_preference_pairs(spark):
    # Made-up chat turns.
    start = [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", "why?")]
    pairs = {1: ([*start, (3, "assistant", "so")], [*start, (3, "assistant", "no"), (4, "user", None)]), 2: (start, start), 3: ([], start[:1]), 4: ([(0, "user", "a")], [(0, "system", "a")])}
    rows = [(pair, side, *turn) for pair, sides in pairs.items() for side, turns in zip(("chosen", "rejected"), sides, strict=True) for turn in turns]
    rows += [rows[0], (None, "chosen", 0, "user", "x"), (1, "other", 0, "user", "x")]
    frame = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")
    got = {r["pair_id"]: r for r in preferences.format_preferences(frame).collect()}
    whole = lambda r, side: "".join(s["text"] for s in r[side])
    assert {i: r["n_prompt_turns"] for i, r in got.items()} == {1: 3, 2: 3, 3: 0, 4: 0}
    assert got[1]["prompt"] == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nwhy?<|end|>\n"
    assert whole(got[1], "rejected") == "<|assistant|>\nno<|end|>\n<|user|>\n<|end|>\n"
    assert [s["text"] for s in got[1]["rejected"] if s["learn"]] == ["no<|end|>\n"]
    assert got[2]["chosen"] == got[2]["rejected"] == [] and whole(got[3], "chosen") == ""
    assert preferences.format_preferences(frame.limit(0)).count() == 0
