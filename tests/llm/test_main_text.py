"""Main text of made-up pages with layouts held out from training."""

import pytest

from pvfleet.llm.blocks import blocks
from pvfleet.llm.labelled_pages import labelled_pages
from pvfleet.llm.main_text import extract_main_text, train


@pytest.fixture(scope="module")
def tagger():
    return train(labelled_pages())


def test_blocks_are_clean():
    page = "<p>a&amp;b\n <b>c</b>d<br>e<!-- no --><script>x</p></script><p>f&eacute;<li><a href='>'>g</a></ul></div>h"
    assert [b.text for b in blocks(page)] == ["a&b cd", "e", "fé", "g", "h"]
    assert [b.text for b in blocks("<body>" + "<p>x" * 3000)] == ["x"] * 3000
    assert blocks("<!-- open") == [] and blocks("") == []


def test_images_stay_inside_words_and_links_around_blocks_count():
    assert [b.text for b in blocks("<p>foo<img src=x>bar</p>")] == ["foobar"]
    card, after = blocks("<a href=x><h3>Related story</h3></a><p>own <a>text<p>next")[0], blocks("<p>own <a>text<p>next")[-1]
    assert card.linked == len("Related story") and card.tag == "h3"
    assert (after.text, after.linked) == ("next", 0)


def test_unclosed_hidden_elements_keep_the_text_after_them():
    assert [b.text for b in blocks("<head><meta a=b><title>x</title><style>p{}</style><p>Article<p>end")] == ["Article", "end"]
    for tag in ("object", "select", "svg", "template", "noscript"):
        assert [b.text for b in blocks(f"<p>a</p><{tag}>no</{tag}><{tag}><p>b</p><{tag}><p>c")] == ["a", "b", "c"]
    assert [b.text for b in blocks("<p>a</p><script>if (a<b) '<p>b'")] == ["a"]
    assert len(blocks("<object><p>x" * 50_000)) == 50_000


def test_held_out_pages(tagger):
    test = labelled_pages(200, seed=99)
    wrong = sum(a != b for page, labels in test for a, b in zip(tagger.decode(page), labels))
    assert wrong <= 0.01 * sum(len(labels) for _, labels in test)


def test_whole_page_and_odd_rows(spark, tagger):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        "<div class='ad'>Buy this now.</div><article><h1>A &lt;title&gt;</h1><p>First   part<br>second.<form>Your mail</form><p>End&nbsp;here.</article>"
        "<section class='comments'><p>Nice read!</p></section><footer>&copy; Site</footer></body></html>"
    )
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<article>" + "<p>long text.</p>" * 20_000 + "</article>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_main_text(pages, tagger, ["page_id", "url"]).collect()}
    assert got[1].text == "A <title> First part second. End here."
    assert got[1].n_chars == len(got[1].text)
    assert got[2].text == got[3].text == "" and got[4].n_chars == 11 * 20_000 - 1
    assert extract_main_text(pages.limit(0), tagger, ["page_id"]).collect() == []
