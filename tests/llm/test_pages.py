"""Page operators on pages and links made up for these tests."""

from tessera.llm import html_extraction, url_filters
from tessera.llm.page_tree import align, parse

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>"<p>x</p>"</script></head><body><header>Site</header>
<nav><ul><li>Home</ul></nav><div class="cookie-notice">Accept</div><article><h1>Title {0}</h1><p>First&nbsp;&amp;
 <b>bold</b>er<br>line {0}<p>Second {0}<div>Share this page</div></article><section id="comments"><p>Nice!</p></section>
<form>Mail</form><footer>&copy;</footer>"""


def test_article_without_template(spark):
    rows = [(k, f"http://h.example/{k}", PAGE.format(k)) for k in range(15)]
    rows += [(20, None, None), (21, "http://h.example/x", ""), (22, "http://other.example/", "plain <i>text</i> only"), (0, *rows[0][1:])]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    texts = {r.page_id: r.text for r in html_extraction.main_text(pages).collect()}
    assert texts[3] == "Title 3\nFirst & bolder line 3\nSecond 3"  # the constant line is template
    assert (texts[20], texts[21], texts[22]) == ("", "", "plain text only")
    assert html_extraction.main_text(pages.limit(0)).count() == 0


def test_names_that_mention_noise_do_not_drop_the_article():
    def text(page):
        return html_extraction.article_blocks(parse(page)[0], set())

    assert text("<body class='home no-sidebar'><div class='content with-sidebar'><p>a</div><div class=sidebar>b</div>") == ["a"]
    assert text("<div class=widget><article class='post comments-open share'><p>a</article></div>") == ["a"]
    assert text("<article>a</article><div class=comments><article class=comment>b</article></div>"
                "<div class=related><article>c</article></div>") == ["a"]
    assert text("<p>a</p><div><article class=comment>b</article></div>") == ["a"]


def test_alignment_keeps_order():
    a, _ = parse("<div><h1>a</h1><p>b<p>c<ul><li>d</ul></div>")
    b, _ = parse("<div><p>x<ul><li>y</ul><p>z</div>")
    assert [(x.text, y.text) for x, y in align(a, b)] == [("b", "x"), ("d", "y")]


def test_rules_and_aliases(spark):
    pages = spark.createDataFrame(
        [(1, "http://Bad.NET/x?q"), (2, "http://a.example.net/en/1"), (3, "https://alias.edu/p/"), (4, "http://free.edu"), (5, None),
         (6, "nothing"), (7, "http://two.edu/")], "page_id bigint, url string")
    links = spark.createDataFrame(
        [("https://www.alias.edu/p", "http://hop.edu/"), ("http://hop.edu/", "http://bad.net/x"),
         ("http://two.edu/", "http://bad2.net/"), ("http://two.edu/", "http://ok.org/fr/")], "url string, target string")
    rules = spark.createDataFrame(url_filters.RULES, "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judged_urls(pages, rules, links).collect()}
    assert found == {
        1: ("bad.net", "/x", "net/", "block"), 2: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        3: ("alias.edu", "/p/", None, "block"), 4: ("free.edu", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("two.edu", "/", None, "allow")}
