"""Markup of made-up pages that must not cost them their text."""

from macrospark.llm import pages


def test_names_of_the_page_and_its_wrappers_rule_nothing_out():
    for html in ('<body class="single no-sidebar"><p>Text', '<body class="sidebar"><p>Text',
                 '<div class="content has-sidebar"><p>Text</p></div>', '<article class="share"><p>Text',
                 '<form id=search><main><p>Text</main></form>', '<div class=widget><article><p>Text</article></div>',
                 '<article><div class="article-header"><h1>Text</h1></div></article>'):
        assert pages.text_lines(html)[0] == ["Text"], html


def test_comments_and_adverts_stay_ruled_out():
    assert pages.text_lines('<article><p>Text</p></article><div id="comments"><article>Nice</article></div>'
                            '<div class="box ad">Buy</div>') == (["Text"], ["/article/p"])


def test_the_nearest_page_decides_inside_and_outside_articles(spark):
    def page(k):
        return (f"<article><p>Read this, too</p></article><div><p>Main text of page number {k}</p></div>"
                if k < 3 else f"<article><p>Long text of page {k} alone</p><p>Sign up</p></article><div>Slogan</div>")
    rows = [(k, f"http://{'a' if k < 3 else 'b'}/{k}", page(k)) for k in range(1, 5)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    assert {r.page_id: r.text for r in pages.extract_main_text(table).collect()} == {
        1: "Main text of page number 1", 2: "Main text of page number 2",
        3: "Long text of page 3 alone", 4: "Long text of page 4 alone"}


def test_articles_keep_what_they_share_by_chance_however_pages_are_dealt(spark):
    def page(k):
        headline = "News of the day" if k in (4, 5) else f"Headline {k}"
        return (f'<div>Slogan</div><article><h1>{headline}</h1><p>Long text of page {k} alone</p><p>As always.</p>'
                f'<div class="box">Follow us</div></article>' if k % 5 < 3 else
                f'<div>Slogan</div><article><h1>{headline}</h1><p>Long text of page {k} alone</p>'
                f'<div class="box">Follow us</div></article>')
    rows = [(k, f"http://a/{k:03}", page(k)) for k in range(60)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for tasks in (1, 3):
            spark.conf.set("spark.sql.shuffle.partitions", tasks)
            found = {r.page_id: r.text for r in pages.extract_main_text(table).collect()}
            assert found == {k: "\n\n".join(
                ["News of the day" if k in (4, 5) else f"Headline {k}", f"Long text of page {k} alone"]
                + ["As always."] * (k % 5 < 3)) for k in range(60)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
