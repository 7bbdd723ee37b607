"""Main texts of pages made up for the test."""

from __future__ import annotations

from airmart.llm import html_text

PAGE = (
    "<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><ul><li>Menu</li></ul></nav>"
    '<div class="ad">Buy!</div>{open}<h1>Head &amp; tail</h1><p><b>First\n  line{n}<br><p>Second&nbsp;<i>pa</i>rt</p><!-- no --><script>x="</p>"</script>'
    '<div class="comments"><div>reader</div>says</div><form>Name</form>{close}<aside>Side</aside><footer>&copy; host</footer></body></html>'
)


def _extract(spark, pages):
    df = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, slot int")
    return {r["page_id"]: r["text"] for r in html_text.extract(df).collect()}


def test_articles_and_templates(spark):
    slots = {"a": ("<article>", "</article>"), "b": ('<div class="story">', "</div>"), "c": ("<main>", "</main>")}
    pages = [
        (10 * k + i, f"https://{host}.example/{i}", PAGE.format(open=a, close=z, n=i))
        for k, (host, (a, z)) in enumerate(slots.items())
        for i in range(6)
    ]
    odd = [(90, None, None), (91, "not a url", ""), (92, "https://new.example/", "<p>Only &lt;text&gt;"), (93, "https://a.example/x", "plain")]
    found = _extract(spark, pages + odd)
    assert {i: found[i] for i, _, _ in pages} == {i: f"Head & tail\nFirst line{i % 10}\nSecond part" for i, _, _ in pages}
    assert [found[i] for i in (90, 91, 92, 93)] == ["", "", "Only <text>", "plain"]


def test_no_rows(spark):
    assert _extract(spark, []) == {}


def test_text_of_all_slots_is_kept(spark):
    story = (
        '<body><div class="top">Our site, our readers</div><div class="story"><h1>Title {n}</h1><div class="lead">Lead {n}</div>'
        '<div class="text">{long}</div><div class="end">Closing {n}</div></div><div class="legal">All our rights</div></body>'
    )
    main = "<body><main><h1>Title {n}</h1><article>{long}</article></main></body>"
    pages = [
        (10 * k + i, f"https://{k}.example/{i}", page.format(n=f"n{i}", long=f"body{i} " * 50)) for k, page in enumerate((story, main)) for i in range(6)
    ]
    found = _extract(spark, pages)
    for i in range(6):
        body = " ".join([f"body{i}"] * 50)
        assert found[i] == f"Title n{i}\nLead n{i}\n{body}\nClosing n{i}"
        assert found[10 + i] == f"Title n{i}\n{body}"


def test_copies_of_one_page_keep_their_text(spark):
    assert set(_extract(spark, [(i, "https://a.example/", "<body><div>Same text</div></body>") for i in range(8)]).values()) == {"Same text"}


def test_names_and_open_elements_do_not_hide_the_story():
    story = "<p>" + "Long story. " * 20
    text = ("Long story. " * 20).strip()
    for page in (
        f"<body class='has-sidebar'>{story}</body>",
        f"<body class='single comments-open'><div class='share-buttons'>Share</div><article>{story}</article></body>",
        f"<body><article class='post has-comments'>{story}</article><div class='comments'>Nice</div></body>",
        f"<body><div class='related'>{story}</div></body>",
        f"<body><div><p class='notice'>Read this{story}</div></body>",
        f"<body><div><p class='notice'>Read this</div>{story}</body>",
        f"<body><ul><li class='ad'>Buy<li>{story}</ul></body>",
        f"<head><title>T</title><body><div class='cookie-banner'>Cookies</div>{story}",
    ):
        assert html_text.main_text(page, None) == text, page
    assert html_text.main_text("<div class='ad'>A long advert</div><article>Short</article>", None) == "Short"
