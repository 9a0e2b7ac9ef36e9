from surgeplane.llm.pages import main_text, with_main_text

TEXT = "A sentence of the article that goes on for a while. " * 3


def test_a_marked_article_is_kept_whole_and_alone():
    page = f"""<!DOCTYPE html><head><title>T</title><script>var t="</p>";</script></head><body>
      <nav><ul><li><a href=/a>Home</a></ul></nav><div class="ad">Buy <b>now</b></div>
      <article><h1>Short &amp; sweet</h1><p><b>{TEXT}<br><p>Ok.
      <aside>Read more</aside><form><p>Your mail</form><p>a&nbsp;b &lt;c&gt;  d</p></article>
      <section id="comments"><p>{TEXT}</section><footer>&copy; x</footer>"""
    assert main_text(page) == f"Short & sweet\n{TEXT.strip()}\nOk.\na b <c> d"


def test_unmarked_text_is_kept_between_surge_and_dive():
    page = f"""<body><div id=menu><a href=x>Home</a> <a>About</a></div><div><h2>Title</h2><p>{TEXT}<p>x</div>
      <div class="sidebar left"><p>{TEXT}</div><div>Imprint</div>"""
    assert main_text(page) == f"Title\n{TEXT.strip()}\nx"


def test_teasers_do_not_hide_the_main_text():
    teasers = "".join(f"<article><a href=/{i}>Another story</a><p>Read it</p></article>" for i in range(3))
    page = f"<body><h1>Title</h1><div><p>{TEXT}<p>{TEXT}</div><div class=related>{teasers}</div><aside></aside>{teasers}"
    assert main_text(page) == f"Title\n{TEXT.strip()}\n{TEXT.strip()}"


def test_broken_markup_does_not_lose_text():
    assert main_text("<article><p>one <b>two<p title='a>b'>three</article") == "one two\nthree</article"
    assert main_text('<p class="x>one<p>two') == '<p class="x>one\ntwo'
    assert main_text("<article>one<!-- never closed") == "one"
    assert main_text("<div>" * 2_000 + "deep") == "deep"


def test_odd_pages(spark):
    rows = [(1, "u", None, "own"), (2, None, "", "own"), (None, "u", "<p></p>", "own"), (4, "u", "<article>" + "<p>word</p>" * 30_000, "own")]
    pages = spark.createDataFrame([*rows, rows[3]], "page_id bigint, url string, html string, text string")
    out = with_main_text(pages)
    assert out.columns == [*pages.columns, "main_text"]
    assert sorted(len(r.main_text) for r in out.collect()) == [0, 0, 0, 149_999, 149_999]
    assert with_main_text(pages.limit(0)).isEmpty()
