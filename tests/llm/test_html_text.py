import time

from panelkit.llm.html_text import extract_text, visible_text


def test_layout():
    page = """<!doctype html><title>no</title><style>p{}</style><h1>Head</h1><p>One <b>bold</b>
      word<p>Two<br>lines<ul><li>a<li>b<ol start=3><li>x<li>y</ol><li>c</ul>
      <table><tr><th>Name<th>Price<tr><td>Apple pie<td>3<tr><td>Tea<td>12</table>
      <pre>  keep
    this</pre><div style="color:red; display:none">hidden</div><p hidden>gone<p>end &amp; out<script>var t="</p>";</script>"""
    assert visible_text(page) == (
        "Head\n\nOne bold word\n\nTwo\nlines\n\n- a\n- b\n  3. x\n  4. y\n- c\n\n"
        "Name       Price\nApple pie  3\nTea        12\n\n  keep\n    this\n\nend & out"
    )


def test_head_without_end_tag():
    assert visible_text("<html><head><title>x</title><h1>Hello</h1><p>there") == "Hello\n\nthere"
    assert visible_text("<head><meta charset=utf-8><style>p{}</style> plain <b>text</b>") == "plain text"


def test_formulas_and_drawings():
    formula = "<math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></semantics></math>"
    assert visible_text(f"<p>Let {formula} hold") == "Let x=2 hold"
    assert visible_text("<svg><title>no</title><metadata>no</metadata><path d='M0'/><text>North</text><text>South</text></svg>") == "North South"


def test_broken_markup():
    for page in ("</p></td></table>", "<td>cell", "<li>stray", "<table><tr>", "<ul></table></li>", "<", "<!--", "&#xFFFFFFFF;", "<a href='x"):
        visible_text(page)
    assert visible_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"
    assert visible_text("<td>cell</td> text") == "cell text"
    assert visible_text("<table><td>a<table><td>in<td>ner</table><td>b</table>") == "a        b\n\nin  ner".replace("\n\n", "\n\n")


def test_cells_that_span_columns_and_rows_stay_aligned():
    table = """<table><tr><th rowspan=2>Name<th colspan=2>Size<th>Note<tr><td>high<td>wide<td>x
      <tr><td>Oak<td>20<td>8<td>old<tr><td colspan=3>All trees together<td>end</table>"""
    assert visible_text(table).split("\n") == [
        "Name  Size          Note",
        "      high  wide    x",
        "Oak   20    8       old",
        "All trees together  end",
    ]


def test_long_cells_are_wrapped_and_aligned():
    long = "word " * 30
    lines = visible_text(f"<table><tr><td>{long}<td>1<tr><td>short<td>2<tr><td>x<td>{long}</table>").split("\n")
    assert lines[0].index("1") == lines[3].index("2") == lines[4].index("word")
    assert " ".join(lines[:3]).split().count("word") == lines[4].count("word") == 30


def test_time_grows_with_the_length_of_broken_pages():
    for part in ("<a ", "<!--", "</", "<a x='"):
        start = time.perf_counter()
        visible_text("<p>text" + part * 50_000)
        assert time.perf_counter() - start < 5, part


def test_every_page_comes_back(spark):
    pages = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "<p>x", 0), (2, "<p>y" * 50_000, 0)], "page_id long, html string, text int")
    rows = extract_text(pages).collect()
    assert sorted(len(r["text"]) for r in rows) == [0, 0, 1, 149_998]
    assert extract_text(pages.limit(0)).count() == 0
