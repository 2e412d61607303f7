import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcarbon.llm import queries
from gridcarbon.llm.html_extraction import extract_main_text, html_to_main_text
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import collect_as_dict, rows_of

# All pages in this module are synthetic.
TITLE = generate_text(6, "title")
PARAGRAPHS = [generate_text(length, length) for length in (70, 3, 55, 90)]
ARTICLE_TEXT = "\n".join([TITLE, *PARAGRAPHS])
HEADING_HTML = f"<h1>{TITLE}</h1>"
BODY_HTML = "".join(f"<p>{paragraph}</p>\n" for paragraph in PARAGRAPHS)
MENU_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_text(2, n)}</a>" for n in range(8))
    + "</ul>"
)
BOILERPLATE_TEXT = generate_text(18, "note")
COMMENTS_HTML = "".join(
    f"<div><b>reader</b><p>{generate_text(120, -n)}</p></div>" for n in range(1, 9)
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>{BOILERPLATE_TEXT}</h1></header><nav>{MENU_HTML}</nav><main><article>
        <header>{HEADING_HTML}</header>{BODY_HTML}<aside>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}</footer></article>
        <section id=comments><article>{COMMENTS_HTML}</article></section></main><footer>{BOILERPLATE_TEXT}""",
    "named boxes": f"""<div class=cookie-notice>{BOILERPLATE_TEXT}</div><div class='page has-sidebar'>
        <div id=siteHeader>{BOILERPLATE_TEXT}</div><div class=post>{HEADING_HTML}<div class=ad>{BOILERPLATE_TEXT}</div>{BODY_HTML}
        <form><p>{BOILERPLATE_TEXT}<input></form></div><div class=sidebar><p>{BOILERPLATE_TEXT}</div></div>""",
    "unnamed boxes": f"""<div>{MENU_HTML}</div><div>{BOILERPLATE_TEXT}</div><div><div>{HEADING_HTML}{BODY_HTML}{MENU_HTML}</div>
        <div><h3>more</h3>{MENU_HTML}</div></div><div><p>{BOILERPLATE_TEXT} <a href=/>imprint</a></div>""",
    "unnamed comments": f"{MENU_HTML}<div><div>{HEADING_HTML}{BODY_HTML}</div><div><h3>8 so far</h3>{COMMENTS_HTML}</div>",
    "a layout table": f"<table><tr><td>{MENU_HTML}<td>{HEADING_HTML}{BODY_HTML}<tr><td>{BOILERPLATE_TEXT}</table>",
    "a form around all": f"<form><div>{MENU_HTML}</div><div>{HEADING_HTML}{BODY_HTML}</div></form>",
    "line breaks": f"{MENU_HTML}<div>{HEADING_HTML}{'<br><br>'.join(PARAGRAPHS)}</div><div>{BOILERPLATE_TEXT}</div>",
    "a title beside the text": f"{MENU_HTML}<div>{HEADING_HTML}<div>{BODY_HTML}</div></div><div>{BOILERPLATE_TEXT}</div>",
    "an article in two parts": f"""{MENU_HTML}<div class=text>{HEADING_HTML}<p>{PARAGRAPHS[0]}</div>{MENU_HTML}
        <div class=text><p>{"<p>".join(PARAGRAPHS[1:])}</div><div>{BOILERPLATE_TEXT}</div>""",
    "hidden parts": f"""<title>{BOILERPLATE_TEXT}</title><script>"<p>{BOILERPLATE_TEXT}</p>"</script><div>{HEADING_HTML}
        <!-- <p>{BOILERPLATE_TEXT} --><style>p {{}}</style><p hidden>{BOILERPLATE_TEXT}
        <div style='display: none'>{COMMENTS_HTML}</div>
        <![CDATA[x]]><select><option>{BOILERPLATE_TEXT}</select><svg><path/></svg>{BODY_HTML}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert html_to_main_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_handles_entities_whitespace_and_inline_markup():
    page = """<article><p>  Fish &amp;amp; <b>chi</b>ps,\n\t&lt;p&gt;
        <a href=x>caf&eacute;</a> &#x1F600;
        <ul><li>one<li><i>two</ul>after<p></p><pre><span class=comment>a\n b</span></pre>"""
    assert (
        html_to_main_text(page) == "Fish &amp; chips, <p> café 😀\none\ntwo\nafter\na b"
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <td> <tr> </table> <table> <br> </br> <h1> <svg> "
            "</svg> <a\thref=x> </a> <nav> <!-- <![ <? < > & &#0; &#xD800; <script> x y".split(
                " "
            )
        )
    )
)
def test_arbitrary_markup_yields_trimmed_nonempty_lines(fragments):
    text = html_to_main_text("".join(fragments)).encode().decode()
    assert all(line and line == line.strip() for line in text.splitlines())


def test_sample_main_text_matches_article_element(spark, medium_data, sample_sql):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br|b)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    expected = {
        page_id: extract_article(page)
        for page_id, page in sample_sql("SELECT page_id, html FROM pages")
    }
    assert (
        collect_as_dict(queries.page_main_texts(spark, medium_data), "page_id", "text")
        == expected
    )


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_text(40, n) for n in range(5000)]
    cases = [
        (1, None, None, ""),
        (None, "u", "", ""),
        (2, "u", MENU_HTML, ""),
        *[(3, "u", "😀", "😀")] * 2,
        (4, "u", "<div>" * 20_000 + "deep", "deep"),
        (5, "u", "<p><b>".join(paragraphs), "\n".join(paragraphs)),
    ]
    pages = table(
        spark, "page_id long, url string, html string", [case[:3] for case in cases]
    )
    pages = with_conflicting_columns(pages).withColumn("text", pages.url)
    expected = Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert rows_of(extract_main_text(pages)) == expected
    assert extract_main_text(pages.limit(0)).count() == 0
