import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm.extraction import extract_main_text
from loadbay.llm.html_tree import parse_html
from loadbay.llm.wrappers import LayoutNode, extract_site_pages, match_trees
from tests.helpers import assert_rows
from tests.llm.plain import generate_prose

# Synthetic page layouts. The first two have no semantic markup, so only tree alignment can identify their boilerplate.
LAYOUTS = {
    "nameless": "<div><div>The Daily Example, news since 1900 for all who like to read it</div><div>{menu}</div></div>"
    "<div><div><h1>{title}</h1>{body}<p>Subscribe for more.</p></div><div><p>{teaser}</p></div></div>"
    "<div><p>" + generate_prose(99, 150) + "</p></div>",
    "table": "<table><tr><td>Welcome to our site<tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>Made in 1999</table>",
    "declared": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>"
    "<div class='ad-slot'>{teaser}</div>{body}<form>Search <input></form></article>"
    "<section id=comments><article><p>{comment}</p></article></section></main><aside>{teaser}</aside>",
    "wrapped": "<form><div class='has-sidebar'><div class=t><h1>{title}</h1></div><div class=x1>{body}</div>"
    "<div class=x><h3>3 comments</h3><p>{comment}</p></div><div class=cookieNotice>{teaser}</div></div></form>",
}


def page(layout: str, seed: int) -> tuple[str, str]:
    blocks = [
        generate_prose(100 * seed + i, 5 if i == 0 else 30) for i in range(3 + seed % 4)
    ]
    html = LAYOUTS[layout].format(
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        menu="<ul>"
        + "".join(
            f"<li><a href=/{word}>{word}</a>"
            for word in generate_prose(-seed, 5).split()
        )
        + "</ul>",
        teaser=generate_prose(7000 + seed, 8),
        comment=generate_prose(8000 + seed, 300),
    )
    return html, "\n\n".join(blocks)


def extract_texts(*pages: str) -> list[str]:
    return [
        extracted.text
        for extracted in extract_site_pages([parse_html(html) for html in pages])
    ]


def test_simple_tree_matching_preserves_order_and_depth():
    def tree(tag, *children):
        return LayoutNode(
            tag,
            "",
            [tree(child) if isinstance(child, str) else child for child in children],
        )

    match = match_trees(
        tree("a", tree("b", "c"), "d", tree("b", "c", "e")),
        tree("a", tree("b", "c", "e"), "d", "c"),
    )
    assert [(left, right) for left, right, _ in match.pairs] == [(0, 0), (1, 1)]
    assert match.score == 8


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate_and_keeps_variable_content(layout):
    pages, articles = zip(*(page(layout, seed) for seed in range(1, 9)), strict=True)
    assert extract_texts(*pages) == list(articles)


def test_no_template_is_inferred_from_single_page():
    assert "Subscribe for more." in extract_texts(page("nameless", 3)[0])[0]
    assert extract_texts(page("declared", 1)[0]) == [page("declared", 1)[1]]


@pytest.mark.parametrize("count", [2, 3, 8])
def test_article_duplicated_across_pages_is_preserved(count):
    html, article = page("declared", 3)
    assert (
        extract_texts(*(html.replace("Site", f"Site {i}") for i in range(count)))
        == [article] * count
    )
    last_word = article.split()[-1]
    edited = [
        (html.replace(last_word, f"v{i}"), article.replace(last_word, f"v{i}"))
        for i in range(count)
    ]
    assert extract_texts(*(html for html, _ in edited)) == [
        article for _, article in edited
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\t b&nbsp;&amp;&#x41;&lt;i&gt; </p><p></p><p>c<b>d</b> e<br>f<br> <br>g",
            "a b &A<i>\n\ncd e f\n\ng",
        ),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- no --><p><b>a<br><p>b</i></div>",
            "a\n\nb",
        ),
        (
            "<p>a<span class=ad>no</span><p hidden>no<p style='display: none'>no<ul><li>b<li>c</ul>",
            "a\n\nb\n\nc",
        ),
        ("<pre><span class=comment># why</span>\ncode</pre>", "# why code"),
        ("just text &#" + "9" * 5000 + ";", "just text \ufffd"),
        ("<nav>only a menu</nav>", ""),
        ("<a name=top><b><p>one</b> block<p>and another", "one block\n\nand another"),
        (
            "<div class=post><header><h1>a</h1></header><p>b</div><div class=box>longer than the post</div>",
            "a\n\nb",
        ),
    ],
)
def test_extracts_text_from_markup(html, text):
    assert extract_texts(html) == [text]


def test_very_long_and_deeply_nested_pages_are_not_truncated():
    long_html = "".join(f"<h2>h{i}</h2><div><p>p{i}</p></div>" for i in range(10_000))
    assert [
        text.count("\n\n")
        for text in extract_texts(
            f"<article>{long_html}", f"<article>{long_html.upper()}"
        )
    ] == [19_999] * 2
    assert extract_texts("<article>" + "<div><b>x" * 5000)[0].split() == ["x"] * 5000


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p> </p> <div> </div> <li> <td> <a> <h1> </body> <![ <!-- & x y".split()
            )
        )
    )
)
def test_malformed_html_does_not_raise(pages):
    assert len(extract_texts(*map("".join, pages))) == len(pages)


def test_skewed_host_is_split_into_buckets(frame):
    hosts = [("nameless", 120), ("table", 9), ("declared", 1)]
    rows = [
        (f"https://{layout}.example/{n}", *page(layout, n))
        for layout, count in hosts
        for n in range(1, count + 1)
    ]
    df = frame("url string, html string, article string", *rows)
    extracted_df = extract_main_text(df, pages_per_wrapper=20)
    assert_rows(extracted_df.select("url", "text"), df.select("url", "article"))


def make_host_with_duplicates(
    host: str, num_pages: int, num_duplicates: int, num_words: int
) -> list[tuple[str, str, str]]:
    """Build `(url, html, article)` rows. The first `num_duplicates` share an article but differ in menus and ads."""
    rows = []
    for i in range(num_pages):
        title, body = (
            (generate_prose(1, 4), generate_prose(2, num_words))
            if i < num_duplicates
            else (f"No. {i}", generate_prose(i, 90))
        )
        boilerplate = {
            "menu": f"<a href=/>{i}</a>",
            "teaser": generate_prose(7000 + i, 8),
            "comment": "Nice",
        }
        html = LAYOUTS["declared"].format(
            title=title, body=f"<p>{body}</p><div>Subscribe now.</div>", **boilerplate
        )
        rows.append((f"https://{host}.example/{i}", html, f"{title}\n\n{body}"))
    return rows


def test_short_article_on_up_to_half_of_skewed_host_pages_is_not_boilerplate(frame):
    rows = make_host_with_duplicates("half", 1500, 750, 12) + make_host_with_duplicates(
        "third", 600, 200, 12
    )
    df = frame("url string, html string, article string", *rows)
    assert_rows(
        extract_main_text(df).select("url", "text"), df.select("url", "article")
    )


def test_bucketed_extraction_matches_whole_host_extraction(frame):
    rows = make_host_with_duplicates("short", 100, 55, 12) + make_host_with_duplicates(
        "reprinted", 100, 65, 60
    )
    rows += [
        (f"https://same.example/{n}", *page("nameless", max(n, 80))) for n in range(100)
    ]
    df = frame("url string, html string, article string", *rows)
    assert_rows(
        extract_main_text(df, pages_per_wrapper=10),
        extract_main_text(df, pages_per_wrapper=100),
    )


def test_article_paragraph_quoted_in_template_is_preserved():
    pages, articles = zip(
        *(page("nameless", seed) for seed in range(1, 9)), strict=True
    )
    quoted = articles[0].split("\n\n")[1]
    assert extract_texts(
        *(
            html.replace(generate_prose(7001 + n, 8), quoted)
            for n, html in enumerate(pages)
        )
    ) == list(articles)


def test_handles_nulls_duplicates_column_collisions_and_empty_input(frame):
    rows = [(None, None, "<p>a", 1, "h")] * 2 + [
        (2, "http://a.example", None, 1, None),
        (3, "junk", "", 1, "h"),
    ]
    df = frame("page_id long, url string, html string, text int, host string", *rows)
    extracted_df = extract_main_text(df).select("page_id", "host", "text")
    assert_rows(
        extracted_df, [(None, "h", "a"), (None, "h", "a"), (2, None, ""), (3, "h", "")]
    )
    assert extract_main_text(df.limit(0)).collect() == []
