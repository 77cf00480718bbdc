"""Test article extraction on synthetic pages with uninformative class names."""

import random
import re

import pytest

from starloom.llm.article import article_text
from starloom.llm.page_tree import parse_page
from starloom.llm.wrapper import Wrapper
from tests.llm.corpus import prose

# Layout placeholders: S and L are short and long article lines; s and l are short and long
# boilerplate lines. Sections in square brackets are repeated one to five times.
ARTICLE_HTML = "<h1>{S}</h1>[<p>{L}</p>]"
COMMENTS_HTML = (
    "[<div class=qz><div><a href=/u>{s}</a></div><p>{l}</p><p>{l}</p></div>]"
)
BOILERPLATE_LAYOUTS = {
    "long comments": f"<div class=qa>{ARTICLE_HTML}</div><div class=qb><h3>{{s}}</h3>{COMMENTS_HTML}</div>",
    "comments inside": f"<div class=qa>{ARTICLE_HTML}<div class=qb><h3>{{s}}</h3>{COMMENTS_HTML}</div></div>",
    "comment list": f"<div>{ARTICLE_HTML}<ol class=qb>[<li><cite>{{s}}</cite><p>{{l}}</li>]</ol></div>",
    "flat comments": f"<div class=qa>{ARTICLE_HTML}</div><div class=qb>[<p><b>{{s}}</b> {{l}}]</div>",
    "nested articles": f"<article>{ARTICLE_HTML}[<article><p>{{l}}</p></article>]</article>",
    "teasers": f"<div>{ARTICLE_HTML}</div><div>[<article><h3><a>{{s}}</a></h3><p>{{l}}</article>]</div>",
    "prose in a sidebar": f"<div><div><h3>About</h3><p>{{l}}<p>{{l}}</div><div>{ARTICLE_HTML}</div></div>",
    "boxes of links": f"<div>{ARTICLE_HTML}<div class=qr><h3>More</h3>[<p><a>{{s}}</a>]</div><p>{{L}}",
    "glued names": f"<div id=topNav>{{s}}</div><div>{ARTICLE_HTML}<div class=adbox>{{l}}</div></div>",
    "state classes": f"<article class='post comments-open'>{ARTICLE_HTML}</article><div>{{l}}</div>",
    "marked wrapper": f"<div class=sidebar-right><div>{ARTICLE_HTML}</div></div><div>{{l}}</div>",
    "layout rows": f"<table><tr><td>{{s}}<tr><td>{{s}}<td>{ARTICLE_HTML}<td>{{l}}<tr><td>{{s}}</table>",
    "page-wide form": "<form><ul>[<li><a>{s}</a>]</ul><div><h2>{S}</h2>[<p>{L}]</div></form>",
    "site name": "<div><h1>Site</h1></div><div><h2>{S}</h2><div>[<p>{L}]</div></div>"
    + COMMENTS_HTML,
}
ARTICLE_LAYOUTS = {
    "sections": "[<section><h2 id=related-work>{S}</h2><p>{L}</p></section>]",
    "interview": "[<div class=qz><div class=qy>{S}</div><p>{L}</p></div>]",
    "steps": "[<div class=qz><div class=qy>{S}</div><p>{L}</p></div><p>{L}</p>]",
    "quotations": "[<p>{L}</p><blockquote class=qz><p>{L}</p><cite>{S}</cite></blockquote>]",
    "listings": "[<p>{L}</p><div class=qz><div class=qy>{S}</div><pre>{L}</pre></div>]",
    "nested lists": "[<p>{L}</p><ul class=qz><li>{S}<ul><li>{L}</ul><li>{S}<ul><li>{L}</ul></ul>]",
    "lead and body": "<div class=qy><p>{L}</div><div class=qz>[<p>{L}<p>{L}<p>{L}]</div>",
    "subheads apart": "[<div><h2>{S}</h2></div><div><p>{L}<p>{L}<p>{L}</div>]",
    "headline outside": "<article>[<p>{L}]</article>",
}


def render_page(rng: random.Random, layout: str) -> tuple[str, str]:
    """Fill a layout with random text and return the HTML and the expected article text."""
    article_lines = []

    def fill_placeholder(match: re.Match) -> str:
        text = prose(rng, 3 if match[1] in "Ss" else rng.randint(12, 70))
        if match[1].isupper():
            article_lines.append(text)
        return text

    expanded_layout = re.sub(
        r"\[(.*?)\]", lambda match: match[1] * rng.randint(1, 5), layout
    )
    return re.sub(r"\{(.)\}", fill_placeholder, expanded_layout), "\n".join(
        article_lines
    )


def assert_exact_extraction(layout: str, n_pages: int) -> None:
    rng = random.Random(n_pages)
    pages, articles = zip(*(render_page(rng, layout) for _ in range(n_pages)))
    trees = [parse_page(page) for page in pages]
    wrapper = Wrapper(trees)
    assert [article_text(tree, wrapper) for tree in trees] == list(articles)


@pytest.mark.parametrize("name", BOILERPLATE_LAYOUTS)
@pytest.mark.parametrize("count", [5, 30])
def test_removes_boilerplate(name, count):
    assert_exact_extraction(BOILERPLATE_LAYOUTS[name], count)


@pytest.mark.parametrize("name", ARTICLE_LAYOUTS)
@pytest.mark.parametrize("frame", ["article", "main", "div"])
def test_extracts_complete_article(name, frame):
    assert_exact_extraction(
        f"<nav>{{s}}</nav><{frame}><h1>{{S}}</h1>{ARTICLE_LAYOUTS[name]}</{frame}>", 30
    )


@pytest.mark.parametrize(("count", "is_kept"), [(3, True), (7, True), (20, False)])
def test_keeps_shared_passage_only_when_few_pages_contain_it(count, is_kept):
    rng = random.Random(1)
    passage = "A line that many writers quote."
    layout = f"<article>{ARTICLE_HTML}<p>{passage}</article>"
    trees = [parse_page(render_page(rng, layout)[0]) for _ in range(count)]
    assert article_text(trees[0], Wrapper(trees)).endswith(passage) == is_kept


def test_title_distinguishes_headline_from_site_name_on_single_page():
    page = parse_page(
        "<title>Tea &amp; toast at noon | Site</title><div><h1>Site</h1></div>"
        "<div><h2>Tea &amp; toast at noon</h2><p>The story.</p></div><div><p>A box beside it.</div>"
    )
    assert article_text(page, Wrapper([page])) == "Tea & toast at noon\nThe story."


@pytest.mark.parametrize("seed", range(4))
def test_malformed_html_yields_words_in_order_without_duplicates(seed):
    rng = random.Random(seed)
    tags = "div div article section main header form h1 h2 p p ul li table tr td a title".split()
    class_attrs = ["", "", " class=qa", " class=qb", " class=sidebar"]

    def make_fragment(position: int) -> str:
        tag = rng.choice(tags)
        word = f" {position:0{rng.choice([3, 90])}} "
        return rng.choice([f"<{tag}{rng.choice(class_attrs)}>", f"</{tag}>", word])

    for _ in range(300):
        pages = [
            "".join(map(make_fragment, range(rng.randint(0, 120))))
            for _ in range(rng.randint(1, 5))
        ]
        trees = [parse_page(page) for page in pages + pages[:1]]
        wrapper = Wrapper(trees)
        for tree in trees:
            positions = list(map(int, article_text(tree, wrapper).split()))
            assert positions == sorted(set(positions))
