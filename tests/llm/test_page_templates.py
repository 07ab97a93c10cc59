"""Tests for main-text extraction. All pages and hosts are synthetic."""

import html
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.helpers import CONFLICTING_COLUMNS, random_words, records
from viewlytics.llm import page_templates, queries
from viewlytics.llm.articles import Template, extract_article_text
from viewlytics.llm.html_pages import parse_page


def random_text(num_words, seed):
    return " ".join(random_words(num_words, seed))


def make_pages_df(spark, pages):
    urls, sources = zip(*pages) if pages else ((), ())
    columns = {"url": urls, "html": sources, "text": urls}
    columns |= dict.fromkeys(CONFLICTING_COLUMNS, ["mine"] * len(pages))
    table = pa.table(
        {name: pa.array(values, pa.string()) for name, values in columns.items()}
    )
    table_with_ids = table.append_column(
        "page_id", pa.array(range(len(pages)), pa.int64())
    )
    return spark.createDataFrame(table_with_ids).coalesce(2)


def extract_texts(spark, pages):
    result_df = page_templates.extract_main_text(make_pages_df(spark, pages))
    return [row["text"] for row in records(result_df, "page_id")]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a &amp;amp; b&#33; &lt;i&gt;\n\tc&nbsp;d</p>", "a &amp; b! <i> c d"),
        (
            "<P>un<b>bro</b>ken<BR/>next<p>1 < 2 <img alt='a>b'> 3",
            "unbroken\nnext\n1 < 2 3",
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>no --><style>p{}</style>yes',
            "yes",
        ),
        ("a&#" + "1" * 5000 + ";&#xD800;", "a��"),
        ("<p>kept<script>never closed", "kept"),
        (
            "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>",
            "one\ntwo\na\nb\nc",
        ),
        ("<nav>menu</nav><footer>foot</footer>", ""),
        (
            "<p>text<p hidden>no<form>Name <button>Go</button></form><aside>no</aside>",
            "text",
        ),
        (
            "<div class='has-sidebar'><h1>T</h1><p>body</p><div id=ad-1>buy</div></div>",
            "T\nbody",
        ),
        ("<form><main><p>body</p></main></form>", "body"),
        (
            "<article><header><h1>T</h1>by me</header><p>b</p><article>c</article></article>",
            "T\nb",
        ),
        (
            "<p>see <a href=x>this</a> too<ul><li><a href=y>Next</a></ul>",
            "see this too",
        ),
        (
            "<h1>T</h1><div><p>the body</p></div><div class=comments><p>no</div>",
            "T\nthe body",
        ),
        ("<div class=a>left</div><div class=b>also</div>", "left"),
        ("<div>" * 20_000 + "deep" + "<" * 50_000, "deep" + "<" * 50_000),
    ],
    ids=lambda text: text[:20],
)
def test_extracts_article_without_template(source, text):
    assert extract_article_text(parse_page(source), Template(None)) == text


def unmarked_page(number):
    """Return the HTML and expected article text of a page with no semantic markup."""
    lines = [
        random_text(5, number),
        *(random_text(40, 100 * number + n) for n in range(1, 1 + number % 5)),
    ]
    body = "".join(f"<p>{line}</p>" for line in lines[1:])
    comments = "".join(
        f"<div class=x8><div class=x9>reader{n}</div><p>{random_text(45, 100 * number + n + 50)}</div>"
        for n in range(number % 7)
    )
    source = f"""<div class=x1>{random_text(300, 9001)}</div>
        <div class=x2><a href=/1>{random_text(9, 7000 + number)}</a></div>
        <div class=x3><h2>{lines[0]}</h2><div class=x4>{random_text(12, 8000 + number % 2)}</div>{body}
          <p>Subscribe to our letter.</p></div>
        <div class=x7>{comments}</div><div class=x5>Page {number} of this site</div>"""
    return source, "\n".join(lines)


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ("<p hidden class=x>unseen</p>", []),
        ('<p style="color: red; visibility : hidden">unseen</p>', []),
        ('<p title="display: none">a</p><p data-x="is hidden=1">b</p>', ["a", "b"]),
        ('<p title="the class=advert">a</p>', ["a"]),
        ("<p>a <span hidden>x<br><span>y</span>z</span>b</p>", ["a b"]),
        ('<p>a <img style="display:none">b <i hidden/>c</p>', ["a b c"]),
        ("<p>a<span hidden>never closed</p><p>b</p>", ["a", "b"]),
        ("<p>a <video src=v>No video here.</video>b</p>", ["a b"]),
        ("<fieldset><legend>Sign up</legend><label>Mail</label></fieldset>", []),
    ],
)
def test_extracts_only_visible_text(markup, lines):
    page = parse_page(
        f"<article><h1>Title</h1><p>The running text.</p>{markup}</article>"
    )
    assert extract_article_text(page, Template(None)).split("\n") == [
        "Title",
        "The running text.",
        *lines,
    ]


def test_template_extracts_article_without_semantic_markup(spark, no_broadcasts):
    sources, articles = zip(*map(unmarked_page, range(1, 31)))
    assert extract_article_text(parse_page(sources[0]), Template(None)) != articles[0]
    urls = [f"https://user@One.example:8080/{number}" for number in range(15)]
    urls += [f"http://one.example?page={number}" for number in range(15)]
    assert extract_texts(spark, list(zip(urls, sources))) == list(articles)


def story_page(number, ending=""):
    """Return the HTML of a story-layout page and its article text, excluding ``ending``."""
    lines = [
        random_text(num_words, 100 * number + num_words) for num_words in (5, 40, 41)
    ]
    source = f"""<div class=top>Site</div><div class=story><h1>{lines[0]}</h1><p>{lines[1]}</p>
        <p>{lines[2]}</p>{ending}<p>Subscribe to our letter.</p></div>"""
    return source, "\n".join(lines)


def with_same_host_urls(sources):
    return [
        (f"http://one.example/{number}", source)
        for number, source in enumerate(sources)
    ]


def test_infers_template_for_rare_layout_on_large_host(spark):
    sources, articles = zip(
        *map(unmarked_page, range(1, 31)), *map(story_page, range(100, 700))
    )
    assert extract_texts(spark, with_same_host_urls(sources)) == list(articles)


def test_precomputed_templates_match_pages_with_unseen_elements(spark):
    training_sources, _ = zip(
        *map(unmarked_page, range(1, 31)), *map(story_page, range(100, 700))
    )
    templates = page_templates.infer_templates(
        make_pages_df(spark, with_same_host_urls(training_sources))
    )
    source, article = unmarked_page(32)
    new_pages_df = make_pages_df(
        spark, with_same_host_urls([f"{source}<div class=new>Hello</div>"])
    )
    assert (
        page_templates.extract_main_text(new_pages_df, templates).first()["text"]
        == article
    )


def test_duplicate_articles_with_rare_markup_are_not_treated_as_boilerplate(spark):
    sources, articles = zip(*map(story_page, range(100, 200)))
    duplicate_source, article = story_page(200, "<pre>the only listing</pre>")
    actual = extract_texts(
        spark, with_same_host_urls([*sources, *[duplicate_source] * 6])
    )
    assert actual == [*articles, *[f"{article}\nthe only listing"] * 6]


LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{menu}</header><div class=cookie-bar>We use cookies.</div>
        <main><article>{article}</article><section id=comments><h2>Comments</h2>{comments}</section>
        </main><aside>{teaser}</aside><footer>{foot}</footer>""",
    "classes": """<div id=top>{menu}</div><div class=wrap><div class=post>{article}
        <div class=share>Share this</div></div><div class=side>{teaser}</div>
        <div class=talk>{comments}</div></div><div id=bottom>{foot}</div>""",
    "table": """<table><tr><td>Site</td></tr><tr><td>{menu}</td><td>{article}</td><td>{teaser}</td>
        </tr><tr><td>{comments}</td></tr><tr><td>{foot}</td></tr></table>""",
    "bare": """<div>{menu}</div><div>We use cookies.</div><div><div>{article}</div>
        <div>{teaser}</div></div><div><div>{comments}</div></div><div>{foot}</div>""",
    "flat": "<p>{menu}</p>{article}<h3>Comments</h3>{comments}",
}


def test_extracts_articles_across_site_layouts(spark):
    pages, articles = [], []
    for number in range(12 * len(LAYOUTS)):
        host, layout = list(LAYOUTS.items())[number % len(LAYOUTS)]
        tags = ["h1", "p", "p", "h2", "li", "li", "blockquote", "p"][: 3 + number % 6]
        lines = [
            random_text(40 if tag == "p" else 6, 100 * number + n)
            for n, tag in enumerate(tags)
        ]
        comments = [random_text(25, 100 * number + 50 + n) for n in range(number % 4)]
        source = layout.format(
            menu="<ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul>",
            article="".join(f"<{tag}>{line}</{tag}>" for tag, line in zip(tags, lines)),
            teaser=f"<h3>Also read</h3><p>{random_text(20, 100 * number + 99)}</p>",
            comments="".join(
                f"<div><b>reader</b><p>{comment}</p></div>" for comment in comments
            ),
            foot=f"Page {number}",
        )
        pages.append((f"http://{host}.example/{number}", source))
        articles.append("\n".join(lines))
    actual = extract_texts(spark, pages)
    assert [
        url
        for (url, _), text, article in zip(pages, actual, articles)
        if text != article
    ] == []


def test_handles_edge_case_rows(spark):
    def make_page(*lines):
        return f"<div class=top>Site</div><div><p>{'</p><p>'.join(lines)}</p></div>"

    story = [random_text(30, n) for n in range(4)]
    long_story = [random_text(10, n) for n in range(20_000)]
    cases = [
        (None, make_page(*story), story),
        ("no url", None, []),
        ("http://a.example/", "", []),
        ("http://a.example/", make_page(*long_story), long_story),
        *[("http://copies.example/", make_page(*story), story)] * 6,
        *[
            ("http://near.example/", make_page(*story, str(n)), [*story, str(n)])
            for n in range(6)
        ],
        *[
            ("http://quoting.example/", make_page(*lines), lines)
            for lines in ([random_text(50, 50 + n), *story[: n % 2]] for n in range(12))
        ],
    ]
    actual = extract_texts(spark, [(url, source) for url, source, _ in cases])
    assert actual == ["\n".join(lines) for _, _, lines in cases]


def test_occurrence_vectors_distinguish_tokens_across_100m_duplicate_pages(spark):
    duplicates_df = spark.range(100_000_000)
    page, uniform_count = lit(1), lit(1)
    perturbed_count = when(col("id") == 0, 2).otherwise(1)
    vectors = [
        page_templates.occurrence_vector(page, n)
        for n in (uniform_count, uniform_count, perturbed_count)
    ]
    baseline, identical, perturbed = duplicates_df.agg(*vectors).first()
    assert baseline == identical != perturbed


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, []) == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_reference_text(source):
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        ]
        return "\n".join(filter(None, blocks))

    sources = (
        pq.read_table(f"{sample_dir}/pages.parquet")
        .sort_by("page_id")["html"]
        .to_pylist()
    )
    actual = records(queries.html_main_text(spark, sample_dir), "page_id")
    expected = [(text, len(text)) for text in map(extract_reference_text, sources)]
    assert [(row["text"], row["n_chars"]) for row in actual] == expected
