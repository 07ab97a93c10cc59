"""Main text extraction for web pages, using per-host templates inferred from equivalence classes.

Tokens generated by a template occur on the same pages with the same frequency, so each host's
tokens (both elements and text blocks) are grouped by occurrence vector. A class that appears on
many pages and includes markup is part of the template; everything else is slot content (Arasu and
Garcia-Molina, "Extracting structured data from web pages", 2003).

Occurrence vectors are never materialized. Each is reduced to a hash that is partially aggregated
before the shuffle, so even a host with a third of all pages causes no task skew. A host's full
template is never collected either: each page is joined only to the classes for its layout (its set
of elements).
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    explode,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from viewlytics.functions.text import named
from viewlytics.llm.articles import Template, extract_article_text
from viewlytics.llm.batches import map_texts
from viewlytics.llm.html_pages import parse_page
from viewlytics.llm.rows import unique_column_name, join_row_attributes
from viewlytics.scratch import lookup_side, materialize

_TOKEN_FIELDS = ("token", "role", "count", "position", "chars")
_TOKENS_TYPE = f"array<struct<{', '.join(f'{name}:long' for name in _TOKEN_FIELDS)}>>"
_TOKENS_ARROW_TYPE = pa.list_(pa.struct(dict.fromkeys(_TOKEN_FIELDS, pa.int64())))


def extract_host(url_column: str) -> Column:
    """Return the lowercase hostname of a URL, or null if it has none."""
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
    return nullif(lower(regexp_extract(named(url_column), pattern, 1)), lit(""))


def occurrence_vector(page: Column, count: Column) -> Column:
    """Return an aggregate hash that is equal for tokens with identical per-page counts.

    Duplicate pages all contribute the same hash. It is summed in 21-bit chunks, which allows four
    trillion duplicates without overflow.
    """
    entry_hash = xxhash64(page, count)
    chunks = (
        shiftright(entry_hash, shift).bitwiseAND(2**21 - 1) for shift in (0, 21, 42)
    )
    return xxhash64(*map(F.sum, chunks))


def infer_templates(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return ``host``, ``vector`` and ``tokens`` for each class on two or more of a host's pages.

    Tokens are in page order. Each includes its page count (``pages``) and its maximum count on any
    one page (``most``). Element tokens also include the character count of their text, both in
    total and after deduplication.
    """
    return _build_equivalence_classes(_tokenize_pages(pages, url_column, html_column))


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add ``text``: each page's article, one line per block, with character references decoded.

    ``templates`` are inferred from the input pages unless provided. The article is the slot that
    varies most across a host's pages, with ties going to the first slot. Template boilerplate, link
    lists and anything marked up as navigation, ads, forms or comments are removed from it. A page
    with no template (it is its host's only page, or its URL is null) falls back to extraction based
    on its own text and markup.

    Null or empty pages produce an empty string. Duplicate pages retain their article, and duplicate
    rows get the same text.
    """
    tokenized_df = _tokenize_pages(pages, url_column, html_column)
    if templates is None:
        tokenized_df = materialize(tokenized_df)
        templates = _build_equivalence_classes(tokenized_df)
    layout_key = xxhash64(
        extract_host(url_column), map_texts(_extract_roles, "array<long>", html_column)
    )
    temp_column = unique_column_name(pages, "_template")
    joined_df = join_row_attributes(
        pages,
        layout_key,
        _group_classes_by_layout(tokenized_df, templates),
        temp_column,
    )
    template = col(temp_column)
    text = map_texts(
        _extract_articles,
        "string",
        html_column,
        template["layout"],
        template["classes"],
    )
    return joined_df.withColumn("text", text).drop(temp_column)


def _tokenize_pages(pages: DataFrame, url_column: str, html_column: str) -> DataFrame:
    """Return ``host``, ``page`` (a content hash) and ``tokens`` for each page that has a host."""
    return (
        pages.select(
            extract_host(url_column).alias("host"), named(html_column).alias("html")
        )
        .filter(col("host").isNotNull() & (col("html") != ""))
        .select(
            "host",
            xxhash64("html").alias("page"),
            map_texts(_extract_tokens, _TOKENS_TYPE, "html").alias("tokens"),
        )
    )


def _build_equivalence_classes(tokenized_df: DataFrame) -> DataFrame:
    occurrences_df = tokenized_df.select("host", "page", inline("tokens"))
    token_stats_df = materialize(
        occurrences_df.groupBy("host", "token", "role").agg(
            occurrence_vector(col("page"), col("count")).alias("vector"),
            F.count("*").alias("pages"),
            F.max("count").alias("most"),
            avg("position").alias("position"),
            F.max("chars").alias("chars"),
            F.sum(col("chars") * col("count")).alias("all_chars"),
        )
    )
    char_counts_df = token_stats_df.groupBy("host", col("role").alias("token")).agg(
        F.sum("chars").alias("fresh_chars"), F.sum("all_chars").alias("all_chars")
    )
    fields = (
        "position",
        "token",
        "is_element",
        "pages",
        "most",
        "fresh_chars",
        "all_chars",
    )
    sorted_tokens = sort_array(collect_list(struct(*fields)))
    return (
        token_stats_df.filter(col("pages") > 1)
        .drop("all_chars")
        .join(char_counts_df, ["host", "token"], "left")
        .withColumn("is_element", col("token") == col("role"))
        .groupBy("host", "vector")
        .agg(sorted_tokens.alias("tokens"), bool_or("is_element").alias("valid"))
        .filter("valid")
        .drop("valid")
    )


def _group_classes_by_layout(
    tokenized_df: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return each page ``layout`` with the ``classes`` that contain any of its elements.

    All tokens in a class occur on the same pages, so a row never holds more tokens than one page.
    """
    page_elements = F.filter("tokens", lambda token: token["token"] == token["role"])
    layouts = tokenized_df.select(
        "host", sort_array(page_elements["role"]).alias("roles")
    ).distinct()
    class_elements = F.filter("tokens", lambda token: token["is_element"])
    class_roles_df = templates.select(
        "host", explode(class_elements["token"]).alias("role"), "vector"
    )
    layout_key = xxhash64("host", "roles").alias("layout")
    return (
        layouts.select("host", layout_key, "roles")
        .select("host", "layout", explode("roles").alias("role"))
        .join(lookup_side(class_roles_df), ["host", "role"])
        .select("layout", "host", "vector")
        .distinct()
        .join(lookup_side(templates), ["host", "vector"])
        .groupBy("layout")
        .agg(sort_array(collect_list("tokens")).alias("classes"))
    )


def _extract_tokens(sources: pa.Array) -> pa.ListArray:
    """Return each page's distinct tokens with their counts and first positions."""
    page_tokens = []
    for source in sources.to_pylist():
        page, token_stats = parse_page(source), {}
        for element in page.elements:
            role = element.role
            token_stats.setdefault(role, [role, role, 0, element.position, 0])[2] += 1
        for block in page.blocks:
            entry = [
                block.token,
                block.element.role,
                0,
                block.position,
                block.unlinked_chars,
            ]
            token_stats.setdefault(block.token, entry)[2] += 1
        page_tokens.append(list(map(tuple, token_stats.values())))
    return pa.array(page_tokens, _TOKENS_ARROW_TYPE)


def _extract_roles(sources: pa.Array) -> pa.ListArray:
    """Return each page's distinct element roles in ascending order."""
    pages = map(parse_page, sources.to_pylist())
    roles = [sorted({element.role for element in page.elements}) for page in pages]
    return pa.array(roles, pa.list_(pa.int64()))


def _extract_articles(
    sources: pa.Array, layouts: pa.Array, classes: pa.ListArray
) -> pa.Array:
    template_cache, texts = {}, []
    for row, (source, layout) in enumerate(
        zip(sources.to_pylist(), layouts.to_pylist())
    ):
        if layout not in template_cache:
            template_cache[layout] = Template(classes[row].as_py())
        texts.append(extract_article_text(parse_page(source), template_cache[layout]))
    return pa.array(texts, pa.string())
