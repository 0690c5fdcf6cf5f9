import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import CONFLICTING_COLUMNS, WORDS, documents, random_words
from yieldmill.llm import queries, wrappers
from yieldmill.llm.html_extraction import extract_main_text, infer_wrappers
from yieldmill.llm.page_tokens import parse_page
from yieldmill.llm.sequences import find_longest_common_subsequence
from yieldmill.llm.tables import read_table

SCHEMA = "page_id long, url string, html string"

# Synthetic site templates. Some use semantic tags or class names; the others have no semantic hints.
SITES = {
    "named.example": """<html><head><title>{title}</title><script>x = "</p><p>no";</script></head>
        <body class="has-sidebar"><header><h1>The Daily</h1></header><nav>{links}</nav>
        <div class=cookieNotice>We use cookies.</div><main><article><header><h1>{title}</h1><p>{noise}</p></header>
        {body}<div class="ad-slot">{noise}</div><form><label>Mail</label></form>
        <section id="comments">{comments}</section></article><aside>{noise}</aside></main><footer>{noise}</footer>""",
    "opaque.example": """<div class=a>{links}</div><div class=b><div class=c><h1>{title}</h1>
        <div class=d>{body}<div class=e>Tell your friends about us.</div><div class=f>{links}</div></div></div>
        <div class=g>{comments}</div></div><div class=h>{noise}</div><div class=i>{legal}</div>""",
    "blog.example": """<div id=header><h1>My blog</h1>{links}</div><div class="post tag-social">
        <div class=post-header><h1>{title}</h1><p>{noise}</p></div><div class=entry>{body}</div></div>
        <ol class=commentlist><li>{comments}</ol><div id=sidebar-2><p>{legal}{noise}</p></div>""",
    "tables.example": """<TABLE><TR><TD class=l>{links}<TD class=m><H1>{title}</H1>{body}<TD class=r>{legal}</TABLE>""",
}


def generate_page(rng, template):
    title = random_words(rng, 5)
    paragraphs = [
        random_words(rng, rng.randint(20, 60)) for _ in range(rng.randint(1, 6))
    ]
    block_templates = [
        "<p>{}</p>",
        "<p><b>{}<br>",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</p></blockquote>",
    ]
    comment = "<div class=x><div class=y>{}</div><p>{}</p></div>"
    link = "<li><a href='/x?a>b'>{}</a>"
    page = template.format(
        title=title,
        body="".join(rng.choice(block_templates).format(text) for text in paragraphs),
        links="<ul>"
        + "".join(link.format(random_words(rng, 2)) for _ in range(rng.randint(2, 9)))
        + "</ul>",
        comments="".join(
            comment.format(random_words(rng, 1), random_words(rng, 80))
            for _ in range(rng.randrange(6))
        ),
        noise=random_words(rng, 12),
        legal="All rights are reserved. " * 80,
    )
    return page, "\n\n".join([title, *paragraphs])


def texts(spark, rows):
    return sorted(
        map(
            tuple,
            extract_main_text(documents(spark, rows, schema=SCHEMA))
            .select("page_id", "text")
            .collect(),
        )
    )


def test_wrapper_generalizes_mismatches_to_fields_repeats_and_optionals(spark):
    pages = [
        "<h1>Shop</h1><h2>Tea</h2><dl><dt>a<dd>1</dl>",
        "<h1>Shop</h1><h2>Jam</h2><p>Sale</p><dl><dt>b<dd>2<dt>c<dd>3</dl><ul><li>x<li>y</ul>",
        "<h1>Shop</h1><h2>Oil</h2><dl><dt>d<dd>4<dt>e<dd>5<dt>f<dd>6</dl><ul><li>z</ul>",
    ]
    rows = [
        (page_id, f"https://user@SHOP.example:80/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    ((host, wrapper),) = infer_wrappers(documents(spark, rows, schema=SCHEMA)).collect()
    assert host == "shop.example"
    assert wrappers.render(wrappers.loads(wrapper)) == (
        "<h1>#constant</h1><h2>#field</h2>(<p>#constant</p>)?<dl>(<dt>#field</dt><dd>#field</dd>)+</dl>"
        "(<ul>(<li>#field</li>)+</ul>)?"
    )


def test_extracts_articles_with_and_without_semantic_hints(spark):
    rng = random.Random(0)
    cases = [
        (host, *generate_page(rng, template))
        for host, template in SITES.items()
        for _ in range(25)
    ]
    rows = [
        (page_id, f"http://{host}/{page_id}", page)
        for page_id, (host, page, _) in enumerate(cases)
    ]
    assert texts(spark, rows) == [
        (page_id, text) for page_id, (*_, text) in enumerate(cases)
    ]


def test_parse_page_decodes_entities_and_collapses_whitespace():
    page = parse_page(
        "<p> a&amp;b&nbsp;&#x6F22;\n <i>c</i>d<br>&lt;p&gt; 1 < 2<!-- <p>no --><style>p{}</style><p>&copy<p> <img"
    )
    assert [block.text for block in page.blocks] == ["a&b 漢 cd <p> 1 < 2", "©"]


def test_handles_edge_case_pages(spark):
    paragraphs = [f"paragraph {i}" for i in range(20_000)]
    duplicate_page = "<article><h1>Same</h1><p>every time</p><p>again</p></article>"
    cases = [
        ("http://a.example/", None, ""),
        ("http://a.example/", "", ""),
        ("http://a.example/", "<nav>only a menu</nav>", ""),
        (None, "<nav>menu</nav><p>no url", "no url"),
        (
            None,
            "<a name=top><div><ul><li>one<br>line<br> <br>two</ul></div>",
            "one line\n\ntwo",
        ),
        (None, f"<p>&#{'9' * 5000};", "\ufffd"),
        ("not a url", "plain text", "plain text"),
        (
            "http://b.example/",
            "<div>" * 3000 + "<p>deep</p><p>down</p>",
            "deep\n\ndown",
        ),
        (
            "http://c.example/",
            "<article><p>" + "<p>".join(paragraphs),
            "\n\n".join(paragraphs),
        ),
        (
            "http://d.example/",
            "<form><nav>menu</nav><article><p>in a form</p></article></form>",
            "in a form",
        ),
        *[("http://e.example/", duplicate_page, "Same\n\nevery time\n\nagain")] * 9,
    ]
    rows = [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)]
    assert texts(spark, rows + rows[-1:]) == [
        (row[0], cases[row[0]][2]) for row in rows + rows[-1:]
    ]


def assert_extracted_blocks(spark, cases):
    """Assert that each (URL, HTML, expected blocks) case yields the expected article text blocks."""
    rows = [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)]
    assert [text.split("\n\n") for _, text in texts(spark, rows)] == [
        blocks for *_, blocks in cases
    ]


def test_preserves_article_despite_misleading_attributes_links_nesting_and_unknown_tags(
    spark,
):
    article = "<h1>Title</h1><p>First words.</p><p>Last words.</p>"
    blocks = ["Title", "First words.", "Last words."]
    template = "<nav><a href=/>Home</a></nav>{}<div class=comments><p>So wrong, all of it.</p></div><footer>Us</footer>"
    pages = {
        "<div>" * 3000 + template.format(f"<article>{article}</article>"): blocks,
        "<div>" * 3000 + template.format(f"<div class=text>{article}</div>"): blocks,
        template.format(
            f"<div class=content-sidebar-wrap><div>{article}</div><div class=sidebar>More</div></div>"
        ): blocks,
        "<div class=sidebar-wrap><p>First words.<p>Last words.</div>": blocks[1:],
        "<article><p>Now.<section id=social-history><p>Then.</section></article>": [
            "Now.",
            "Then.",
        ],
        "<article><p>See<ul><li><a href=a>this</a><li><a href=b>that</a></ul></article>": [
            "See",
            "this",
            "that",
        ],
        "<p>Let <math><mi>x</mi></math> be <my-note>small</my-note>.": [
            "Let x be small."
        ],
        "<h1>T</h1><section id=a><p>Much the longer one.</section><section id=b><p>Short.</section>": [
            *("T", "Much the longer one.", "Short.")
        ],
        f"<div><ul><li><a href=/>Home</a></ul></div><div>{article}</div><div><p>Us</p></div>": blocks,
        "<footer><p>All rights<p>reserved</footer>": [""],
    }
    assert_extracted_blocks(
        spark,
        [(f"http://site{i}.example/", *case) for i, case in enumerate(pages.items())],
    )


def test_keeps_constant_article_text_and_is_unaffected_by_recrawls(spark):
    def build_recipe_case(host, recipe_id, ad_text=""):
        blocks = [
            f"Dish {recipe_id}",
            "Ingredients",
            f"{recipe_id} eggs",
            f"Said cook {recipe_id}.",
            f"Stir {recipe_id} times.",
        ]
        text = "<h1>{}</h1><h2>{}</h2><ul><li>{}</ul><blockquote>{}</blockquote><p>{}</p>".format(
            *blocks
        )
        if recipe_id:
            text = text.replace(f"<blockquote>{blocks.pop(3)}</blockquote>", "")
        page = f"<div class=x>Welcome</div><{host} class=y>{text}</{host}><div class=z>Buy {ad_text}</div>"
        return f"http://{host}.example/{recipe_id}", page, blocks

    cases = [
        build_recipe_case(host, recipe_id)
        for host in ("article", "div")
        for recipe_id in [*range(8), *[0] * 8]
    ]
    assert_extracted_blocks(
        spark, [*cases, *(build_recipe_case("section", 0, i) for i in range(8))]
    )


def test_wrapper_finds_content_when_markup_is_uninformative_or_misleading(spark):
    rng = random.Random(1)
    boilerplate = "<p>We are a small team.</p><p>" + "We write about everything. " * 40
    articles = [[random_words(rng, 8), random_words(rng, 8)] for _ in range(3)]
    pages = [
        f"<article>{boilerplate}</article><div class=k><p>{first}<p>{second}</div>"
        for first, second in articles
    ]
    cases = [
        (f"http://a.example/{i}", *case) for i, case in enumerate(zip(pages, articles))
    ]
    assert_extracted_blocks(spark, cases)
    single_page_df = documents(spark, [(0, *cases[0][:2])], schema=SCHEMA)
    assert (
        extract_main_text(single_page_df, infer_wrappers(single_page_df.limit(0)))
        .first()
        .text.startswith("We are a small team.")
    )


def test_keeps_div_paragraphs_and_drops_trailing_comments(spark):
    comment = "<div class=k><div class=who>Reader {0}</div><p>No {0}</p></div>"
    page = (
        "<div class=c><h1>Title {0}</h1><div>First {0}</div><div>Last {0}</div>"
        + comment * 2
        + "</div>"
    )
    assert_extracted_blocks(
        spark,
        [
            (
                f"http://a.example/{n}",
                page.format(n),
                [f"Title {n}", f"First {n}", f"Last {n}"],
            )
            for n in "abc"
        ],
    )


def test_large_wrapper_is_not_truncated(spark):
    class_names = [f"{a}{b}" for a in WORDS[:50] for b in WORDS[:50]]
    boilerplate = "".join(f"<div class={name}>{name}</div>" for name in class_names)
    page = (
        boilerplate
        + "<div class=text><p>Story {0}.</p><div class=line>Follow us</div><p>End {0}.</p></div>"
    )
    assert_extracted_blocks(
        spark,
        [
            (f"http://a.example/{n}", page.format(n), [f"Story {n}.", f"End {n}."])
            for n in range(5)
        ],
    )


def test_host_without_common_template_gets_one_wrapper_per_layout(spark):
    page = "<div class={0}><p>Story {1}.</p></div><div class=x{0}>The same long notice under both stories.</div>"
    page_params = [(name, n) for name in WORDS[:60] for n in range(2)]
    cases = [
        (f"http://a.example/{name}/{n}", page.format(name, n), [f"Story {n}."])
        for name, n in page_params
    ]
    assert_extracted_blocks(
        spark, [*cases, ("http://b.example/", "<p>Other", ["Other"])]
    )
    wrapper_rows = infer_wrappers(
        documents(spark, [(0, *case[:2]) for case in cases], schema=SCHEMA)
    ).collect()
    assert len(wrapper_rows) == 61 and [
        template for template, wrapper in wrapper_rows if wrapper is None
    ] == ["a.example"]


def test_wrapper_detects_long_repeated_records_and_stays_small_for_random_tag_order():
    def induce_from_tags(tags):
        return wrappers.induce_wrapper(
            parse_page("".join(f"<{tag}>x</{tag.split()[0]}>" for tag in tags)).tokens
        )

    (record,) = induce_from_tags([f"div class={name}" for name in WORDS[:250]] * 3)
    assert record.repeated and len(record.inner) == 250
    rng, merged = random.Random(0), ()
    for _ in range(300):
        merged = wrappers.merge(
            merged,
            induce_from_tags(
                ["h1", *rng.choices(["p", "h2", "pre", "blockquote"], k=40)]
            ),
        )
    assert len(wrappers.disassemble(merged)[0]) < 30


@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_longest_common_subsequence_matches_dynamic_programming(left, right):
    lengths = [0] * (len(right) + 1)
    for left_char in left:
        prev_lengths = list(lengths)
        for j, right_char in enumerate(right):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if left_char == right_char
                else max(lengths[j], prev_lengths[j + 1])
            )
    pairs = list(find_longest_common_subsequence(left, right))
    assert len(pairs) == lengths[-1] and all(left[a] == right[b] for a, b in pairs)


def test_empty_input_preserves_passthrough_columns(spark):
    result_df = extract_main_text(documents(spark, [], schema=SCHEMA))
    assert (
        result_df.columns == ["page_id", "url", *CONFLICTING_COLUMNS, "text"]
        and result_df.collect() == []
    )


@pytest.mark.parametrize("folder", ["sample_dir", "data_dir"])
def test_page_texts_query_returns_article_element_text(spark, request, folder):
    def extract_article_text(page):
        match = re.search(
            r"<article>(.*?)(?:</article>|\Z)", page or "<article>", re.DOTALL
        )
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", part)).split()
            for part in re.split("</?(?:p|h1)>", match[1])
        )
        return "\n\n".join(" ".join(block) for block in blocks if block)

    folder = request.getfixturevalue(folder)
    expected = [
        (*page[:2], text := extract_article_text(page.html), len(text))
        for page in read_table(spark, folder, "pages").collect()
    ]
    assert sorted(map(tuple, queries.page_texts(spark, folder).collect())) == sorted(
        expected
    )
