"""Tests for main-text extraction. The HTML pages defined here are synthetic."""

import re
from html import unescape

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.extraction import extract_main_text, main_texts, train_labeller
from tallyhouse.llm.html_blocks import extract_leaf_blocks
from tallyhouse.llm.lstm import BiLstm
from tallyhouse.llm.page_examples import generate_synthetic_pages
from tallyhouse.llm.queries import page_main_texts
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, read_dataset_rows, make_df, rows_of

PAGE_SCHEMA = "page_id bigint, html string"
ARTICLE_BLOCKS = [
    "Bridge reopens",
    "The old bridge opened again on Monday after two years of repairs.",
    "What it cost",
    "Far more than planned.",
]
AD_HTML = "<div class='ad-slot'>Cheap flights to anywhere, book today.</div>"
BODY_HTML = f"<h1>{ARTICLE_BLOCKS[0]}</h1><p>{ARTICLE_BLOCKS[1]}</p>{AD_HTML}<h2>{ARTICLE_BLOCKS[2]}</h2><p>{ARTICLE_BLOCKS[3]}</p>"
COMMENT_HTML = "<p>I drove over it this morning and it was fine.</p>"
ABOUT_HTML = "<p>Our newsroom has covered the valley for more than a century.</p>"
SEMANTIC_TAG_PAGE = f"""<div id=cookie-bar>We use cookies to improve this site. <button>OK</button></div>
    <header><h1>The Daily Example</h1><nav><a href=/>Home</a> <a href=/sport>Sport</a></nav></header>
    <main><article>{BODY_HTML}<footer>Filed under roads</footer></article>
    <section id=comments><h3>Comments</h3><article>{COMMENT_HTML}</article></section></main><aside>{ABOUT_HTML}</aside>
    <form><label>Your address</label><input></form><footer>&copy; Example</footer>"""
CLASS_NAME_PAGE = f"""<div class=top-menu><ul><li><a href=/>Home</a><li><a href=/sport>Sport</a></ul></div>
    <div class=postBody>{BODY_HTML}</div><div class=comments><div class=comment><b>reader7</b>{COMMENT_HTML}</div></div>
    <div id=sidebar>{ABOUT_HTML}</div><div id=footer>&copy; Example</div>"""


@pytest.fixture(scope="module")
def labeller(spark):
    return train_labeller(make_df(spark, PAGE_SCHEMA, []))


def test_query_extracts_articles_from_unseen_pages(spark, sample_root):
    expected = []
    for page in read_dataset_rows(f"{sample_root}/sf0.1", "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(part).split())
                    for part in re.split("<[^>]*>", article)
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_main_texts(spark, f"{sample_root}/sf0.1"), expected)


def test_accuracy_on_held_out_layouts(labeller):
    htmls, expected_texts = zip(
        *generate_synthetic_pages([f"w{n}" for n in range(999)], 400, seed=1)
    )
    predicted, expected = (
        {
            (page_index, line)
            for page_index, text in enumerate(texts)
            for line in text.split("\n")
        }
        for texts in (main_texts(labeller, pa.array(htmls)).to_pylist(), expected_texts)
    )
    assert len(predicted & expected) > 0.97 * max(len(predicted), len(expected))


def test_hand_written_layouts(labeller):
    assert (
        main_texts(labeller, pa.array([SEMANTIC_TAG_PAGE, CLASS_NAME_PAGE])).to_pylist()
        == ["\n".join(ARTICLE_BLOCKS)] * 2
    )


def test_supervised_training_learns_page_context(spark):
    rows = [
        (f"<p>first {n}<p>a<p>b<{tag}>end", "a\n" + f"first {n}" * (tag == "nav"))
        for n in range(640)
        for tag in ("nav", "aside")
    ]
    model = train_labeller(
        make_df(spark, "html string, answer string", rows),
        "answer",
        max_pages=2000,
        layouts=0,
    )
    pages = pa.array(["<p>first x<p>a<p>b<nav>end", "<p>first x<p>a<p>b<aside>end"])
    assert main_texts(model, pages).to_pylist() == ["first x\na", "a"]


def test_edge_case_rows(spark, labeller):
    lines = [f"Paragraph number {n} of a very long article." for n in range(20_000)]
    long_page = f"<nav><a>Home</a></nav><article><p>{'<p>'.join(lines)}</article><footer>End</footer>"
    rows = [
        (1, None),
        (2, ""),
        (3, "<script>x"),
        (4, CLASS_NAME_PAGE),
        (4, CLASS_NAME_PAGE),
        (None, SEMANTIC_TAG_PAGE),
        (5, long_page),
    ]
    article = "\n".join(ARTICLE_BLOCKS)
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, article),
        (4, article),
        (None, article),
        (5, "\n".join(lines)),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, rows)
    ).withColumnRenamed("ids", "text")
    assert_same_rows(
        extract_main_text(pages_df, train_labeller(pages_df)).select("page_id", "text"),
        expected,
    )
    assert not rows_of(extract_main_text(make_df(spark, PAGE_SCHEMA, []), labeller))
    assert main_texts(labeller, pa.array([""])).to_pylist() == [""]


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<P>a <b>b</B>c\n d<br/>e<p>f", ["a bc d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&nbsp;&bogus; 1 < 2",
            ["<p> &amp; éé &bogus; 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>"</script ><style>p{}</style><!-- <p>c --><p title="a>b">x<svg/>y',
            ["xy"],
        ),
        ("<div><b><p>a</b>b</div></div>c<p class='cut", ["ab", "c"]),
        ("a&#" + "9" * 5000 + ";", ["a�"]),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
    ],
    ids=["breaks", "references", "not text", "ill-formed", "huge reference", "deep"],
)
def test_extract_leaf_blocks(html, blocks):
    assert [block.text for block in extract_leaf_blocks(html)] == blocks


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> </ul> <a> </a> <td> <div> </div> <br> x y".split()
        )
    )
)
def test_arbitrary_nesting_preserves_all_text(parts):
    assert "".join(
        block.text for block in extract_leaf_blocks("".join(parts))
    ) == "".join(filter(str.isalpha, parts))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm.untrained(3, 2, dtype=np.float64)
    inputs = 3 * rng.normal(size=(9, 3))
    lengths = np.array([2, 0, 6, 1])
    labels = rng.integers(0, 2, 9)

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.predict(inputs, lengths))).sum()

    for weights, gradients in zip(
        model.weights, model.gradients(inputs, lengths, labels)
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
            weights[index] -= 1e-7
