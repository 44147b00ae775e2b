"""Test HTML parsing, LSTM gradients and main text extraction on layouts unseen in training.

All pages, including their notices and comments, are synthetic.
"""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faregate.llm import lstm
from faregate.llm.html_blocks import parse_page
from faregate.llm.html_features import BlockVectors
from faregate.llm.html_training import SyntheticPageGenerator, labels_from_attributes
from faregate.llm.main_text import BlockLabeller, train_labeller
from tests.llm.support import generate_text

FRAGMENTS = "< > </ <![ <!-- <p> <a> <li> <td> <svg> </p> &# x = ' \0".split()
MAIN_TEXTS = [
    generate_text(0, 6),
    generate_text(1, 70),
    "Yes.",
    generate_text(2, 50),
    generate_text(3, 90),
]
TEMPLATE_VALUES = {
    "title": f"<h1>{MAIN_TEXTS[0]}</h1>",
    "start": f"<p>{MAIN_TEXTS[1]}</p><p>{MAIN_TEXTS[2]}</p>",
    "rest": f"<p>{MAIN_TEXTS[3]}</p><p>{MAIN_TEXTS[4]}</p>",
    "lines": "<br><br>".join(MAIN_TEXTS[1:]),
    "links": "<ul>"
    + "".join(f"<li><a href=/>{w}</a>" for w in generate_text(4, 5).split())
    + "</ul>",
    "short": generate_text(5, 9),
    "long": generate_text(6, 60),
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{links}</nav></header><main><article><header>{title}
        </header>{start}<aside><p>{long}</aside>{rest}<footer>{short}</footer></article>
        <section id=comments><article><p>{long}</article></section></main>
        <footer>{long}</footer>""",
    "named": """<div id=cookieBanner><p>{long}</div><div class="top-menu">{links}</div>
        <div class="wrap has-sidebar"><div class=story-body>{title}{start}<div class="ad_slot">
        {short}</div>{rest}</div><div class="sidebar-right"><p>{long}</div></div>
        <div class="user-comments"><div class=comment><p>{long}<p>{long}</div></div>""",
    "anonymous": """<div class=x1>{links}</div><div class=q7>
        <div class=k2>{title}{start}{rest}</div>
        <div class=z9><h3>More</h3>{links}</div></div><div class=f4>&copy; {short}</div>""",
    "anonymous comments": """<div>{links}</div><div>{title}{start}{rest}</div><div><h3>Said</h3>
        <div><b>Kim</b><p>{long}</div><div><b>Lou</b><p>{short}</div></div>
        <div>&copy; Site</div>""",
    "table": """<table><tr><td colspan=2><a href=/>Site</a><tr><td>{links}<td>{title}{start}{rest}
        <tr><td>&copy; {short}</table>""",
    "line breaks": """<div class=nav>{links}</div><div id=content>{title}{lines}</div>
        <div id=footer>{short}</div>""",
    "flat": "<nav>{links}</nav>{title}{start}{rest}<form><label>{short}</label></form>",
    "inside a form": """<form id=page><div class=menu>{links}</div><div class=post>{title}{start}
        <p hidden>{short}</p>{rest}</div><div class=footer>{short}</div></form>""",
    "bare": "{title}{start}{rest}",
}


@pytest.fixture(scope="module")
def labeller() -> BlockLabeller:
    return train_labeller(
        [
            f"<article><p>{generate_text(seed, 300)}</article>"
            for seed in range(100, 120)
        ]
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b> &amp;&#233;&lt;p&gt;\n\t c<br>d<p>e", ["ab &é<p> c d", "e"]),
        (
            '<title>t</title><script>"</p>x"</script><style>p{}</style><!-- <p>c -->y',
            ["y"],
        ),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul></div></p>e", ["a", "b", "c", "d", "e"]),
        ("<b><p>a</b>b</p><select><option>c</select><svg><text>d</text></svg>", ["ab"]),
        ("<![odd]>a &#" + "9" * 5000 + "; 1 < 2", ["a \ufffd 1 < 2"]),
        ("a <<b <![x <!-- ", ["a <"]),
        ("<p>a &amp", ["a &"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=[
        "inline",
        "textless",
        "implied ends",
        "misnested",
        "broken",
        "cut",
        "cut text",
        "deep",
    ],
)
def test_parse_page_extracts_text_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_extraction_handles_malformed_html(labeller, fragments):
    [text] = labeller.main_texts(pa.array(["".join(fragments)])).to_pylist()
    assert text == " ".join(text.split())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    empty_path_bits = np.zeros((9, 0), np.uint8)
    vectors = BlockVectors(
        empty_path_bits, rng.normal(size=(9, 4)), np.array([0, 5, 6, 9])
    )
    labels = np.array([1, 0, lstm.UNLABELLED, 1, 0, 1, 0, 0, 1])
    weights = lstm.Weights(*(w.astype(float) for w in lstm.init_weights(4, 3, rng)))

    def compute_loss() -> float:
        logits = lstm.log_odds(weights, vectors).astype(float)
        return (np.logaddexp(0, logits) - labels * logits)[
            labels != lstm.UNLABELLED
        ].mean()

    for param, gradient in zip(
        weights, lstm.compute_gradients(weights, vectors, labels, np.arange(3))
    ):
        for index in np.ndindex(param.shape):
            param[index] += 0.003
            loss_plus = compute_loss()
            param[index] -= 0.006
            assert (loss_plus - compute_loss()) / 0.006 == pytest.approx(
                gradient[index], abs=2e-5
            )
            param[index] += 0.003


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layout(labeller, layout):
    [text] = labeller.main_texts(
        pa.array([LAYOUTS[layout].format(**TEMPLATE_VALUES)])
    ).to_pylist()
    assert text == " ".join(" ".join(MAIN_TEXTS).split())


def test_context_reduces_error_rate_on_held_out_blocks(labeller):
    generator = SyntheticPageGenerator(generate_text(7, 5000).split(), seed=1)
    pages = [parse_page(generator.page()) for _ in range(300)]
    labels = np.concatenate([labels_from_attributes(page) for page in pages])
    vectors = BlockVectors.of(pages, labeller.marks)
    isolated_vectors = BlockVectors(
        vectors.path_bits, vectors.numbers, np.arange(len(labels) + 1)
    )
    error_rate, isolated_error_rate = (
        ((lstm.log_odds(labeller.weights, blocks) > 0) != labels).mean()
        for blocks in (vectors, isolated_vectors)
    )
    assert error_rate <= 0.015 and 3 * error_rate < isolated_error_rate


def test_extracts_long_article_in_full(labeller):
    paragraphs = [generate_text(i, 1 + i % 19) for i in range(5000)]
    html = f"<nav>{TEMPLATE_VALUES['links']}</nav><article><p>{'<p>'.join(paragraphs)}</article>"
    assert labeller.main_texts(pa.array(["", html])).to_pylist() == [
        "",
        " ".join(paragraphs),
    ]
