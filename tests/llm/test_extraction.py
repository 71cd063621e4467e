"""Tests for HTML block parsing, the CRF (against brute force) and extraction on held-out pages."""

import itertools
import random

import numpy as np
import pytest

from ledgerline.llm.crf import ChainLikelihood, ChainModel, fit_chain_model
from ledgerline.llm.extraction import extract_main_text, train_extractor
from ledgerline.llm.html_blocks import Page
from ledgerline.llm.html_features import block_features
from tests.llm.support import random_text, with_partitions
from tests.support import count_rows_by_value, make_df


def make_synthetic_page(seed: int, label_attr: str = "") -> tuple[str, str]:
    """Return (HTML, article text) in one of two layouts, with boilerplate in and around the article."""
    rng = random.Random(seed)
    texts = [random_text(seed * 100 + i, rng.randint(1, 60)) + "." for i in range(20)]
    main_attr, boilerplate_attr = (
        f'{label_attr}="{value}"' if label_attr else "" for value in "10"
    )
    blocks = texts[: rng.randint(2, 8)]
    body = [f"<h1>{blocks[0]}</h1>", *(f"<p>{text}" for text in blocks[1:])]
    body.insert(
        rng.randint(1, len(body)),
        f'<div class="ad" {boilerplate_attr}>{texts[10]}</div>',
    )
    article_tag, aside_tag = rng.choice(
        [("article", "aside"), ('div id="story"', 'div class="sidebar"')]
    )
    parts = [
        f"<{aside_tag}><p>{texts[11]}</p></{aside_tag.split()[0]}>",
        f"<{article_tag} {main_attr}>{''.join(body)}</{article_tag.split()[0]}>",
        f'<div id="comments"><p>{texts[12]}<p>{texts[13]}</div>',
        f"<footer>{texts[14]}</footer>",
    ]
    rng.shuffle(parts)
    return '<nav><a href="/">Home</a></nav>' + "".join(parts), "\n\n".join(blocks)


@pytest.fixture(scope="module")
def model(spark):
    pages = [(make_synthetic_page(seed, "data-main")[0],) for seed in range(60)] + [
        (None,)
    ]
    return train_extractor(with_partitions(make_df(spark, pages, "html string"), 2))


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<P>one<p>t<b>w</b>o &amp;\n &lt;b&gt;&nbsp;&#233;<div>x</div>y",
            ["one", "two & <b> é", "x", "y"],
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style>a<!-- <p> -->b',
            ["ab"],
        ),
        (
            '<a title="a > b" href=x>a</a> 1 < 2<br>next<br> <br>apart',
            ["a 1 < 2 next", "apart"],
        ),
        (
            "<ul><li>a<li>b</ul></div><table><tr><td>c<td>d</table>",
            ["a", "b", "c", "d"],
        ),
        (
            'a<span hidden>b</span><p style="display: none">c</p><svg/>d<script>e',
            ["a", "d"],
        ),
        ("<p>cut <a href='x", ["cut"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=[
        "implied ends",
        "unshown",
        "breaks",
        "lists",
        "hidden",
        "cut short",
        "huge reference",
    ],
)
def test_parses_html_into_leaf_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_features_include_ancestors_without_label_leakage():
    unlabelled, labelled = (
        block_features(Page(make_synthetic_page(1, attr)[0]))
        for attr in ("", "data-main")
    )
    assert unlabelled == labelled and {"ancestor=nav", "cue=menu"} <= set(unlabelled[0])


def test_viterbi_and_likelihood_match_brute_force():
    items = [["a"], ["a", "b"], ["c"], ["b"], []]
    true_labels = [True, False, False, True, True]
    likelihood = ChainLikelihood([(items, true_labels), ([], [])])
    for parameters in np.random.default_rng(0).normal(size=(20, 7)):
        transitions, weights = parameters[:4].reshape(2, 2), dict(
            zip("abc", parameters[4:])
        )
        scores = {
            labels: sum(
                weights[name] * label
                for item, label in zip(items, labels)
                for name in item
            )
            + sum(transitions[pair] for pair in itertools.pairwise(labels))
            for labels in itertools.product((0, 1), repeat=len(items))
        }
        assert tuple(ChainModel(weights, transitions.tolist()).decode(items)) == max(
            scores, key=scores.get
        )
        loss, gradient = likelihood.loss(parameters)
        assert loss == pytest.approx(
            np.logaddexp.reduce(list(scores.values())) - scores[tuple(true_labels)]
        )
        numerical_gradient = [
            (likelihood.loss(parameters + step)[0] - loss) / 1e-6
            for step in np.eye(7) * 1e-6
        ]
        assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_neighbours_determine_label_when_features_are_uninformative():
    chains = [
        ([["in"], ["?"], ["in"]], [True] * 3),
        ([["out"], ["?"], ["out"]], [False] * 3),
    ]
    crf = fit_chain_model(chains * 10)
    assert [crf.decode(items) for items, _ in chains] == [
        labels for _, labels in chains
    ]


def test_extracts_exact_article_text_from_held_out_pages(spark, model):
    pages_df = make_df(
        spark,
        [make_synthetic_page(seed) for seed in range(100, 140)],
        "html string, truth string",
    )
    assert (
        extract_main_text(with_partitions(pages_df, 2), model)
        .filter("text != truth")
        .isEmpty()
    )


def test_handles_edge_case_pages_conflicting_columns_and_empty_input(spark, model):
    html, article = make_synthetic_page(7)
    nested_html = html.replace("<h1>", "<div>" * 20_000 + "</div>" * 20_000 + "<h1>")
    long_html = "<article><h1>Title</h1>" + "<p>w1 w2 w3.</p>" * 20_000
    rows = [(1, None, "x"), (None, "", None), (3, html, "x"), (3, html, "x")]
    rows += [(4, nested_html, ""), (5, long_html, "")]
    pages_df = with_partitions(
        make_df(spark, rows, "page_id long, html string, text string"), 1
    )
    assert count_rows_by_value(
        extract_main_text(pages_df, model), "page_id", "text"
    ) == {
        (1, ""): 1,
        (None, ""): 1,
        (3, article): 2,
        (4, article): 1,
        (5, "Title" + "\n\nw1 w2 w3." * 20_000): 1,
    }
    assert extract_main_text(pages_df.limit(0), model).isEmpty()
    assert train_extractor(pages_df.limit(0)).decode([["bias"]]) == [False]
