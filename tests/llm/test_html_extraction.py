"""Main-text extraction: held-out accuracy on made-up pages, and odd pages."""

from __future__ import annotations

import random
from itertools import product
from types import SimpleNamespace

import pytest

from tests.llm.test_corpus_operators import sentences, words
from vexillo.llm import html_extraction
from vexillo.llm.dom import Page


def page(seed: int) -> tuple[str, str]:
    """An invented page and its main text."""
    r = random.Random(seed)
    blocks = [sentences(r, r.randint(1, 4)) for _ in range(r.randint(2, 6))]
    menu = "".join(f"<li><a href=/>{w}</a>" for w in words(r, 6))
    body = "".join(f"<p>{b}" for b in blocks)
    box = r.choice(["article", 'div class="content"'])
    advert = f'<div class="ad">{sentences(r, 2)}</div>'
    return (
        f"<html><head><title>t</title></head><body><nav><ul>{menu}</ul></nav>{advert}<{box}>{body}</{box.split()[0]}>"
        f"<script>'</p>'</script><footer>&copy; {sentences(r, 1)}</footer></body></html>",
        "\n\n".join(blocks),
    )


def test_held_out_pages_and_odd_ones(spark):
    model = html_extraction.train(spark.createDataFrame([page(i) for i in range(80)], "html string, text string"))
    held_out = [page(i) for i in range(1000, 1060)]
    odd = [None, "", "plain", "<p", "<li>" * 50 + "</ul></table>"]
    rows = [(i, h, "mine") for i, h in enumerate([h for h, _ in held_out] + odd)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r["page_id"]: r["text"] for r in html_extraction.with_main_text(pages, model).collect()}
    assert sum(got[i] == text for i, (_, text) in enumerate(held_out)) >= 57
    assert len(got) == len(rows) and got[60] == got[61] == ""
    assert html_extraction.with_main_text(pages.limit(0), model).count() == 0


def test_probabilities_equal_enumerating_all_labellings():
    r = random.Random(12)
    for _ in range(30):
        n = r.randint(1, 9)
        parents = [-1, *(r.randrange(i) for i in range(1, n))]
        model = html_extraction.Model({f"f{i}": 10 ** r.uniform(-3, 3) for i in range(5)}, r.uniform(0.01, 0.5), r.uniform(0.5, 0.99))
        features = [{f"f{r.randrange(6)}", f"f{r.randrange(6)}"} for _ in range(n)]
        total, content = 0.0, [0.0] * n
        for labels in product([0, 1], repeat=n):
            weight = 1.0
            for i, label in enumerate(labels):
                for feature in features[i] if label else ():
                    weight *= model.odds.get(feature, 1.0)
                if i:
                    chance = model.child_of_content if labels[parents[i]] else model.child_of_other
                    weight *= chance if label else 1 - chance
            total += weight
            content = [c + weight * label for c, label in zip(content, labels)]
        got = model.content(SimpleNamespace(parent=parents, features=features))
        assert got == pytest.approx([c / total for c in content])


def test_many_children_count_alike_in_any_order():
    model = html_extraction.Model({"good": 30.0, "bad": 1 / 40}, 0.03, 0.95)
    children = [{"good"}] * 600 + [{"bad"}] * 400
    first = model.content(SimpleNamespace(parent=[-1, *[0] * 1000], features=[set(), *children]))
    last = model.content(SimpleNamespace(parent=[-1, *[0] * 1000], features=[set(), *children[::-1]]))
    assert first == pytest.approx([last[0], *last[:0:-1]]) and first[0] > 0.99 and first[1] > 0.99


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<html><head><title>t</title><body><p>one<p>two</body></html>", ["one", "two"]),
        ("<head><title>t</title><meta name=a><style>b</style><p>one</p>two", ["one", "two"]),
        ("<head><title>t</title>one", ["one"]),
        ("<head><noscript><img src=a>b</noscript><title>t</title></head><p>one", ["one"]),
        ("<p>one<svg/> two</p><p>three</p>", ["one two", "three"]),
        ("<svg><path/><g><svg></svg>a</g></svg><p>one", ["one"]),
        ("<div><button>a</div><p>one</p>", ["one"]),
        ("<div><button><div>a</div>b</button>one</div>", ["one"]),
        ("<div><button>a<button>b</button>one</div>", ["one"]),
        ("<ul><li><select><option>a<option>b</ul><p>one", ["one"]),
    ],
)
def test_hidden_elements_end_where_they_should(html, texts):
    assert [text for text in Page(html).text if text is not None] == texts
