"""Main text of web pages, by a probabilistic model over the tree of a page's blocks.

Every node is either content or not. What a node looks like is evidence about
itself, and the nature of its parent and children is evidence through the
links of the tree. Sum-product messages, first up from the leaves and then
down from the root, combine all of it into each node's exact probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vexillo.llm.dom import Page

#: Most labelled pages that a model is trained on.
MAX_PAGES = 10_000


def _passed_on(odds: float, a: float, b: float, c: float, d: float) -> float:
    """The logarithm of (a x + b) / (c x + d), where x has the logarithm ``odds``, for any size of x."""
    if odds > 0:
        x = math.exp(-odds)
        return math.log((a + b * x) / (c + d * x))
    x = math.exp(odds)
    return math.log((a * x + b) / (c * x + d))


class Model(NamedTuple):
    """Odds for content of each feature, and the chance of a content child by whether its parent is content."""

    odds: dict[str, float]
    child_of_other: float
    child_of_content: float

    def content(self, page: Page) -> list[float]:
        """The probability of every node to be content.

        Evidence adds up as logarithms of odds, so neither the number of a
        node's children nor their order matters.
        """
        parents, n = page.parent, len(page.parent)
        a, b = self.child_of_other, self.child_of_content
        belief = [sum(math.log(self.odds.get(feature, 1.0)) for feature in features) for features in page.features]
        upward = [0.0] * n
        for i in range(n - 1, 0, -1):  # children come after their parents
            upward[i] = _passed_on(belief[i], b, 1 - b, a, 1 - a)
            belief[parents[i]] += upward[i]
        for i in range(1, n):
            belief[i] += _passed_on(belief[parents[i]] - upward[i], b, a, 1 - b, 1 - a)
        return [1 / (1 + math.exp(min(-odds, 700.0))) for odds in belief]


def _labels(page: Page, blocks: set[str]) -> list[bool]:
    """Text is content if it is a block of the main text; an element is, if most of the text in it is."""
    content = [0] * len(page.parent)
    other = [0] * len(page.parent)
    for i in range(len(page.parent) - 1, 0, -1):
        if page.text[i] is not None:
            content[i], other[i] = (1, 0) if page.text[i] in blocks else (0, 1)
        content[page.parent[i]] += content[i]
        other[page.parent[i]] += other[i]
    return [c > o for c, o in zip(content, other, strict=True)]


def train(labelled: DataFrame, html: str = "html", text: str = "text", max_pages: int = MAX_PAGES) -> Model:
    """Fits a model to pages whose main ``text`` is known, its blocks separated by blank lines.

    Of more than ``max_pages`` pages, those of smallest hash are used. Features
    are counted on the executors; the model holds one number for each.
    """
    sample = labelled.select(F.col(html).alias("html"), F.col(text).alias("text")).where("html IS NOT NULL AND text IS NOT NULL")
    sample = sample.orderBy(F.xxhash64("html"), "html").limit(max_pages)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for source, known in zip(batch["html"], batch["text"], strict=True):
                page = Page(source)
                labels = _labels(page, {" ".join(block.split()) for block in known.split("\n\n")})
                for i in range(1, len(labels)):
                    seen["child of content" if labels[page.parent[i]] else "child of other", labels[i]] += 1
                    seen.update((feature, labels[i]) for feature in page.features[i])
        yield pd.DataFrame([(f, c, n) for (f, c), n in seen.items()], columns=["feature", "content", "n"])

    counts: dict[str, list[int]] = {}
    rows = sample.mapInPandas(count, "feature string, content boolean, n long").groupBy("feature", "content").agg(F.sum("n").alias("n"))
    for row in rows.collect():
        counts.setdefault(row["feature"], [0, 0])[row["content"]] = row["n"]
    links = {p: counts.pop(p, [0, 0]) for p in ("child of other", "child of content")}
    other, content = (sum(side) + 1 for side in zip([0, 0], *links.values(), strict=True))
    return Model(
        {f: ((c + 0.5) / content) / ((o + 0.5) / other) for f, (o, c) in counts.items()},
        *((c + 1) / (o + c + 2) for o, c in links.values()),
    )


def main_text(html: str | None, model: Model) -> str:
    """The content blocks of a page in page order, separated by blank lines."""
    page = Page(html or "")
    likely = model.content(page)
    return "\n\n".join(text for text, p in zip(page.text, likely, strict=True) if text is not None and p > 0.5)


def with_main_text(pages: DataFrame, model: Model, html: str = "html", out: str = "text") -> DataFrame:
    """Adds ``out``: the main text of every page, from its whole HTML.

    White space within a block becomes one space. A null or empty page, and
    one without content, gives an empty text. Other columns are kept; one
    already called ``out`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = Model(*shared.value)
        for sources in batches:
            yield pd.Series([main_text(source, fitted) for source in sources], dtype="object")

    return pages.withColumn(out, extract(F.col(html)))
