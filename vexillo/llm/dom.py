"""A page as a tree of blocks: elements that structure it, and the runs of text they hold."""

from __future__ import annotations

import re
from html.parser import HTMLParser

#: Elements whose content is never shown as text of the page.
HIDDEN = frozenset("head script style noscript template svg iframe object select textarea button datalist".split())
#: Elements that may stand in a page's head; any other ends it.
IN_HEAD = frozenset("html head title base basefont bgsound link meta noframes noscript script style template".split())
#: Elements that stand within a line of text; all others separate blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
#: Elements that end an open element of the same group, and where the search for one stops.
SIBLINGS = {
    **dict.fromkeys(("li",), (("li",), ("ul", "ol", "menu"))),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table"))),
    **dict.fromkeys(("tr",), (("tr",), ("table",))),
}
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page(HTMLParser):
    """Nodes of a page, parents before children: ``parent`` (index or -1), ``features`` and ``text`` (None for elements)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent: list[int] = [-1]
        self.features: list[set[str]] = [{"tag page"}]
        self.text: list[str | None] = [None]
        self._open: list[tuple[str, int]] = [("page", 0)]
        #: The hidden element that is open, if any, and all that is open in it.
        self._hidden: list[str] = []
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False
        self.feed(html)
        self.close()
        self._end_run()

    def _end_run(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            tag, node = self._open[-1]
            share = min(1.0, self._linked / len(text))
            end = "letter" if text[-1].isalnum() else text[-1] if text[-1] in ".!?:" else "other"
            words = min(text.count(" ") + 1, 255).bit_length()
            self._add(node, {f"words {words}", f"linked {round(4 * share)}", f"end {end}", f"in {tag}"}, text)
        self._pieces, self._linked = [], 0

    def _add(self, parent: int, features: set[str], text: str | None) -> None:
        self.parent.append(parent)
        self.features.append(features)
        self.text.append(text)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._hidden[:1] == ["head"] and (tag == "body" or (len(self._hidden) == 1 and tag not in IN_HEAD)):
            self._hidden.clear()
        if tag == "button" and tag in self._hidden:
            del self._hidden[self._hidden.index(tag) :]
        if self._hidden or tag in HIDDEN:
            if tag not in VOID:
                self._hidden.append(tag)
        elif tag in INLINE:
            self._in_link |= tag == "a"
        elif tag in VOID:
            if tag == "hr":
                self._end_run()
            self._pieces.append(" ")
        else:
            self._end_run()
            if self._open[-1][0] == "p":
                self._open.pop()
            ended, within = SIBLINGS.get(tag, ((), ()))
            for depth in range(len(self._open) - 1, 0, -1) if ended else ():
                if self._open[depth][0] in within:
                    break
                if self._open[depth][0] in ended:
                    del self._open[depth:]
                    break
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            features = {f"tag {tag}", *(f"name {n.lower()}" for n in NAME.findall(names))}
            self._add(self._open[-1][1], features, None)
            self._open.append((tag, len(self.parent) - 1))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash closes only drawings, what is in them, and elements that are empty anyway.
        if tag != "svg" and "svg" not in self._hidden:
            self.handle_starttag(tag, attrs)
        elif self._hidden == ["head"]:
            self._hidden.clear()

    def handle_endtag(self, tag: str) -> None:
        if tag in self._hidden:
            while self._hidden.pop() != tag:
                pass
            return
        if self._hidden and any(tag == t for t, _ in self._open[1:]):
            self._hidden.clear()  # what is hidden ends with the element around it
        if self._hidden:
            return
        if tag == "a":
            self._in_link = False
        elif tag not in INLINE and any(tag == t for t, _ in self._open[1:]):
            self._end_run()
            while self._open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._hidden == ["head"] and data.strip():
            self._hidden.clear()
        if not self._hidden:
            self._pieces.append(data)
            if self._in_link:
                self._linked += len(data)
