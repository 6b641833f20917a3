"""schema.org microdata items of one HTML page.

A small per-page helper run inside Spark tasks (see
``fleetledger.plans.listings``). It uses the standard library's tolerant
``html.parser``: ``meta`` tags may be unclosed or self-closed, and attribute
values arrive with entities decoded. Only ``span`` nesting is tracked, so
stray or unclosed tags of other kinds do not shift item boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from html.parser import HTMLParser


class _ItemParser(HTMLParser):
    def __init__(self, item_type: str, props: Sequence[str], tag: str):
        super().__init__(convert_charrefs=True)
        self.item_type = item_type
        self.props = {p: i for i, p in enumerate(props)}
        self.tag = tag
        self.items: list[list[str | None]] = []
        self.seen: set[tuple[int, int]] = set()
        # One entry per open item tag: the index of its item, or None for a tag that starts no item.
        self.open: list[int | None] = []

    def handle_starttag(self, tag, attrs):
        if tag == self.tag:
            a = dict(attrs)
            if a.get("itemtype") == self.item_type:
                self.items.append([None] * len(self.props))
                self.open.append(len(self.items) - 1)
            else:
                self.open.append(None)
        elif tag == "meta" and self.open:
            a = dict(attrs)
            slot = self.props.get(a.get("itemprop"))
            if slot is None:
                return
            for item in self.open:
                if item is not None and (item, slot) not in self.seen:
                    self.seen.add((item, slot))
                    self.items[item][slot] = a.get("content")

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag == self.tag:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == self.tag and self.open:
            self.open.pop()


def extract_items(html: str | None, item_type: str, props: Sequence[str], tag: str = "span") -> list[list[str | None]]:
    """The items of ``item_type`` in ``html``, in document order.

    Each item is one value per name in ``props``: the ``content`` of the first
    ``meta`` inside the item tag, nested items included, whose ``itemprop`` is
    that name; NULL when there is none. Only ``tag`` elements whose
    ``itemtype`` equals ``item_type`` exactly start an item.
    """
    if html is None:
        return []
    p = _ItemParser(item_type, props, tag)
    p.feed(html)
    p.close()
    return p.items
