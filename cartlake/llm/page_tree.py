"""Block-level trees of HTML pages, and templates that many pages of a site share."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

#: Elements that flow within a line of text; all others are blocks of their own.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is never read as text.
SKIPPED = frozenset("script style noscript template iframe object svg canvas audio video math select datalist head title".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag ends, and where the search for them stops.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Parts of a page that aren't its main text: by element, and by a word in an element's class, id or role.
ASIDE = frozenset("nav aside footer form button dialog menu".split())
ASIDE_WORDS = frozenset(
    "ad ads adbox advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice popup promo related reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar".split())
#: Words before the name of a part that say that something else has it, as in "with-sidebar".
ABOUT = frozenset("has no with without".split())
#: Containers that may hold the main text further inside.
CONTAINERS = frozenset("html body main div section center article table tbody tr td".split())
#: Most equal siblings in a row that are told apart by their place; a longer run is a list.
PLACES = 16
#: Levels of a tree; what lies deeper is read as part of the last one.
DEPTH = 120


@dataclass(eq=False)
class Node:
    """A block element: its texts and child blocks in page order. The label of a part beside the main text starts with "-"."""

    tag: str
    label: str
    items: list = field(default_factory=list)
    slot: Slot | None = None

    def blocks(self) -> list[str]:
        return [text for item in self.items if isinstance(item, str) and (text := " ".join(item.split()))]


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", "html")
        self.open: list[tuple[str, Node]] = [("html", self.root)]
        self.skipping: list[str] = []
        self.text: list[str] = []

    def flush(self) -> None:
        if self.text:
            self.open[-1][1].items.append("".join(self.text))
            self.text = []

    def pop(self, at: int) -> None:
        self.flush()
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if self.skipping == ["head"] and tag not in IN_HEAD:
            self.skipping = []
        if self.skipping:
            if tag == self.skipping[-1]:
                self.skipping.append(tag)
            return
        names = re.findall(r"[a-z]+", " ".join(value for name, value in attrs if value and name in ("class", "id", "role")).lower())
        aside = tag in ASIDE or tag not in ("body", "main", "article") and not ASIDE_WORDS.isdisjoint(names) and ABOUT.isdisjoint(names)
        if tag in ("html", "body") and any(t == tag for t, _ in self.open):
            return
        if tag in INLINE and not aside:
            if tag == "br":
                self.text.append("\n")
            return
        if tag in SKIPPED:
            self.skipping.append(tag)
            return
        if tag == "body":
            self.pop(1)
        elif tag in ENDS:
            ended, within = ENDS[tag]
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] in within:
                    break
                if self.open[at][0] in ended:
                    self.pop(at)
                    break
        elif tag not in INLINE and self.open[-1][0] == "p":  # a block ends a paragraph
            self.pop(len(self.open) - 1)
        self.flush()
        if tag in VOID:
            return
        node = self.open[-1][1]
        if len(self.open) < DEPTH:
            node = Node(tag, "-" * aside + " ".join([tag, *names[:2]]))
            self.open[-1][1].items.append(node)
        self.open.append((tag, node))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # as browsers read it

    def handle_endtag(self, tag):
        if self.skipping:
            if tag == self.skipping[-1]:
                self.skipping.pop()
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self.pop(at)
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data):
        if not self.skipping:
            self.text.append(data)


def parse_page(html: str) -> Node:
    """The page's tree of blocks. Broken markup gives what a browser would mostly show."""
    builder = _Builder()
    builder.feed(re.sub(r"<[A-Za-z/!?][^<>]*\Z", "", html))
    builder.close()
    builder.flush()
    return builder.root


@dataclass(eq=False)
class Slot:
    """A place in a template, aligned over pages.

    ``texts`` are the hashes of the block texts that every page has there, with their
    characters over all pages; ``pages`` the smallest hashes of the pages that have the
    place (a fixed number); ``chars`` the characters of all texts found there.
    """

    label: str
    texts: dict[int, int]
    pages: list[int]
    chars: int
    slots: list[Slot]
    nodes: list[Node] = field(default_factory=list)

    def packed(self) -> list:
        return [self.label, sorted(self.texts.items()), self.pages, self.chars, [s.packed() for s in self.slots]]

    @staticmethod
    def unpacked(value: list) -> Slot:
        return Slot(value[0], dict(value[1]), value[2], value[3], [Slot.unpacked(s) for s in value[4]])


def text_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text)


def page_template(root: Node) -> Slot:
    """The template of one page: equal blocks in a row, such as paragraphs, share a place."""
    everything: list[str] = []

    def fold(node: Node) -> Slot:
        texts = node.blocks()
        everything.extend(texts)
        folded = Slot(node.label, {}, [], sum(map(len, texts)), [], [node])
        for text in texts:
            folded.texts[key] = folded.texts.get(key := text_hash(text), 0) + len(text)
        run = 0
        for item in node.items:
            if isinstance(item, str):
                continue
            child = fold(item)
            last = folded.slots[-1] if folded.slots else None
            run = run + 1 if last and last.label == child.label else 0
            if run and (item.tag not in CONTAINERS or " " in item.label or run >= PLACES):
                folded.slots[-1] = _joined(last, child, same_page=True)
            else:
                folded.slots.append(child)
        return folded

    template = fold(root)
    page = text_hash("\n".join(everything))

    def seen(slot: Slot) -> None:
        slot.pages = [page]
        for s in slot.slots:
            seen(s)

    seen(template)
    return template


def _common(a: list[Slot], b: list[Slot]) -> tuple[list[list[int]], list[list[int]]]:
    """Most slots that two lists of trees have in common from each pair of places on, and for each pair of trees."""
    gain = [[_matching(x, y) for y in b] for x in a]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = max(best[i + 1][j], best[i][j + 1], gain[i][j] and best[i + 1][j + 1] + gain[i][j])
    return best, gain


def _matching(a: Slot, b: Slot) -> int:
    """Slots that two trees have in common, in the same order and below the same slots."""
    if a.label != b.label:
        return 0
    if [s.label for s in a.slots] == [s.label for s in b.slots]:
        return 1 + sum(map(_matching, a.slots, b.slots))
    return 1 + _common(a.slots, b.slots)[0][0][0]


def aligned(a: list[Slot], b: list[Slot]) -> list[tuple[Slot | None, Slot | None]]:
    """Simple tree matching: pair the slots of two lists, in order, so that most slots match."""
    if [s.label for s in a] == [s.label for s in b]:
        return list(zip(a, b))
    best, gain = _common(a, b)
    pairs, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and gain[i][j] and best[i][j] == best[i + 1][j + 1] + gain[i][j]:
            pairs.append((a[i], b[j]))
            i, j = i + 1, j + 1
        elif i < len(a) and (j == len(b) or best[i][j] == best[i + 1][j]):
            pairs.append((a[i], None))
            i += 1
        else:
            pairs.append((None, b[j]))
            j += 1
    return pairs


def _joined(a: Slot, b: Slot, same_page: bool, known_pages: int = 0) -> Slot:
    shared = a.texts.keys() | b.texts.keys() if same_page else a.texts.keys() & b.texts.keys()
    texts = {t: a.texts.get(t, 0) + b.texts.get(t, 0) for t in shared}
    pages = sorted({*a.pages, *b.pages})[:known_pages]
    slots = [x if y is None else y if x is None else _joined(x, y, same_page, known_pages) for x, y in aligned(a.slots, b.slots)]
    return Slot(a.label, texts, pages, a.chars + b.chars, slots, a.nodes + b.nodes if same_page else [])


def merged(a: Slot, b: Slot, known_pages: int) -> Slot:
    """The template of all pages of two templates."""
    return _joined(a, b, False, known_pages)


def place(page: Slot, template: Slot) -> None:
    """Align a page with its template: every node of the page gets its slot there."""
    for node in page.nodes:
        node.slot = template
    for x, y in aligned(page.slots, template.slots):
        if x and y:
            place(x, y)
