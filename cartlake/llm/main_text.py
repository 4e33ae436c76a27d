"""Extracting the main text of web pages by templates learned from each site."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.page_tree import CONTAINERS, Node, Slot, merged, page_template, parse_page, place, text_hash
from cartlake.llm.workspace import Workspace

#: Different pages that must share a text at one place before it counts as part of the template.
LEAST_PAGES = 8
#: Share of a site's text below a block that must lie in one of its blocks for the search to go on there.
MAIN_SHARE = 0.6
#: Templates of one site that a task merges before the last merge.
PARTS = 32
#: Sites whose templates a task holds at once.
HELD_SITES = 1_000
HEADINGS = ("h1", "h2")


def site_of(url: str) -> F.Column:
    """Host of a URL in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))


def site_templates(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """One template (JSON) for each site, merged from the trees of all its pages.

    ``pages`` has ``site`` and ``html``. Tasks merge the pages they read; what they found for
    a site is merged in ``PARTS`` groups and then as a whole, one template at a time, so a
    site may have any number of pages.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Slot] = {}

        def flush() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(known.keys(), pa.string()),
                                     pa.array([json.dumps(t.packed()) for t in known.values()], pa.string())], ["site", "template"])
            known.clear()
            return batch

        for batch in batches:
            for site, html in zip(batch.column("site").to_pylist(), batch.column("html")):
                one = page_template(parse_page(html.as_py() or ""))
                known[site] = merged(known[site], one, least_pages) if site in known else one
                if len(known) >= HELD_SITES:
                    yield flush()
        yield flush()

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        site, whole = None, None
        for batch in batches:
            for key, text in zip(batch.column("site").to_pylist(), batch.column("template")):
                one = Slot.unpacked(json.loads(text.as_py()))
                if key == site:
                    whole = merged(whole, one, least_pages)
                    continue
                if site is not None:
                    yield pa.record_batch([[site], [json.dumps(whole.packed())]], ["site", "template"])
                site, whole = key, one
        if site is not None:
            yield pa.record_batch([[site], [json.dumps(whole.packed())]], ["site", "template"])

    kind = "site string, template string"
    parts = pages.mapInArrow(found, kind).withColumn("part", F.pmod(F.xxhash64("template"), F.lit(PARTS)))
    parts = parts.repartition("site", "part").sortWithinPartitions("site", "part", "template").select("site", "template").mapInArrow(together, kind)
    return parts.repartition("site").sortWithinPartitions("site", "template").mapInArrow(together, kind)


def main_slot(template: Slot, least_pages: int = LEAST_PAGES) -> Slot:
    """The innermost container that holds most of the text which differs between a site's pages, headings included."""
    def size(slot: Slot) -> int:
        fixed = sum(slot.texts.values()) if len(slot.pages) >= least_pages else 0
        return slot.chars - fixed + sum(size(s) for s in slot.slots if not s.label.startswith("-"))

    slot = template
    while not slot.label.startswith("article"):
        inner = [(s.label.split(" ")[0], size(s), s) for s in slot.slots if not s.label.startswith("-")]
        named = [(n, s) for tag, n, s in inner if tag in ("article", "main") and n]
        boxes = named or [(n, s) for tag, n, s in inner if tag in CONTAINERS and n >= MAIN_SHARE * size(slot) and n]
        if not boxes or not named and any(tag in HEADINGS for tag, _, _ in inner):
            break
        slot = max(boxes, key=lambda b: b[0])[1]
    return slot


def main_text(page: Node, template: Slot, main: Slot, least_pages: int = LEAST_PAGES) -> str:
    """Texts of a page at the places below ``main`` that vary over its site's template, one block to a line."""
    place(page_template(page), template)
    lines: list[str] = []

    def read(node: Node, inside: bool) -> None:
        inside = inside or node.slot is main
        fixed = node.slot.texts if node.slot and len(node.slot.pages) >= least_pages else {}
        for item in node.items:
            if isinstance(item, Node):
                if not item.label.startswith("-") and (inside or item.tag != "header"):
                    read(item, inside)
            elif inside and (text := " ".join(item.split())) and not (fixed and text_hash(text) in fixed):
                lines.append(text)

    read(page, False)
    return "\n".join(lines)


def main_texts(pages: DataFrame, work: Workspace, least_pages: int = LEAST_PAGES, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """The main text of every whole page: its id, URL and ``text``.

    Pages of one host are aligned by simple tree matching. Texts that all pages have at the
    same place (at least ``least_pages`` different ones) are the site's template; the places
    that vary hold content. The main text is that of the container with most of it, without
    menus, forms, adverts, comments and other parts that their element or class names so.
    Blocks come in page order, one to a line, with white space as single spaces. Null and
    empty pages give an empty text. Pages without a host share a template. Other columns are
    ignored and rows that repeat an id are read each.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), site_of(url_col).alias("site"), F.col(html_col).alias("html"))
    templates = work.keep(site_templates(rows.select("site", "html"), least_pages))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[Slot, Slot]] = {}
        for batch in batches:
            texts = []
            for site, html, template in zip(batch.column("site").to_pylist(), batch.column("html"), batch.column("template")):
                if site not in known:
                    if len(known) >= HELD_SITES:
                        known.clear()
                    whole = Slot.unpacked(json.loads(template.as_py()))
                    known[site] = whole, main_slot(whole, least_pages)
                texts.append(main_text(parse_page(html.as_py() or ""), *known[site], least_pages))
            yield pa.record_batch([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    read = rows.join(templates, "site").select("id", "url", "site", "html", "template")
    return read.mapInArrow(run, f"id {kind}, url string, text string").withColumnsRenamed({"id": id_col, "url": url_col})
