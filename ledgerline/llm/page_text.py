"""Main text of web pages, without what their site repeats.

Pages are parsed into text blocks and the element subtrees that hold them.
Elements that say what they are (menus, forms, adverts, comments, ...) go at
once.  Of the rest, the hash of every container's subtree is counted per host
in Spark; subtrees that recur on many different pages of a host, and on a fair
share of them, are its template and are deleted too.  Near-equal pages count as
one, as versions of an article share its sections.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.near_duplicates import group_near_duplicates
from ledgerline.session import new_work_dir

# Different pages of a host that must share a subtree to make it a template: so
# many, and this share of the host's pages.
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.1
# Parts a host's pages are dealt to.
SHARES = 64

DROPPED = set("head script style noscript template nav footer aside form button select textarea "
              "iframe object svg canvas dialog menu audio video".split())
BLOCKS = set("address article aside blockquote body center dd details div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section "
             "summary table tbody tfoot thead tr ul".split())
CONTAINERS = set("div section ul ol dl table figure header details center fieldset".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
CELLS = {"td", "th"}
# Words in class, id or role that mark an element as no part of the article.
MARKS = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisements?|adsense|sponsor(?:ed)?|promo|banner|cookies?|consent|"
    r"gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|paywall|sidebar|menu|navbar|nav|"
    r"navigation|breadcrumbs?|footer|masthead|comments?|disqus|respond|replies|related|recommended|share|"
    r"sharing|social|widgets?|toolbar|pagination|pager|login|signup|search|contentinfo|complementary|"
    r"skip|copyright)(?:[^a-z]|$)")
# Class names that say something about an element rather than what it is.
STATES = re.compile(r"(?<!\S)(?:has|no|not|with|without|is|hide)-\S+|"
                    r"(?<!\S)(?!related|recommended|sponsor|promo|comment|ad)\S*-(?:article|story|main)(?!\S)")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# A form that opens before the article's first heading or part and closes after.
WRAPPING_FORM = re.compile(r"<form\b(?:(?!</?form\b).)*?<(?:article|main|h1)\b", re.I | re.S)
FORM_TAG = re.compile(r"</?form\b[^>]*>", re.I)


class Subtree(NamedTuple):
    """A container: its hash, and the blocks it spans."""
    digest: int
    first: int
    end: int


class _Reader(HTMLParser):
    """Collects text blocks with the region each lies in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, str, int]] = []  # tag, dropped, region, first block
        self.text: list[str] = []
        self.blocks: list[tuple[str, str]] = []
        self.subtrees: list[Subtree] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.blocks.append((text, self.open[-1][2] if self.open else ""))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            # An open paragraph ends where another block begins.
            if any(t == "p" for t, *_ in self.open[-8:]) and "p" in (t for t, *_ in self.open):
                self.handle_endtag("p")
            self.end_block()
        elif tag == "br" or tag in CELLS:
            self.text.append(" ")
        if tag in EMPTY:
            return
        _, dropped, region, _ = self.open[-1] if self.open else ("", False, "", 0)
        if not dropped and tag not in ("html", "body", "article", "main") or region == "article":
            values = {k: v or "" for k, v in attrs}
            named = " ".join(values.get(k, "") for k in ("class", "id", "role"))
            named = STATES.sub("", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", named).lower())
            dropped = (dropped or tag in DROPPED or (tag == "header" and region != "article")
                       or "hidden" in values or values.get("aria-hidden") == "true"
                       or bool(named.strip() and MARKS.search(named))
                       or bool(HIDDEN.search(values.get("style", ""))))
        if not dropped and tag in ("article", "main") and region != "article":
            region = tag
        self.open.append((tag, dropped, region, len(self.blocks)))

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is None:
            return
        while len(self.open) > at:
            name, dropped, _, first = self.open[-1]
            if name in BLOCKS:
                self.end_block()
            self.open.pop()
            if name in CONTAINERS and not dropped and len(self.blocks) > first:
                held = "\n".join(text for text, _ in self.blocks[first:])
                digest = blake2b(f"{name}\n{held}".encode("utf-8", "replace"), digest_size=8).digest()
                self.subtrees.append(Subtree(int.from_bytes(digest, "big", signed=True),
                                             first, len(self.blocks)))

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def read_page(html: str) -> tuple[list[str], list[Subtree]]:
    """The text blocks of a page's article (or its main part, or its body) and
    the container subtrees among them, small ones only: a subtree with half of
    the text is the article itself.

    A form around the article is the page's own and not dropped.  An article or
    main part with less than a quarter of the text is a teaser: then the rest
    counts as well."""
    if WRAPPING_FORM.search(html):
        html = FORM_TAG.sub("", html)
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    while reader.open:
        reader.handle_endtag(reader.open[-1][0])
    lengths = Counter()
    for text, region in reader.blocks:
        lengths[region] += len(text)
    kept = next((r for r in ("article", "main") if lengths[r] * 4 >= lengths.total() > 0), None)
    at = [i for i, (_, region) in enumerate(reader.blocks) if kept in (None, region)]
    place = {old: new for new, old in enumerate(at)}
    blocks = [reader.blocks[i][0] for i in at]
    half = sum(map(len, blocks)) / 2
    subtrees = []
    for digest, first, end in reader.subtrees:
        inside = [place[i] for i in range(first, end) if i in place]
        if inside and sum(len(blocks[i]) for i in inside) < half:
            subtrees.append(Subtree(digest, inside[0], inside[-1] + 1))
    return blocks, subtrees


def extract_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES,
                 template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``, blocks
    joined by line breaks; one row per input row.

    A null or empty page has an empty text.  Pages without a host share one.
    Copies of a page, edited or not, count once when templates are sought.  Every
    page is parsed once; its blocks are kept, and only hosts with templates have
    some of them removed."""
    spark = pages.sparkSession
    types = pages.select("page_id", "url").schema
    sited = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                         F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1)),
                                    F.lit("")).alias("host"))

    def parsed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [read_page(html) for html in frame["html"]]
            yield frame.drop(columns="html").assign(
                body=[hash_text("\n".join(blocks)) for blocks, _ in found], blocks=[blocks for blocks, _ in found],
                **{f: [[getattr(s, f) for s in subtrees] for _, subtrees in found] for f in Subtree._fields})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in types)
    work = new_work_dir(spark, "page-text")
    (sited.select("page_id", "url", "host", "html")
          .mapInPandas(parsed, f"{schema}, host string, body long, blocks array<string>, "
                               "digest array<long>, first array<int>, end array<int>")
          .write.parquet(f"{work}/pages"))
    read = spark.read.parquet(f"{work}/pages")
    # Only hosts with a subtree on several pages need their pages compared.
    held = read.select("host", "body", F.explode("digest").alias("digest")).distinct()
    held.groupBy("host", "digest").count().where(F.col("count") >= template_pages).write.parquet(f"{work}/often")
    often = spark.read.parquet(f"{work}/often")
    text = F.array_join("blocks", "\n").alias("text")
    if often.isEmpty():
        return read.select("page_id", "url", text)
    asked = read.join(often.select("host").distinct(), "host", "left_semi")
    bodies = asked.select(F.col("body").alias("doc_id"), text).groupBy("doc_id").agg(F.min("text").alias("text"))
    groups = group_near_duplicates(bodies).select(F.col("doc_id").alias("body"), "component_id")
    sizes = asked.select("host", "body").join(groups, "body").groupBy("host").agg(
        F.count_distinct("component_id").alias("n_pages"))
    (held.join(often.drop("count"), ["host", "digest"]).join(groups, "body")
         .groupBy("host", "digest").agg(F.count_distinct("component_id").alias("n"))
         .join(sizes, "host")
         .where((F.col("n") >= template_pages) & (F.col("n") >= F.col("n_pages") * template_share))
         .groupBy("host").agg(F.collect_list("digest").alias("templates"))
         # Pages of one host are dealt to many tasks, each with a copy of its templates.
         .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
         .write.parquet(f"{work}/templates"))
    templates = spark.read.parquet(f"{work}/templates")
    shared = read.withColumn("share", F.pmod(F.col("body"), F.lit(SHARES)).cast("int"))
    gone = F.filter(F.arrays_zip("digest", "first", "end"), lambda s: F.array_contains("templates", s["digest"]))
    left = F.filter("blocks", lambda b, i: ~F.exists("gone", lambda s: (i >= s["first"]) & (i < s["end"])))
    return (shared.join(templates, ["host", "share"], "left")
                  .withColumn("gone", F.coalesce(gone, F.array().cast("array<struct<digest:long,first:int,end:int>>")))
                  .select("page_id", "url", F.array_join(left, "\n").alias("text")))


def hash_text(text: str) -> int:
    """A 64-bit hash that is the same in every process."""
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
