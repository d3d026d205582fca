"""Main text of web pages by host consensus.

Pages of one host share a layout. Each page scores its containers by the running text they
hold; the scores are votes for the container's path (tags and classes, without numbers),
summed per host in Spark; each page is then read again at its host's winning path, widened
to the whole article with its headline, lead and sections.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import stored

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CONTAINERS = set("html body main article section div td th table ul ol dl blockquote nav header footer aside form figure".split())
INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
BOILERPLATE_TAGS = set("nav footer aside header menu dialog button select head".split())
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|nav\w*|newsletter"
    r"|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I,
)


# Class tokens that say what a page has or lacks, not what the container is.
MODIFIERS = re.compile(r"(?:^|(?<=\s))(?:has|with|no|without|is|hide|show)[_-]\S*", re.I)
DISCUSSION = re.compile(r"comment|disqus|replies", re.I)
# What a boilerplate word may be joined with inside an article and still mean boilerplate: ``ad-box``
# or ``related-posts``, but not ``related-work``.
COMPANIONS = set(
    "area article articles bar block bottom box button buttons container content entry form group icons inner items left link"
    " links list page panel post posts right section signup site slot stories top unit wrap wrapper".split()
)


def means_boilerplate(label: str, in_article: bool) -> bool:
    """Whether a container's class, id or role names boilerplate. A header inside an article is part of it."""
    if not in_article:
        return bool(BOILERPLATE_NAMES.search(label))
    for name in label.lower().split():
        parts = [p for p in re.split(r"[\W\d_]+", name) if p]
        words = [p for p in parts if BOILERPLATE_NAMES.fullmatch(p) and p not in ("header", "masthead")]
        if words and all(p in words or p in COMPANIONS for p in parts):
            return True
    return False


class Container(NamedTuple):
    parent: int
    tag: str
    path: str
    label: str
    aside: bool  # by its tag
    named: bool  # like boilerplate


def blocks(page: str) -> list[tuple[str, str, int]]:
    """Path of container, text and length of link text for each stretch of text between block tags.

    Text in menus, notices and other boilerplate is left out.
    """
    tree = [Container(0, "", "", "", False, False)]
    stack = [0]
    stretches: list[tuple[int, str, int]] = []
    words: list[str] = []
    titled: set[int] = set()  # containers around a headline, a main element or an article
    linked, in_link, at = 0, False, 0
    for m in MARKUP.finditer(page):
        text = page[at : m.start()]
        at = m.end()
        if text:
            words.append(text)
            linked += len(text) if in_link else 0
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            in_link = tag == "a" and not m[2] if tag == "a" else in_link
            continue
        if words:
            stretches.append((stack[-1], "".join(words), linked))
            words, linked = [], 0
        if tag == "h1":
            titled.add(stack[-1])
        if tag not in CONTAINERS and tag not in BOILERPLATE_TAGS:
            continue
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if tree[stack[i]].tag == tag:
                    del stack[i:]
                    break
        else:
            given = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(m[4] or "")}
            label = MODIFIERS.sub("", " ".join(given.values()))
            in_article = any(tree[i].tag in ("article", "main") for i in stack)
            # A form may be a wrapper around the whole page, so it counts like a name.
            named = tag == "form" or means_boilerplate(label, in_article)
            if tag == "main" or tag == "article" and not named:
                titled.add(stack[-1])
            aside = tag in BOILERPLATE_TAGS and not (tag == "header" and in_article)
            step = tag + "".join(f".{x}" for x in sorted(re.sub(r"\d+", "", given.get("class", "")).split()))
            tree.append(Container(stack[-1], tag, f"{tree[stack[-1]].path}/{step}", label, aside, named and tag not in ("html", "body", "article", "main")))
            stack.append(len(tree) - 1)
    words.append(re.sub(r"<[a-zA-Z/!?][^>]*\Z", "", page[at:]))
    stretches.append((stack[-1], "".join(words), linked))
    left_out = boilerplate(tree, stretches, titled)
    return [(tree[i].path, text, n) for i, text, n in stretches if text and not left_out[i]]


def boilerplate(tree: list[Container], stretches: list[tuple[int, str, int]], titled: set[int]) -> list[bool]:
    """Which containers are boilerplate, by their tag or name or by one around them.

    A name does not count on the container of most of the page's running text, such as a wrapper
    called ``header-layout``. A discussion, or a plain ``ad``, must also hold a headline, a main
    element or an article for that: on a short page it can be longer than the article.
    """
    running = [0] * len(tree)
    for i, text, linked in stretches:
        running[i] += max(0, len(text.strip()) - 2 * linked)
    holds = [i in titled for i in range(len(tree))]
    for i in range(len(tree) - 1, 0, -1):
        if tree[i].aside:
            running[i], holds[i] = 0, False
        running[tree[i].parent] += running[i]
        holds[tree[i].parent] |= holds[i]
    out = [False]
    for i, c in enumerate(tree[1:], 1):
        plain = DISCUSSION.search(c.label) or any(map(BOILERPLATE_NAMES.fullmatch, c.label.split()))
        whole = 2 * running[i] > running[0] and (holds[i] or not plain)
        out.append(out[c.parent] or c.aside or c.named and not whole)
    return out


def score_containers(page: str) -> dict[str, float]:
    """Points for each container path: its own running text, and half of its children's."""
    points: dict[str, float] = {}
    for path, text, linked in blocks(page):
        worth = max(0, len(text.strip()) - 2 * linked)
        if worth:
            points[path] = points.get(path, 0) + worth
            above = path.rpartition("/")[0]
            points[above] = points.get(above, 0) + worth / 2
    return points


def whole_article(found: list[tuple[str, str, int]], path: str) -> str:
    """The nearest article or main element around ``path``; without one, the widest container that
    adds running text and not mostly links."""
    steps = path.split("/")
    for n in range(len(steps), 1, -1):
        if steps[n - 1].partition(".")[0] in ("article", "main"):
            return "/".join(steps[:n])
    for n in range(len(steps) - 1, 1, -1):
        wider = "/".join(steps[:n])
        added = [(len(t.strip()), linked) for q, t, linked in found if is_below(q, wider) and not is_below(q, path)]
        if 2 * sum(linked for _, linked in added) > sum(size for size, _ in added):
            break
        path = wider
    return path


def is_below(path: str, top: str) -> bool:
    return path == top or path.startswith(f"{top}/")


def text_at(page: str, path: str | None) -> str:
    """Text of the article around ``path``; where the page has none there, around its own best container."""
    found = blocks(page)
    below = lambda p: [t for q, t, _ in found if is_below(q, p)]
    if path is None or not any(t.strip() for t in below(path)):
        points = score_containers(page)
        path = max(sorted(points), key=points.get) if points else path
    chosen = below(whole_article(found, path)) if path is not None else []
    return " ".join(w for t in chosen for w in html.unescape(t).split())


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``main_text`` for every row; null or empty html gives empty text.

    Pages without a readable host vote and read together under the empty host. Votes are summed
    before they are shuffled, so a host with a third of all pages costs one row a task.
    """
    pages = pages.drop("main_text", "_host", "_path")
    hosted = pages.withColumn("_host", F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit("")))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points: dict[tuple[str, str], float] = {}
            for host, page in zip(*[c.to_pylist() for c in batch.columns]):
                for path, worth in score_containers(page or "").items():
                    points[host, path] = points.get((host, path), 0) + worth
            rows = [(h, p, w) for (h, p), w in points.items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.string(), pa.float64()))], ["_host", "_path", "points"])

    votes = hosted.select("_host", "html").mapInArrow(vote, "_host string, _path string, points double")
    winners = votes.groupBy("_host", "_path").agg(F.sum("points").alias("p")).groupBy("_host").agg(F.max_by("_path", F.struct("p", "_path")).alias("_path"))
    joined = hosted.join(stored(winners, "host-paths"), "_host", "left").select(*[F.col(f"`{c}`") for c in pages.columns], F.col("html").alias("_html"), "_path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_at(h or "", p) for h, p in zip(batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string())], [*batch.schema.names[:-2], "main_text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema)
    return joined.mapInArrow(read, f"{schema}, main_text string")
