"""Extract the main text of web pages with a tree-structured graphical model.

A page becomes a tree of its block elements. Each is either content or not. Its
tag, class names, amount of text and share of links speak for one or the other,
and so does what its parent and its children are. Messages passed from the leaves
to the root and back (sum-product) give each block the exact probability of being
content. The weights are learned from labelled pages with the same messages.

Blocks are joined in page order by a blank line; white space inside a block
becomes one space. Null and empty pages, and pages without content, give an empty
text. Unclosed and stray tags are accepted as browsers do. Repeated rows give the
same text.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.common import read_table
from shopsight.llm.page_examples import labelled_pages

# A quoted value starts after "="; what isn't closed goes on to the end of the page, so each part is read once.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)"""
                    r"""((?:=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?|[^>=])*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*=\s*("[^"]*"|'[^']*'|\S+)""")
NAMING = {"class", "id", "role"}
# Elements whose content is not text of the page.
HIDDEN = {"script", "style", "template", "noscript", "textarea", "select", "svg", "title", "iframe", "object", "head",
          "button", "label", "legend"}
RAW = {"script", "style", "textarea", "title", "iframe"}
RAW_END = {name: re.compile(f"</{name}(?=[\\s/>])", re.I) for name in RAW}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "html",
          "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
          "thead", "tr", "ul"}
ENDS_P = BLOCKS - {"body", "caption", "html", "tbody", "td", "tfoot", "th", "thead", "tr"}
# An opening tag ends an open element of these kinds, up to the nearest of the second set.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
TEXT_TAGS = {"<p>", "<li>", "<h1>", "<h2>", "<h3>", "<h4>", "<h5>", "<h6>", "<td>", "<tr>", "<dd>", "<dt>", "<pre>", "<blockquote>"}
FIELDS = {"input", "button", "select", "textarea"}
WEIGHTS = 1 << 14


@dataclass
class Page:
    """The blocks of a page: parents, features and the pieces of text in page order."""

    parents: list[int] = field(default_factory=list)
    names: list[list[str]] = field(default_factory=list)
    sizes: list[list[int]] = field(default_factory=list)  # characters, and those in links
    fields: list[int] = field(default_factory=list)  # form fields directly inside
    kept: list[int | None] = field(default_factory=list)  # the label of a labelled page
    texts: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str, labelled: bool = False) -> Page:
    """Read a page. With ``labelled``, its elements say in ``data-content`` whether they are content."""
    page = Page()
    stack: list[tuple[str, int]] = []  # open elements and the block each belongs to
    hidden = 0
    run: list[str] = []

    def add(tag: str, attributes: str) -> int:
        parent = stack[-1][1] if stack else -1
        found = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)}
        words = {w for k in NAMING & found.keys() for w in re.split(r"[\W_\d]+", found[k].lower()) if w}
        label = found.get("data-content") if labelled else None
        page.parents.append(parent)
        page.names.append([f"<{tag}>", *words])
        page.sizes.append([0, 0])
        page.fields.append(0)
        page.kept.append(int(label) if label else page.kept[parent] if parent >= 0 else None)
        return len(page.parents) - 1

    def flush() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            page.texts.append((stack[-1][1], text))

    def close(depth: int) -> None:
        nonlocal hidden
        while len(stack) > depth:
            if stack[-1][0] in BLOCKS:
                flush()
            hidden -= stack.pop()[0] in HIDDEN

    stack.append(("", add("page", "")))
    at = 0
    while tag := MARKUP.search(source, at):
        closing, name = tag[1], (tag[2] or "").lower()
        if not hidden and tag.start() > at:
            text = source[at:tag.start()]
            run.append(text)
            page.sizes[stack[-1][1]][0] += len(text.strip())
            if any(x[0] == "a" for x in stack[-4:]):
                page.sizes[stack[-1][1]][1] += len(text.strip())
        at = tag.end()
        if not name:
            continue
        if closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            if depth:
                close(depth)
            continue
        if name in ENDS_P or name in ENDS:
            ended, within = ENDS.get(name, ({"p"}, BLOCKS - {"p"}))
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in ended:
                    close(k)
                    break
                if stack[k][0] in within:
                    break
        page.fields[stack[-1][1]] += name in FIELDS
        if name in ("br", "hr"):
            run.append(" ")
        if name in VOID or tag[3].endswith("/") and name not in BLOCKS:
            continue
        if name in BLOCKS:
            flush()
            stack.append((name, add(name, tag[3])))
        else:
            stack.append((name, stack[-1][1]))
        hidden += name in HIDDEN
        if name in RAW:  # holds no markup but its own end
            end = RAW_END[name].search(source, at)
            at = end.start() if end else len(source)
    if not hidden:
        run.append(source[at:])
    close(1)
    flush()
    return page


def name_parts(names: list[str]) -> list[str]:
    """Names and, of longer ones, all runs of five letters: "commentlist" resembles "comments"."""
    return names + [f"~{n[k:k + 5]}" for n in names[1:] if len(n) > 5 for k in range(len(n) - 4)]


def features(page: Page) -> list[np.ndarray]:
    """Weight numbers of each block: its names, those of its parent, and signs that don't depend on names: its own
    text and links, those of all that it holds, its place in the page, and how often its like stands beside it."""
    count = len(page.parents)
    total = np.array(page.sizes, float).reshape(-1, 2)
    headed = np.array([names[0] == "<h1>" for names in page.names])
    for k in range(count - 1, 0, -1):  # children come after their parents
        total[page.parents[k]] += total[k]
        headed[page.parents[k]] |= headed[k]
    alike = Counter(zip(page.parents, map(tuple, page.names), strict=True))
    out = []
    for k, names in enumerate(page.names):
        (size, linked), (held, held_links) = page.sizes[k], total[k]
        parent = page.names[page.parents[k]][0] if page.parents[k] >= 0 else ""
        links = round(4 * held_links / held) if held else "none"
        told = [*name_parts(names), f"{parent}{names[0]}", f"size {min(size, 1000).bit_length()}",
                f"links {round(4 * linked / size) if size else 'none'}",
                f"holds {round(4 * held / max(total[0, 0], 1))} links {links}", f"{names[0]} links {links}",
                f"h1 {headed[k]} {names[0] in TEXT_TAGS}", f"fields {min(page.fields[k], 2)}",
                f"alike {min(alike[page.parents[k], tuple(names)], 4) if names[0] not in TEXT_TAGS else 'text'}"]
        out.append(np.fromiter((zlib.crc32(t.encode()) % WEIGHTS for t in told), np.int64, len(told)))
    return out


class Forest:
    """The trees of several pages, laid out for passing messages level by level."""

    def __init__(self, pages: list[Page]):
        starts = np.cumsum([0, *(len(p.parents) for p in pages)])
        self.starts = starts
        self.parents = np.concatenate([np.where(np.array(p.parents) < 0, -1, np.array(p.parents) + s)
                                       for p, s in zip(pages, starts[:-1], strict=True)])
        found = [f for p in pages for f in features(p)]
        self.ids = np.concatenate(found)
        self.owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
        depth = np.zeros(len(self.parents), int)
        for k, parent in enumerate(self.parents):  # parents come before their children
            depth[k] = depth[parent] + 1 if parent >= 0 else 0
        self.levels = [np.flatnonzero(depth == d) for d in range(1, depth.max() + 1)]

    def marginals(self, weights: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of content of each block; and of each pair of labels (parent, child)."""
        own = np.zeros((len(self.parents), 2))
        own[:, 1] = np.bincount(self.owner, weights[self.ids], len(self.parents))
        up, message = own.copy(), np.zeros_like(own)
        for level in reversed(self.levels):
            message[level] = np.logaddexp(*np.moveaxis(up[level][:, None, :] + pair, 2, 0))
            np.add.at(up, self.parents[level], message[level])
        belief, joint = up.copy(), np.zeros((len(own), 2, 2))
        for level in self.levels:
            outside = belief[self.parents[level]] - message[level]
            both = outside[:, :, None] + pair + up[level][:, None, :]
            belief[level] = np.logaddexp(both[:, 0], both[:, 1])
            joint[level] = np.exp(both - np.logaddexp.reduce(both, axis=(1, 2))[:, None, None])
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -50, 50))), joint


@dataclass
class PageModel:
    weights: np.ndarray
    pair: np.ndarray

    def texts(self, sources: list[str | None]) -> list[str]:
        """The main text of each page."""
        if not sources:
            return []
        pages = [parse(s or "") for s in sources]
        forest = Forest(pages)
        content = forest.marginals(self.weights, self.pair)[0] >= 0.5
        return ["\n\n".join(text for k, text in page.texts if content[start + k])
                for page, start in zip(pages, forest.starts[:-1], strict=True)]

    def extractor(self, spark: SparkSession):
        """A column function: html -> main text."""
        shared = spark.sparkContext.broadcast(self)  # WEIGHTS numbers

        @F.pandas_udf("string")
        def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for sources in batches:
                out = []
                for start in range(0, len(sources), 200):
                    out += shared.value.texts(list(sources[start:start + 200]))
                yield pd.Series(out, dtype=object)

        return extract


def train(sources: list[str], rounds: int = 300, rate: float = 0.3, decay: float = 1e-3) -> PageModel:
    """Fit the weights to pages whose elements say in ``data-content`` whether they and what they
    hold is content (1) or not (0), by gradient ascent on the likelihood of all labels (Adagrad)."""
    pages = [parse(s, labelled=True) for s in sources]
    forest = Forest(pages)
    labels = np.array([k or 0 for p in pages for k in p.kept])
    weights, pair = np.zeros(WEIGHTS), np.zeros((2, 2))
    steps = [np.full_like(weights, 1e-6), np.full_like(pair, 1e-6)]
    child = np.flatnonzero(forest.parents >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[forest.parents[child]], labels[child]), 1)
    for _ in range(rounds):
        content, joint = forest.marginals(weights, pair)
        gradients = (np.bincount(forest.ids, (labels - content)[forest.owner], WEIGHTS) / len(pages) - decay * weights,
                     (seen - joint.sum(axis=0)) / len(pages) - decay * pair)
        for value, gradient, total in zip((weights, pair), gradients, steps, strict=True):
            total += gradient**2
            value += rate * gradient / np.sqrt(total)
    return PageModel(weights, pair)


def run_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every stored page."""
    extract = train(labelled_pages()).extractor(spark)
    found = read_table(spark, sf_dir, "pages").select("page_id", "url", extract("html").alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
