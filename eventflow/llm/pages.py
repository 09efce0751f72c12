"""Main text of web pages by a conditional random field over their blocks.

A page is cut into leaf blocks, the runs of text between block-level tags.  A
linear-chain conditional random field labels them as article or surroundings,
from the tags around a block, their class and id words, and the shape of its
text.  It is trained on labelled pages and decoded by Viterbi.  Some of those are
pages at hand that mark their article with a tag of that name.  The tag tells the
labels and is then hidden in two pages of three, so that the model also knows articles
in pages without it.
"""

from __future__ import annotations

import html as references
import random
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.common import broadcast_value, slices, whole_text
from eventflow.sources.tables import read_table

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)""",
    re.I | re.S)
NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_WORD = re.compile(r"[a-z]+")
BLANK = re.compile(r"\s+")

#: Tags that stand inside a line of text and do not end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that end an open one of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())


def leaf_blocks(html: str) -> list[tuple[str, set[str]]]:
    """Text and features of each block of a page, in page order."""
    blocks, parts, linked, at = [], [], 0, 0
    # The open tags, each with its features, and how many of them there are of each kind and with each feature.
    open_tags, opened, around = [], Counter(), Counter()

    def close():
        nonlocal linked
        text = BLANK.sub(" ", references.unescape("".join(parts))).strip()
        if text:
            blocks.append((text, _features(text, around, linked / len(text))))
        parts.clear()
        linked = 0

    def read(text):
        nonlocal linked
        parts.append(text)
        if opened["a"]:
            linked += len(text)

    def leave():
        tag, features = open_tags.pop()
        opened[tag] -= 1
        around.subtract(features)
        for feature in features:
            if not around[feature]:
                del around[feature]

    for found in TOKEN.finditer(html):
        if found.start() > at:
            read(html[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
        else:
            close()
        if found["end"]:
            before = opened[tag]
            while before and opened[tag] == before:
                leave()
        elif tag not in VOID:
            if tag not in INLINE:
                while open_tags and (open_tags[-1][0] in INLINE or open_tags[-1][0] == tag and tag in SELF_CLOSING):
                    leave()
            names = " ".join(a or b or c for a, b, c in NAMED.findall(found["rest"])).lower() if found["rest"] else ""
            features = {f"named {name}" for name in NAME_WORD.findall(names)} | ({f"in {tag}"} if tag not in INLINE else set())
            open_tags.append((tag, features))
            opened[tag] += 1
            around.update(features)
    read(html[at:])
    close()
    return blocks


def _features(text: str, around: Counter, linked: float) -> set[str]:
    """What the model sees of a block: the features of the tags around it, and the shape of its text."""
    found = {"any", f"links {min(3, int(4 * linked))}", f"length {min(6, len(text).bit_length() // 2)}"}
    found.update(around)
    if text[-1] in ".!?…。":
        found.add("sentence")
    if "©" in text:
        found.add("copyright")
    return found


@dataclass
class BlockModel:
    """Weights of a conditional random field with the labels surroundings (0) and article (1)."""

    weights: dict[str, tuple[float, float]]
    moves: np.ndarray

    def label(self, blocks: list[tuple[str, set[str]]]) -> list[int]:
        """The likeliest labels of a page's blocks, by Viterbi."""
        (stay0, go1), (go0, stay1) = self.moves.tolist()
        zero = one = 0.0
        steps = []
        for _, features in blocks:
            own = [self.weights[name] for name in features if name in self.weights]
            from0, from1 = (zero + stay0 < one + go0), (zero + go1 < one + stay1)
            steps.append((int(from0), int(from1)))
            zero, one = (max(zero + stay0, one + go0) + sum(w[0] for w in own),
                         max(zero + go1, one + stay1) + sum(w[1] for w in own))
        label, labels = int(one > zero), []
        for step in reversed(steps):
            labels.append(label)
            label = step[label]
        return labels[::-1]

    def main_text(self, html: str) -> str:
        """The article's blocks, one a line."""
        blocks = leaf_blocks(html)
        return "\n".join(text for (text, _), label in zip(blocks, self.label(blocks), strict=True) if label)


def train(pages: list[tuple[str, list[int]]], steps: int = 150, rate: float = 0.3, decay: float = 1e-3) -> BlockModel:
    """Fit the field to pages and the labels of their blocks, by gradient steps on the likelihood."""
    cut = [leaf_blocks(html) for html, _ in pages]
    names = {name: n for n, name in enumerate(sorted({name for blocks in cut for _, found in blocks for name in found}))}
    longest = max(map(len, cut))
    seen = np.zeros((len(pages), longest, len(names)), np.float32)
    truth, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for n, (blocks, (_, labels)) in enumerate(zip(cut, pages, strict=True)):
        real[n, :len(blocks)], truth[n, :len(blocks)] = True, labels
        for k, (_, found) in enumerate(blocks):
            seen[n, k, [names[name] for name in found]] = 1
    wanted, pairs = np.eye(2)[truth] * real[..., None], real[:, 1:, None, None]
    moved = np.eye(2)[truth[:, :-1], :, None] * np.eye(2)[truth[:, 1:], None, :] * pairs
    weights, moves = np.zeros((len(names), 2)), np.zeros((2, 2))
    scale = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(steps):
        score = seen @ weights * real[..., None]
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for k in range(1, longest):
            ahead = np.logaddexp.reduce(forward[:, k - 1, :, None] + moves, axis=1) + score[:, k]
            forward[:, k] = np.where(real[:, k, None], ahead, forward[:, k - 1])
            back = longest - 1 - k
            behind = np.logaddexp.reduce(moves + (score[:, back + 1] + backward[:, back + 1])[:, None, :], axis=2)
            backward[:, back] = np.where(real[:, back + 1, None], behind, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        likely = np.exp(np.minimum(0, forward + backward - total[:, None, None])) * real[..., None]
        pair = forward[:, :-1, :, None] + moves + (score + backward)[:, 1:, None, :] - total[:, None, None, None]
        likely_pair = np.exp(np.minimum(0, pair)) * pairs
        slopes = [np.einsum("nkf,nkl->fl", seen, wanted - likely) / len(pages) - decay * weights,
                  (moved - likely_pair).sum(axis=(0, 1)) / len(pages) - decay * moves]
        for value, slope, past in zip((weights, moves), slopes, scale, strict=True):
            past += slope**2
            value += rate * slope / (np.sqrt(past) + 1e-8)
    return BlockModel({name: tuple(weights[n].tolist()) for name, n in names.items()}, moves)


#: Surroundings of an article, as the tag and the class or id that pages give them.
SURROUNDINGS = {
    "menu": ("nav", "div.menu", "div.navbar", "ul.nav", "div.navigation", "div.breadcrumb", "div.breadcrumbs"),
    "top": ("header", "div.header", "div.masthead", "div.topbar", "div.banner"),
    "side": ("aside", "div.sidebar", "div.widget", "div.related", "section.recommended", "div.trending", "div.popular"),
    "notice": ("div.cookie", "div.consent", "div.notice", "div.gdpr", "div.modal", "div.popup", "div.alert",
               "div.paywall", "div.disclaimer"),
    "advert": ("div.ad", "div.ads", "div.advert", "div.advertisement", "div.sponsored", "div.promo", "aside.ad"),
    "form": ("form", "form.newsletter", "div.subscribe", "form.search", "form.login", "div.signup"),
    "share": ("div.share", "div.social", "div.tags", "div.pagination", "div.author-bio"),
    "talk": ("section.comments", "div.comments", "ol.comment-list", "div.comment", "div.replies", "div.disqus"),
    "foot": ("footer", "div.footer", "div.copyright", "div.legal"),
}
ARTICLES = ("article", "article", "article", "main", "main.content", "div.content", "div.article", "div.post", "div.entry",
            "section.story", "div.article-body", "div.main")


def made_up_pages(count: int = 400, seed: int = 11) -> list[tuple[str, list[int]]]:
    """Pages of many layouts, made up from random words, with the label of each block."""
    rng = random.Random(seed)

    def words(low, high):
        return " ".join("".join(rng.choices("abcdefghilmnoprstuv", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high)))

    def wrap(kind, inside):
        tag, _, name = kind.partition(".")
        return f'<{tag}{f" {rng.choice(["class", "id"])}={chr(34)}{name}{chr(34)}" if name else ""}>{inside}</{tag}>'

    def around(kind):
        n = rng.randint(1, 5)
        if kind == "menu" or kind in ("side", "foot", "share") and rng.random() < 0.5:
            return wrap(rng.choice(SURROUNDINGS[kind]), "".join(f"<li><a href='/'>{words(1, 4)}</a></li>" for _ in range(n))), n
        if kind == "foot" and rng.random() < 0.6:
            return wrap(rng.choice(SURROUNDINGS[kind]), f"&copy; {words(2, 30)}"), 1
        end = rng.choice([".", ".", ""])
        return wrap(rng.choice(SURROUNDINGS[kind]), "".join(f"<p>{words(1, 50)}{end}</p>" for _ in range(n))), n

    pages = []
    for _ in range(count):
        inside, labels = [], []

        def add(kinds, chance, inside=inside, labels=labels):
            for kind in kinds:
                if rng.random() < chance:
                    part, n = around(kind)
                    inside.append(part)
                    labels.extend([0] * n)

        add(("notice", "top", "menu", "advert"), 0.6)
        before, own, owned = len(inside), [], []
        for n in range(rng.choice([1, 2, 5, 12])):
            tag = rng.choice(["h1", "h2"]) if n == 0 else rng.choice(["p"] * 9 + ["h2", "li", "blockquote", "pre", "td"])
            own.append(f"<{tag}>{words(1, 12) if tag[0] == 'h' else words(1, 90) + rng.choice(['.', '.', '!!', ''])}</{tag}>")
            owned.append(1)
            if rng.random() < 0.15:
                part, n_blocks = around(rng.choice(["advert", "share", "side", "form"]))
                own.append(part)
                owned += [0] * n_blocks
        inside.insert(before, wrap(rng.choice(ARTICLES), "".join(own)))
        labels += owned
        add(("share", "talk", "side", "form", "foot"), 0.5)
        pages.append((f"<html><body>{''.join(inside)}</body></html>", labels))
    return pages


ARTICLE_TAG = re.compile(r"(</?)article\b", re.I)
#: Parts of an article element that are no text of it.
APART = {"in nav", "in aside", "in form", "in footer"}
#: At most so many pages are learned from, none longer than so many characters or blocks.
MOST_PAGES, MOST_CHARS, MOST_BLOCKS = 250, 100_000, 60


def without_article_tag(html: str, tag: str = "div") -> tuple[str, list[int]]:
    """The page with ``tag`` in place of its article tag, and the labels of its blocks."""
    labels = [int("in article" in found and not found & APART) for _, found in leaf_blocks(html)]
    return ARTICLE_TAG.sub(rf"\1{tag}", html), labels


def pages_at_hand(pages: DataFrame) -> list[tuple[str, list[int]]]:
    """Labelled pages from ``pages``: some of those with one article tag, chosen by a hash of their text."""
    one = (F.char_length("html") <= MOST_CHARS) & (F.size(F.split("html", "<article[ >]")) == 2)
    chosen = pages.where(one).select("html").orderBy(F.xxhash64("html")).limit(MOST_PAGES).collect()
    found = [without_article_tag(row.html, ("article", "div", "section")[n % 3]) for n, row in enumerate(chosen)]
    return [(html, labels) for html, labels in found if len(labels) <= MOST_BLOCKS]


def extract_text(pages: DataFrame, model: BlockModel | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    Without a ``model``, one is trained on made-up pages and on pages at hand.
    A null or empty page, or one without an article, has an empty text.
    Repeated rows are each read; other columns are left out.
    """
    shared = broadcast_value(pages.sparkSession, model or train(made_up_pages() + pages_at_hand(pages)))

    def extract(batches):
        for part in slices(batches):
            found = [shared.value.main_text(html) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(found, pa.string()),
                 pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", whole_text("html").alias("html"))
    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
    return rows.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages under ``root``."""
    return extract_text(read_table(spark, root, "pages"))
