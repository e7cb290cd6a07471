"""Main text of web pages with the help of a style tree of each site.

The pages of a host are merged: every branch of their element trees (tags and
classes from the body down, at any depth) gets an importance from the entropy
of its contents over all pages that have it. Menus and notices say the same
everywhere and score low; articles differ. A page's text is what remains after
boilerplate elements and low-importance branches are cut off, inside articles
as well. That an element is marked as an article is a hint only: headers in it
belong to the text. So is a name such as `notice`: its branch stays if it says something
new on every page. Comments and adverts also do, so their names decide.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hestia.llm.words import sliced

LONGEST_BRANCH = 120
LEAST_PAGES = 4
LEAST_IMPORTANCE = 0.3
NEW_EVERYWHERE = 0.8
SALTS = 64
SPACE = re.compile(r"[ \t-\r]+")
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?![a-z0-9-])(?:[^'\">/]++|/(?!>)|\"[^\"]*+\"|'[^']*+')*+/>"
    r"|<(script|style|template|noscript|textarea|title|svg|iframe|select)(?![a-z0-9-]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*+)((?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PARTS = re.compile("[_-]+")
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LIMITS = frozenset("article aside body div footer header main nav ol section table ul".split())
ARTICLE_SHARE = 0.1
CHROME_TAGS = frozenset("aside button dialog footer head menu nav".split())
CHROME_NAMES = frozenset((
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "menu nav navbar navigation newsletter related share sharing sidebar social sponsored").split())
# Words that name boilerplate only at the end of a name (a cookie-notice, not a notice-board), and only if it repeats.
HINTS = frozenset("banner modal notice popup promo widget".split())
HINTED = rf"[/.]({'|'.join(sorted(HINTS))})([./][^/]*)?$"


def _names(attributes: str | None) -> list[str]:
    """Classes, id and role of an element."""
    return [name for m in NAMES.finditer(attributes or "") for name in (m[1] or m[2] or m[3] or "").lower().split()]


@dataclass
class Tree:
    """Elements of a page in order, each after its parent, and its blocks of text with the element that holds each."""

    tags: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    names: list[frozenset[str]] = field(default_factory=lambda: [frozenset()])
    hints: list[bool] = field(default_factory=lambda: [False])
    branches: list[str] = field(default_factory=lambda: [""])
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def add(self, tag: str, parent: int, attributes: str | None) -> int:
        """Append an element and return its place."""
        whole = _names(attributes)
        names = frozenset(part for name in whole for part in PARTS.split(name))
        branch = self.branches[parent]
        if tag not in ("html", "body"):
            branch = f"{branch}/{'.'.join((tag, *sorted(names)))}"
            if len(branch) > LONGEST_BRANCH:
                branch = f"/{blake2b(branch.encode(), digest_size=12).hexdigest()}"
        self.tags.append(tag)
        self.parents.append(parent)
        self.names.append(names)
        self.hints.append(any(PARTS.split(name)[-1] in HINTS for name in whole))
        self.branches.append(branch)
        return len(self.tags) - 1

    def totals(self, values: list[int]) -> list[int]:
        """Per element the sum of one value for each block in or below it."""
        total = [0] * len(self.tags)
        for (element, _), value in zip(self.blocks, values):
            total[element] += value
        for element in range(len(total) - 1, 0, -1):
            total[self.parents[element]] += total[element]
        return total

    def boilerplate(self, new: frozenset[str] = frozenset()) -> list[bool]:
        """Whether each element is boilerplate by its tag or name, or lies in such an element.

        A hint in a name doesn't count on branches that say something `new` everywhere.

        Names such as `has-ads` also stand on elements around the whole page. So
        neither they nor a form count on html, body or what holds the largest
        article or most of the text; there only the importance of the branch does.
        Next to an article, an element with text of its own only is around nothing.
        """
        found, article = [False], [False]
        for tag, parent in zip(self.tags[1:], self.parents[1:]):
            found.append(found[parent] or tag in CHROME_TAGS or (tag == "header" and not article[parent]))
            article.append(article[parent] or tag in ("article", "main"))
        size = self.totals([0 if found[element] else len(text) for element, text in self.blocks])
        element = max((e for e, tag in enumerate(self.tags) if tag in ("article", "main")), key=size.__getitem__, default=0)
        around, own = {0}, [0] * len(found)
        for holder, text in self.blocks:
            own[holder] += len(text)
        if marked := element > 0 and size[element] >= ARTICLE_SHARE * size[0]:
            while element:
                around.add(element)
                element = self.parents[element]
        for element in range(1, len(found)):
            named = (self.tags[element] == "form" or not CHROME_NAMES.isdisjoint(self.names[element])
                     or (self.hints[element] and self.branches[element] not in new))
            spared = self.tags[element] in ("html", "body") or element in around or (
                2 * size[element] > size[0] and not (marked and 2 * own[element] > size[element]))
            found[element] = found[element] or found[self.parents[element]] or (named and not spared)
        return found

    def contents(self) -> tuple[dict[str, int], int]:
        """A hash of the texts of every branch that has any, and of those of the whole page."""
        total = self.totals([int.from_bytes(blake2b(text.encode(), digest_size=8).digest()) for _, text in self.blocks])
        found: dict[str, int] = {}
        for branch, parent, value in zip(self.branches, self.parents, total):
            if value and branch != self.branches[parent]:
                found[branch] = found.get(branch, 0) + value
        return {branch: value % 2**63 for branch, value in found.items()}, total[0] % 2**63


def _tree(page: str) -> Tree:
    """The element tree of a page."""
    tree, parts, stack = Tree(), [], [0]
    muted: list[str] = []

    def end_block() -> None:
        text = SPACE.sub(" ", "".join(parts)).strip(" ")
        if text:
            tree.blocks.append((stack[-1], text))
        parts.clear()

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at and not muted:
            parts.append(references.unescape(page[at : token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            # A piece of a line can be an advert too: nothing counts up to its end tag.
            if muted and tag == muted[0]:
                muted.pop() if token[2] else muted.append(tag)
            elif not muted and not token[2] and tag not in EMPTY and any(
                    not CHROME_NAMES.isdisjoint(PARTS.split(name)) for name in _names(token[4])):
                muted.append(tag)
            parts.append(" " if tag == "br" else "")
            continue
        muted.clear()
        end_block()
        if token[2]:
            if any(tag == tree.tags[e] for e in stack):
                while tree.tags[stack[-1]] != tag:
                    stack.pop()
                stack.pop()
            continue
        if tag in EMPTY:
            continue
        closes = CLOSED_BY.get(tag, {"p"} if tag != "body" else set())
        for back in range(len(stack) - 1, 0, -1):
            if tree.tags[stack[back]] in closes:
                del stack[back:]
                break
            if tree.tags[stack[back]] in LIMITS:
                break
        stack.append(tree.add(tag, stack[-1], token[4]))
    if at < len(page):
        parts.append(references.unescape(page[at:]))
    end_block()
    return tree


def main_text(page: str, unimportant: frozenset[str] = frozenset(), new: frozenset[str] = frozenset()) -> str:
    """The page's blocks outside boilerplate and `unimportant` branches; `new` ones stay in spite of a hint in their name."""
    tree = _tree(page)
    left_out = tree.boilerplate(new)
    for element, (branch, parent) in enumerate(zip(tree.branches, tree.parents)):
        left_out[element] = left_out[element] or left_out[parent] or branch in unimportant
    return "\n\n".join(text for element, text in tree.blocks if not left_out[element])


def branch_importance(pages: DataFrame, html: str = "html") -> DataFrame:
    """Importance of every branch of every host: site, branch, pages, importance.

    It is the entropy of the branch's contents over the pages that have it,
    from 0 (always the same) to 1 (always new). Copies of a page say nothing about
    what is boilerplate: contents that stand in copies of one page only count once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for site, page in zip(batch.column("site").to_pylist(), batch.column("html").to_pylist()):
                contents, whole = _tree(page or "").contents()
                rows += [(site, branch, content, whole) for branch, content in contents.items()]
            sites, branches, contents, wholes = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(sites, pa.string()), pa.array(branches, pa.string()), pa.array(contents, pa.int64()), pa.array(wholes, pa.int64())],
                names=["site", "branch", "content", "page"])

    counted = (pages.select("site", F.col(html).alias("html")).mapInArrow(run, "site string, branch string, content long, page long")
               .groupBy("site", "branch", "content")
               .agg(F.when(F.min("page") == F.max("page"), 1).otherwise(F.count("*")).alias("count")))
    spread = F.log(F.sum("count")) - F.sum(F.col("count") * F.log("count")) / F.sum("count")
    return counted.groupBy("site", "branch").agg(
        F.sum("count").alias("pages"), F.coalesce(F.try_divide(spread, F.log(F.sum("count").cast("double"))), F.lit(1.0)).alias("importance"))


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Add `text`, the main text of each page; empty if there is none.

    Character references are decoded, white space in a block becomes one space
    and blocks are joined by two line feeds. Null or empty pages have no text;
    pages without a host form one site. A former column `text` is replaced; others stay,
    whatever their names. An empty table stays empty. Pages are read whole.
    """
    def free(name: str) -> str:
        while name in pages.columns:
            name += "_"
        return name

    site, salt, of, low, new, again = map(free, ("site", "salt", "of", "unimportant", "new", "again"))
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[^/]*//(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    kept = [c for c in pages.columns if c != "text" or c == html]
    sited = pages.select(*kept, host.alias(site), F.pmod(F.xxhash64(url), F.lit(SALTS)).cast("int").alias(salt))
    is_low, is_new = F.col("importance") < LEAST_IMPORTANCE, (F.col("importance") >= NEW_EVERYWHERE) & F.col("branch").rlike(HINTED)
    judged = (branch_importance(sited.select(F.col(site).alias("site"), F.col(html).alias("html")))
              .where((F.col("pages") >= LEAST_PAGES) & (is_low | is_new)).groupBy(F.col("site").alias(of))
              .agg(F.collect_list(F.when(is_low, F.col("branch"))).alias(low), F.collect_list(F.when(is_new, F.col("branch"))).alias(new))
              .withColumn(again, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    joined = (sited.join(judged, (F.col(site) == F.col(of)) & (F.col(salt) == F.col(again)), "left").select(*kept, low, new))
    returned = [c for c in kept if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, html, 16 << 20):
                texts = [main_text(page or "", frozenset(a or ()), frozenset(b or ())) for page, a, b in
                         zip(*(part.column(c).to_pylist() for c in (html, low, new)))]
                yield part.select(returned).append_column("text", pa.array(texts, pa.string()))

    fields = "".join(f"`{c}` {t}, " for c, t in joined.dtypes if c in returned)
    return joined.mapInArrow(run, f"{fields}text string")
