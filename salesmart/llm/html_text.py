"""Extract the main text of web pages by paths that the pages of a host agree on.

Every page is cut into containers. Of those that hold nearly all of its text, the page
votes for the tag-class path of the one with least boilerplate inside, with numbers in
class names generalised. Spark counts the votes per host, and each page
is then extracted again from the path its host chose. A page where that path misses
text of its own best one uses its own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.url_filter import host_of

CONTAINERS = frozenset("body div section article main table tbody tr td ul ol dl center figure".split())
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre address hr th thead tfoot caption figcaption details summary "
    "header footer nav aside form fieldset html".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
DROPPED_TAGS = frozenset(
    "head title nav header footer aside form script style noscript template iframe object svg button select "
    "textarea dialog menu".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in class, id or role that mark boilerplate, unless the element is a layout wrapper
# around the article, such as "has-sidebar".
DROPPED_WORDS = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo banner cookie cookies consent notice alert "
    "nav navbar navigation menu header footer sidebar aside breadcrumb breadcrumbs pagination comment comments "
    "disqus respond related share sharing social newsletter subscribe signup popup modal overlay widget "
    "complementary contentinfo".split())
# Readers often write more than the author, so their comments count as a wrapper only with nearly all text.
COMMENT_WORDS = frozenset("comment comments disqus respond".split())
_UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
# Elements that belong to an article; readers' comments are often articles of their own.
LANDMARKS = frozenset("h1 main article".split())
PARAGRAPH = 100    # characters of a block that can only be running text
NEARLY_ALL = 0.9   # share of the page's text below which a container is never the best
# Tags whose end is implied when one of the second group starts.
_IMPLIED_END = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
                "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}


@dataclass
class Page:
    """Text blocks of a page in order, each with the containers around it."""

    blocks: list[tuple[str, tuple[int, ...]]] = field(default_factory=list)
    paths: list[str] = field(default_factory=list)
    waste: dict[int, int] = field(default_factory=lambda: defaultdict(int))


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page, self.open, self.text = Page(), [], []
        self.inside, self.dropped = (), 0
        # Text blocks with the marked elements around them, and the words that marked each element.
        self.blocks, self.marked, self.marks, self.landmarks = [], (), [], []

    def _end_block(self):
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.inside, self.marked))
        self.text = []

    def handle_starttag(self, tag, attributes):
        if self.open and tag in _IMPLIED_END.get(self.open[-1][0], ()):
            self._close(len(self.open) - 1)
        if tag in BLOCKS:
            self._end_block()
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in LANDMARKS:
            for mark in self.marked:
                self.landmarks[mark].add(tag)
        # The id of a heading repeats its words.
        read = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
        names = " ".join(value or "" for name, value in attributes if name in read)
        drop = tag in DROPPED_TAGS
        self.open.append((tag, self.inside, self.marked, drop))
        self.dropped += drop
        words = DROPPED_WORDS.intersection(re.split(r"[^a-z]+", names.lower()))
        if words and not self.dropped and tag not in ("body", "html", "article", "main"):
            self._end_block()
            self.marks.append(words)
            self.landmarks.append(set())
            self.marked = (*self.marked, len(self.marks) - 1)
        if tag in CONTAINERS and not self.dropped:
            above = self.page.paths[self.inside[-1]] if self.inside else ""
            kind = ".".join([tag, *sorted(re.sub(r"\d+", "0", names.lower()).split())])
            self.page.paths.append(f"{above}/{kind}")
            self.inside = (*self.inside, len(self.page.paths) - 1)

    def _close(self, position):
        self._end_block_if(position)
        for *_, drop in self.open[position:]:
            self.dropped -= drop
        _, self.inside, self.marked, _ = self.open[position]
        del self.open[position:]

    def _end_block_if(self, position):
        if self.marked != self.open[position][2] or any(
                tag in BLOCKS or drop for tag, _, _, drop in self.open[position:]):
            self._end_block()

    def handle_endtag(self, tag):
        for position in range(len(self.open) - 1, -1, -1):
            if self.open[position][0] == tag:
                self._close(position)
                return

    def handle_data(self, data):
        if not self.dropped:
            self.text.append(data)
        elif self.open[-1][0] not in ("script", "style"):
            for container in self.inside:
                self.page.waste[container] += len(data.strip())

    def _is_wrapper(self, mark: int, large: set[int]) -> bool:
        """Whether a large marked element holds the article: by its landmarks, or as no other text could be it."""
        comments = not self.marks[mark].isdisjoint(COMMENT_WORDS)
        return bool(self.landmarks[mark] - ({"article"} if comments else set())) or not any(
            len(text) >= PARAGRAPH and mark not in marked and large.issuperset(marked) for text, _, marked in self.blocks)

    def finish(self) -> Page:
        """The page without the marked elements that are boilerplate."""
        self._end_block()
        held = [0] * len(self.marks)
        for text, _, marked in self.blocks:
            for mark in marked:
                held[mark] += len(text)
        total = sum(len(text) for text, _, _ in self.blocks)
        large = {mark for mark, words in enumerate(self.marks)
                 if held[mark] > total * (0.5 if words.isdisjoint(COMMENT_WORDS) else NEARLY_ALL)}
        boilerplate = {mark for mark in range(len(self.marks)) if mark not in large or not self._is_wrapper(mark, large)}
        for text, inside, marked in self.blocks:
            if boilerplate.isdisjoint(marked):
                self.page.blocks.append((text, inside))
            else:
                for container in inside:
                    self.page.waste[container] += len(text)
        return self.page


def read_page(html: str | None) -> Page:
    reader = _Reader()
    reader.feed(_UNFINISHED_TAG.sub("", html or ""))
    reader.close()
    return reader.finish()


def best_path(page: Page) -> str | None:
    """The path with least boilerplate among those whose containers hold nearly all text."""
    kept, waste = defaultdict(int), defaultdict(int)
    for text, inside in page.blocks:
        for path in {page.paths[i] for i in inside}:
            kept[path] += len(text)
    for container, size in page.waste.items():
        waste[page.paths[container]] += size
    least = NEARLY_ALL * max(kept.values(), default=0)
    enough = [path for path in kept if kept[path] >= least]
    # Of equally good paths the outermost also holds what other pages have beside the text.
    return min(enough, key=lambda path: (waste[path], -kept[path], path.count("/"), path), default=None)


def main_text(page: Page, path: str | None) -> str:
    """Text below ``path`` in page order, one line per block.

    Where ``path`` misses text that the page's own best path holds, the text is that of
    the own path; a page without any containers gives all its text.
    """
    own = best_path(page)
    below = [{page.paths[i] for i in inside} for _, inside in page.blocks]
    if any((own is None or own in paths) and path not in paths for paths in below):
        path = own
    return "\n".join(text for (text, _), paths in zip(page.blocks, below) if path is None or path in paths)


def _vote(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch["host"], pa.array([best_path(read_page(h)) for h in batch["html"].to_pylist()], pa.string())],
            ["host", "path"])


def _extract(batches):
    for batch in batches:
        texts = [main_text(read_page(html), path)
                 for html, path in zip(batch["html"].to_pylist(), batch["path"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    White space inside a block, line breaks included, becomes one space. Pages with
    null or empty html have an empty text. Pages without a host vote together;
    repeated rows vote and come back each.
    """
    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    votes = (hosted.select("host", "html").mapInArrow(_vote, "host string, path string")
             .where("path is not null").groupBy("host", "path").count())
    winners = votes.groupBy("host").agg(F.max_by("path", F.struct("count", -F.char_length("path"), "path")).alias("path"))
    id_type = pages.schema["page_id"].dataType.simpleString()
    return (hosted.join(winners, "host", "left").select("page_id", "url", "html", "path")
            .mapInArrow(_extract, f"page_id {id_type}, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page in the ``pages`` table."""
    return extract_pages(spark.read.parquet(f"{source_dir}/pages.parquet"))
