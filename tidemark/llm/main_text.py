"""The main text of web pages, without what a site puts around it.

Markup tells most of it: navigation, side bars, forms and the like are left out, and
an ``article`` or ``main`` element holds the text.  Many pages have no such element.
There the rest of the site helps: what surrounds the text is the same on many pages
of a host.  The token streams of a host's pages are joined and their suffixes sorted,
so that equal sequences lie next to each other.  Sequences that many different pages
share are cut from such pages, and what occurs once remains.

The pages of a large host don't fit one task, so they are dealt out in groups.  A
sequence on a given share of all pages is on that share of some group's pages, too.
Each group therefore proposes its own frequent sequences, and these are then counted
in all groups.  So the text doesn't depend on how the pages were dealt out.

Repetition alone can't decide: a host may have one page only, and articles quote
and repeat each other.  So the text inside an article element always stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import discard, stored
from tidemark.llm.text import Words, words_of
from tidemark.session import table

GROUP_BYTES = 8 << 20
RUN = 8  # tokens; a power of two
COPIED = 200  # longer shared sequences are copied articles, not part of a site's frame

# Elements whose content isn't part of a text.
LEFT_OUT = set("""head script style noscript template nav aside form button select textarea datalist dialog menu iframe
object svg canvas audio video""".split())
# Words in class names, ids and roles that mark such content on other elements.
MARKS = set("""ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs captcha comment comments
complementary consent contentinfo cookie cookies discussion disqus footer gdpr login masthead menu menubar modal nav
navbar navigation newsletter notice notices notification overlay pagination paywall popup promo promotion recommended
related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription
toolbar widget""".split())
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr
ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SAME_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
_NAME_PARTS = re.compile("[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")
_WITHOUT_MEANING = {"has", "no", "with", "without"}


def _is_marked(attributes: list[tuple[str, str | None]]) -> bool:
    for key, value in attributes:
        if key == "hidden":
            return True
        if key in ("class", "id", "role"):
            for name in (value or "").split():
                parts = [part.lower() for part in _NAME_PARTS.split(name)]
                if parts[0] not in _WITHOUT_MEANING and not MARKS.isdisjoint(parts):
                    return True
    return False


class _Page(HTMLParser):
    """Collects the text blocks of one page that markup doesn't rule out, and whether each lies in an article."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[str] = []
        self.inside: list[bool] = []
        self._open: list[tuple[str, bool, bool]] = [("", False, False)]  # element, left out, in an article
        self._text: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self.blocks.append(text)
            self.inside.append(self._open[-1][2])

    def _close(self, kinds: set[str], within: set[str]) -> None:
        """Close the innermost open element of one of the ``kinds``, unless one of ``within`` is reached first."""
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in kinds:
                del self._open[i:]
                return
            if self._open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            self._close({"p"}, BLOCKS - {"p"})
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        if tag in SAME_KIND:
            self._close(SAME_KIND[tag], {"ul", "ol", "dl", "table"})
        _, left_out, inside = self._open[-1]
        if tag not in ("html", "body"):
            frame = tag in LEFT_OUT or tag == "footer" or (tag == "header" and not inside)
            left_out = left_out or frame or (bool(attrs) and tag != "main" and _is_marked(attrs))
        self._open.append((tag, left_out, inside or tag in ("article", "main")))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._close({tag}, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1]:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def text_blocks(html: str) -> tuple[list[str], list[bool]]:
    """The blocks of a page's text in page order, and which of them lie in an article."""
    page = _Page()
    page.feed(html)
    page.close()
    return page.blocks, page.inside


def shared_tokens(tokens: np.ndarray, page: np.ndarray, content: np.ndarray, least: int) -> np.ndarray:
    """Which tokens belong to a sequence of RUN tokens or more that occurs on ``least`` (2 or more) different pages.

    ``tokens`` holds the streams of all pages, one after another, ``page`` the page of
    each token, and ``content`` a number that pages with equal streams have in common.
    Where more than COPIED tokens in a row are shared, they don't count.
    """
    if len(tokens) < RUN:
        return np.zeros(len(tokens), bool)
    # Rank all suffixes by their first 1, 2, 4, ... tokens; one that runs over a page's end equals no other.
    _, rank = np.unique(tokens, return_inverse=True)
    length = 1
    while length < RUN:
        after = np.append(rank[length:], np.zeros(length, np.int64))
        crosses = np.append(page[length:] != page[:-length], np.ones(length, bool))
        after[crosses] = len(tokens) + np.flatnonzero(crosses)
        _, rank = np.unique(rank * (2 * len(tokens)) + after, return_inverse=True)
        length *= 2
    order = np.lexsort((content, rank))  # the suffix array, as far as RUN tokens tell suffixes apart
    ranks, contents = rank[order], content[order]
    first = np.append(True, (ranks[1:] != ranks[:-1]) | (contents[1:] != contents[:-1]))
    return _covered(np.flatnonzero(np.bincount(ranks[first])[rank] >= least), len(tokens))


def _covered(starts: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` tokens lie in the shared sequences that begin at ``starts``, less copied articles."""
    change = np.zeros(n + 1, np.int64)
    change[starts] += 1
    change[starts + RUN] -= 1
    inside = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([0], inside, [0]))))
    for start, end in zip(edges[::2], edges[1::2]):
        if end - start > COPIED:
            inside[start:end] = False
    return inside


def _streams(blocks: list[list[str]]) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of all pages, the page of each word, and for each page a number that equal pages have in common."""
    words = words_of(pa.array([text for page in blocks for text in page], pa.large_string()))
    page = np.repeat(np.repeat(np.arange(len(blocks)), [len(b) for b in blocks]), np.diff(words.first))
    numbers: dict[tuple[str, ...], int] = {}
    return words, page, np.array([numbers.setdefault(tuple(b), len(numbers)) for b in blocks], np.int64)


def _sequences(words: Words, page: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the sequences of RUN words inside one page begin, and their hashes."""
    starts = np.flatnonzero(page[RUN - 1:] == page[:len(page) - RUN + 1]) if len(page) >= RUN else np.zeros(0, np.int64)
    return starts, words.sequences(RUN)[starts].view(np.int64)


def _page_counts(blocks: list[list[str]]) -> tuple[np.ndarray, np.ndarray, int]:
    """Each sequence, on how many different pages it occurs, and how many different pages there are."""
    words, page, content = _streams(blocks)
    starts, hashes = _sequences(words, page)
    owner = content[page[starts]]
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return *np.unique(hashes[new], return_counts=True), len(np.unique(content))


def _without_frame(blocks: list[list[str]], inside: list[list[bool]], share: float, least: int,
                   frame: np.ndarray | None = None) -> list[str]:
    """The main text of every page of one host, or of some of its pages if the host's ``frame`` is known."""
    words, page, content = _streams(blocks)
    if frame is None:
        pages = len(np.unique(content))
        shared = shared_tokens(words.hashes, page, content[page], max(least, int(np.ceil(share * pages))))
    else:
        starts, hashes = _sequences(words, page)
        shared = _covered(starts[np.isin(hashes, frame)], len(page))
    before = np.concatenate(([0], np.cumsum(shared)))[words.first]
    framing = np.diff(before) == np.diff(words.first)
    texts, at = [], 0
    for parts, vouched in zip(blocks, inside):
        keep = vouched if any(vouched) else ~framing[at:at + len(parts)]
        texts.append("\n".join(part for part, k in zip(parts, keep) if k))
        at += len(parts)
    return texts


def _frames(pages: DataFrame, parts: DataFrame, share: float, least: int) -> DataFrame:
    """The sequences (host, sequence) that enough of a large host's different pages have in common.

    ``pages`` has the columns host and html, ``parts`` the number of groups for each large host.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[str, int]] = set()  # copies of a page count once, so most of them needn't move
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = []
                for row in batch.slice(start, 256).to_pylist():
                    blocks = text_blocks(row["html"] or "")[0]
                    key = row["host"], hash(tuple(blocks))
                    if key not in seen:
                        seen.add(key)
                        part = crc32("\n".join(blocks).encode()) % row["parts"]  # equal pages meet in one group
                        rows.append({"host": row["host"], "part": part, "blocks": blocks})
                yield pa.RecordBatch.from_pylist(rows, pa.schema(
                    {"host": pa.string(), "part": pa.int64(), "blocks": pa.list_(pa.string())}))

    def propose(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        sequences, n, different = _page_counts(group["blocks"].to_pylist())
        sequences = sequences[n + 1e-6 >= share * different]
        return pa.table({"host": pa.array([key[0].as_py()] * len(sequences), pa.string()), "sequence": sequences})

    def count(key: tuple[pa.Scalar, ...], group: pa.Table, proposed: pa.Table) -> pa.Table:
        sequences, n, different = _page_counts(group["blocks"].to_pylist())
        chosen = np.isin(sequences, proposed["sequence"].to_numpy())
        return pa.table({"host": pa.array([key[0].as_py()] * (1 + chosen.sum()), pa.string()),
                         "sequence": pa.array([None, *sequences[chosen].tolist()], pa.int64()),
                         "n": np.append(different, n[chosen])})

    parsed = stored(pages.join(parts, "host").select("host", "html", "parts")
                    .mapInArrow(parse, "host string, part long, blocks array<string>"), "different-pages")
    blocks = parsed.groupBy("host", "part")
    proposed = stored(blocks.applyInArrow(propose, "host string, sequence long").distinct(), "frequent-sequences")
    counts = stored(blocks.cogroup(_for_each_part(proposed, parts))
                    .applyInArrow(count, "host string, sequence long, n long")
                    .groupBy("host", "sequence").agg(F.sum("n").alias("n")), "sequence-counts")
    discard(parsed)
    least_shared = F.greatest(F.lit(least), F.ceil(F.lit(share) * F.col("n")))
    needed = counts.where("sequence IS NULL").select("host", least_shared.alias("needed"))
    return counts.where("sequence IS NOT NULL").join(needed, "host").where("n >= needed").select("host", "sequence")


def _for_each_part(sequences: DataFrame, parts: DataFrame) -> GroupedData:
    """The sequences of each host, for every group of its pages."""
    return sequences.join(parts, "host") \
        .select("host", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "sequence").groupBy("host", "part")


def main_text(pages: DataFrame, share: float = 0.1, least: int = 3) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (page_id, url, html).

    White space inside a block becomes one space; blocks are joined by line breaks.
    Blocks outside an article are dropped where they consist of sequences that at
    least ``share`` of the host's different pages, and ``least`` of them, have in
    common.  The pages of a large host are dealt out in groups of about GROUP_BYTES,
    which doesn't affect the result.  Null or empty pages have an empty text; repeated
    rows stay; other columns are left out.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                found = [text_blocks(html or "") for html in part["html"].to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "page_id": part["page_id"], "url": part["url"], "host": part["host"], "part": part["part"],
                    "large": part["large"],
                    "blocks": pa.array([f[0] for f in found], pa.list_(pa.string())),
                    "inside": pa.array([f[1] for f in found], pa.list_(pa.bool_()))})

    def decide(group: pa.Table, frame: pa.Table) -> pa.Table:
        known = frame["sequence"].to_numpy() if len(group) and group["large"][0].as_py() else None
        texts = _without_frame(group["blocks"].to_pylist(), group["inside"].to_pylist(), share, least, known)
        return pa.table({"page_id": group["page_id"], "url": group["url"], "text": pa.array(texts, pa.string())})

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
                         host.alias("host"))
    sizes = pages.groupBy("host").agg(F.sum(F.length("html")).alias("size")).where(F.col("size") > GROUP_BYTES)
    parts = stored(sizes.select("host", F.ceil(F.col("size") / GROUP_BYTES).alias("parts")), "large-hosts")
    frames = stored(_frames(pages, parts, share, least), "frames")
    part = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("parts", F.lit(1)))
    blocks = pages.join(parts, "host", "left") \
        .select("page_id", "url", "html", "host", part.alias("part"), F.col("parts").isNotNull().alias("large")) \
        .mapInArrow(parse, "page_id long, url string, host string, part long, large boolean, blocks array<string>, "
                           "inside array<boolean>")
    return blocks.groupBy("host", "part").cogroup(_for_each_part(frames, parts)) \
        .applyInArrow(decide, "page_id long, url string, text string") \
        .withColumn("n_chars", F.length("text").cast("long"))


def main_text_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(table(spark, sf_dir, "pages"))
