"""Main text of web pages by site wrappers.

A page is read as a stream of block tags and texts. Repetitions in it are folded into groups, and the
streams of all pages of a host are aligned one after another: what only some pages have becomes optional,
what repeats becomes a repeated group, and texts become slots, each named after the elements it stands in,
so that only texts of like places are aligned. The result is the host's wrapper, a regular expression
without alternatives. Its slots are judged once by their place in the page and by
the text, links and variation found in them across all pages; every page is then read through them.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Collection, Iterator
from difflib import SequenceMatcher
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.llm.batches import bounded
from marketscope.session import store

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|object|select|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>"""
    r"|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements that don't end a block of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
#: Blocks whose end tag may be left out; a new block ends them.
_MARKS = frozenset("p li dt dd tr td th option thead tbody tfoot hr input link meta base col source embed".split())
_VOID = frozenset("hr input link meta base col source embed".split())
#: What a new block ends, and the elements beyond which it ends nothing.
_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot"), ("table",))),
}
_MAIN = frozenset(["article", "main"])
#: Elements, and words in class, id or role names, of what surrounds or interrupts an article.
_ASIDE = frozenset("nav aside footer form button dialog menu head".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disclaimer disqus footer form login menu modal nav navbar navigation newsletter notice notices notification pagination popup promo promotion "
    "related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split())
#: Words that say nothing about what an element holds.
_PLAIN_NAMES = frozenset("area bar block body bottom box btn button card col column container content group header inner inline item large left link links list main outer panel right row section side slot small text title top unit wrap wrapper".split())
#: Those that may hold more text than the article, or articles of their own, without being the layout around it.
_APART = frozenset("nav aside footer button dialog menu head comment comments disqus respond related".split())
#: These frame the page, but may hold the title within an article.
_TOP = frozenset(["header", "masthead"])
_LONGEST_GROUP = 12
#: Groups in which a host's page shapes are merged before they are merged to one.
_MERGE_GROUPS = (4096, 64)


def _last(path: list[str], tags: Collection[str], within: Collection[str] = ()) -> int:
    """Where the innermost open element with one of ``tags`` is; the path's length if there is none.

    Elements around one of ``within`` don't count.
    """
    for k in range(len(path) - 1, -1, -1):
        tag = path[k].split(".")[0]
        if tag in tags:
            return k
        if tag in within:
            break
    return len(path)


def read_blocks(page: str) -> tuple[list[str], list[tuple[str, int]]]:
    """The page's stream of block tags and texts, and the texts with their linked characters.

    A text is ``#`` and the open elements around it, an end tag ``/`` and the element that it closes.
    """
    stream: list[str] = []
    path: list[str] = []
    texts: list[tuple[str, int]] = []
    parts: list[str] = []
    linked = link = at = 0

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            stream.append("#" + "/".join(path))
            texts.append((text, min(linked, len(text))))
        parts, linked = [], 0

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            parts.append(page[at: found.start()])
            linked += link * (found.start() - at)
        at = found.end()
        tag = found["tag"] and found["tag"].lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                link = int(not found["end"])
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        if found["end"]:
            opened = _last(path, (tag,), _ENDS[tag][1] if tag in _ENDS else ())
            if opened < len(path) and tag not in _MARKS:
                stream.append(f"/{path[opened]}")
            del path[opened:]
            continue
        names = " ".join(x.strip("\"'") for x in _NAMES.findall(found["attributes"] or "")).lower()
        words = sorted({x for x in re.split(r"[^a-z]+", names) if x})
        stream.append(".".join([tag, *words]))
        if tag in _VOID:
            continue
        if path and path[-1].split(".")[0] == "p":
            path.pop()
        if tag in _ENDS:
            del path[_last(path, *_ENDS[tag]):]
        path.append(stream[-1])
    parts.append(page[at:])
    close()
    return stream, texts


def _shape(items: list) -> str:
    return json.dumps(items, separators=(",", ":"))


def fold(stream: list[str]) -> tuple[list, list[int]]:
    """Fold repetitions into groups ``["+", ...]``; also the place among the slots left of each text."""
    items: list = list(stream)
    texts = iter(range(len(stream)))
    held: list = [[[next(texts)]] if x[0] == "#" else [] for x in items]  # by item: texts of each slot in it
    shapes = [_shape([x]) for x in items]
    for size in range(1, _LONGEST_GROUP + 1):
        at = 0
        while at + 2 * size <= len(items):
            window = shapes[at: at + size]
            if shapes[at + size: at + 2 * size] != window or "#" not in "".join(window):
                at += 1
                continue
            end = at + size
            slots = [slot for x in held[at:end] for slot in x]
            while shapes[end: end + size] == window:
                for slot, more in zip(slots, (s for x in held[end: end + size] for s in x)):
                    slot.extend(more)
                end += size
            group = items[at] if size == 1 and items[at][0] == "+" else ["+", *items[at: at + size]]
            items[at:end], held[at:end], shapes[at:end] = [group], [slots], [_shape([group])]
            at += 1
    places = {text: k for k, slot in enumerate(s for x in held for s in x) for text in slot}
    return items, [places[k] for k in sorted(places)]


def _count(items: list) -> int:
    return sum(_count(x[1:]) if isinstance(x, list) else x[0] == "#" for x in items)


def _with_groups(items: list, other: list) -> list:
    """``items`` with single occurrences of the other's repeated groups made such groups."""
    for group in [x for x in other if isinstance(x, list) and x[0] == "+"]:
        inner, at = group[1:], 0
        while at + len(inner) <= len(items):
            if items[at: at + len(inner)] == inner:
                items = [*items[:at], group, *items[at + len(inner):]]
            at += 1
    return items


def _bare(item: str | list) -> list:
    return item[1:] if isinstance(item, list) and item[0] == "?" else [item]


def align(wrapper: list, page: list) -> tuple[list, list[int], list[int]]:
    """The wrapper that also matches ``page``, and the new place of every slot of both."""
    wrapper, page = _with_groups(wrapper, page), _with_groups(page, [y for x in wrapper for y in _bare(x)])
    plain = [_shape(_bare(x)) for x in wrapper]
    merged: list = []
    places: tuple[list[int], list[int]] = ([], [])

    def put(items: list, *sides: int) -> None:
        first = _count(merged)
        merged.extend(items)
        for side in sides:
            places[side].extend(range(first, first + _count(items)))

    for kind, a, b, c, d in SequenceMatcher(None, plain, [_shape([x]) for x in page], autojunk=False).get_opcodes():
        if kind == "equal":
            put(wrapper[a:b], 0, 1)
            continue
        for item in wrapper[a:b]:
            put([item if isinstance(item, list) and item[0] == "?" else ["?", item]], 0)
        for item in page[c:d]:
            put([["?", item]], 1)
    return merged, *places


def slot_places(wrapper: list) -> list[tuple[str, ...]]:
    """The elements around each text slot."""
    around: list[tuple[str, ...]] = []
    for item in wrapper:
        if isinstance(item, list):
            around += slot_places(item[1:])
        elif item[0] == "#":
            around.append(tuple(item[1:].split("/")) if item[1:] else ())
    return around


def _asides(path: tuple[str, ...], like_text: Collection[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """The elements of a place, each with those around it, that look like menus, notices, adverts and the like.

    In an article a name of several words, such as "share-price", only hints at one: such an element is none if
    it is among those ``like_text``.
    """
    inside, found = False, []
    for k, element in enumerate(path):
        tag, *names = element.split(".")
        inside |= tag in _MAIN or "main" in names
        if tag in _MAIN or tag in ("html", "body"):
            continue
        if inside and tag not in _ASIDE and set(names) - _ASIDE_NAMES - _PLAIN_NAMES and path[: k + 1] in like_text:
            continue
        if tag in _ASIDE or _ASIDE_NAMES & set(names) or not inside and tag not in _MARKS and (tag in _TOP or _TOP & set(names)):
            found.append(path[: k + 1])
    return found


def _in_article(path: tuple[str, ...]) -> bool:
    return any(x.split(".")[0] in _MAIN or "main" in x.split(".")[1:] for x in path)


def _free_main(around: list[tuple[str, ...]], free: list[bool], facts: list[list[int]]) -> list[bool]:
    """Which of the free slots hold main text.

    If the site marks its articles, their slots count, else those in the element with the most text
    that varies between pages and isn't mostly links.
    """
    marked = [ok and _in_article(path) for ok, path in zip(free, around)]
    if any(marked):
        return marked
    blocks = [tuple(x for x in path if x.split(".")[0] not in _MARKS) for path in around]
    weight: dict[tuple[str, ...], int] = {}
    for ok, path, (characters, linked, varied) in zip(free, blocks, facts):
        if ok and 2 * linked < characters and varied:
            weight[path] = weight.get(path, 0) + characters
    if not weight:
        return free
    top = max(weight, key=lambda p: (weight[p], p))
    return [ok and path[: len(top)] == top and 2 * f[1] < max(1, f[0]) for ok, path, f in zip(free, blocks, facts)]


def main_slots(wrapper: list, facts: list[list[int]]) -> list[bool]:
    """Which slots hold main text; ``facts`` has each slot's characters, linked ones and variation.

    Slots in menus, notices, adverts and the like don't. But a form around the whole page or a
    "layout with-sidebar" only looks like one of these: elements that hold several times the text
    found outside of them are the layout around the article.
    """
    around = slot_places(wrapper)
    some = any(varied for _, _, varied in facts)
    within: dict[tuple[str, ...], list[int]] = {}  # characters, linked ones and variation by element
    for path, found in zip(around, facts):
        for k in range(1, len(path) + 1):
            within[path[:k]] = [a + b for a, b in zip(within.get(path[:k], (0, 0, 0)), found)]
    like_text = {path for path, (characters, linked, varied) in within.items() if 2 * linked < characters and (varied or not some)}
    asides = [_asides(path, like_text) for path in around]
    text = [characters if 2 * linked < characters and (varied or not some) else 0 for characters, linked, varied in facts]
    layouts: set[tuple[str, ...]] = set()
    while True:
        main = _free_main(around, [layouts.issuperset(found) for found in asides], facts)
        held = sum(n for n, ok in zip(text, main) if ok)
        closed: dict[tuple, int] = {}  # text by whether none of the elements stands apart, and the elements
        for path, found, n in zip(around, asides, text):
            left = tuple(x for x in found if x not in layouts)
            usual = not any(_APART & set(x[-1].split(".")) for x in left)
            if left and n and (usual or not held and _in_article(path[len(left[-1]):])):
                closed[usual, left] = closed.get((usual, left), 0) + n
        top = max(closed, key=lambda x: (x[0], closed[x], x), default=None)
        if not top or closed[top] <= 4 * held:
            return main
        layouts.update(top[1])


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")))


def _added(rows: list[dict]) -> list[dict]:
    """Rows of equal wrappers added up."""
    found: dict[str, dict] = {}
    for row in rows:
        facts = json.loads(row["facts"])
        same = found.setdefault(row["wrapper"], row | {"facts": facts, "pages": 0})
        if same["pages"]:
            same["facts"] = [[a + e, b + f, min(c, g), max(d, h)] for (a, b, c, d), (e, f, g, h) in zip(same["facts"], facts)]
        same["pages"] += row["pages"]
    return [row | {"facts": _shape(row["facts"])} for row in found.values()]


def _merge(rows: list[dict]) -> dict:
    """One wrapper with its facts from several, the commonest first."""
    rows = sorted(_added(rows), key=lambda r: (-r["pages"], r["wrapper"]))
    wrapper, facts, pages = json.loads(rows[0]["wrapper"]), json.loads(rows[0]["facts"]), rows[0]["pages"]
    for row in rows[1:]:
        wrapper, mine, theirs = align(wrapper, json.loads(row["wrapper"]))
        joined: list = [None] * _count(wrapper)
        for places, found in ((mine, facts), (theirs, json.loads(row["facts"]))):
            for place, (characters, linked, low, high) in zip(places, found):
                old = joined[place] or [0, 0, low, high]
                joined[place] = [old[0] + characters, old[1] + linked, min(old[2], low), max(old[3], high)]
        facts, pages = joined, pages + row["pages"]
    return {"host": rows[0]["host"], "wrapper": _shape(wrapper), "facts": _shape(facts), "pages": pages}


_WRAPPER = "host string, wrapper string, facts string, pages long"


def infer_wrappers(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """The wrapper of every host: host, wrapper and facts (JSON), pages (how many were aligned).

    All pages take part. Pages of one shape are counted within their tasks and then added up. Shapes are
    merged up a tree, in thousands of groups a host, then a few dozen, then one, so that a large host's
    pages never meet in one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "html"):
            shapes: dict[tuple[str, str], list] = {}
            for host, text in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                stream, texts = read_blocks(text)
                items, places = fold(stream)
                known = shapes.setdefault((host, _shape(items)), [0, [None] * _count(items)])
                known[0] += 1
                for place, (words, linked) in zip(places, texts):
                    code = crc32(words.encode("utf-8", "replace"))
                    old = known[1][place] or [0, 0, code, code]
                    known[1][place] = [old[0] + len(words), old[1] + linked, min(old[2], code), max(old[3], code)]
            yield pa.RecordBatch.from_pylist(
                [{"host": h, "wrapper": s, "facts": _shape(f), "pages": n} for (h, s), (n, f) in shapes.items()],
                schema=pa.schema([("host", pa.string()), ("wrapper", pa.string()), ("facts", pa.string()), ("pages", pa.int64())]))

    def merge(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([_merge(table.select(["host", "wrapper", "facts", "pages"]).to_pylist())])

    rows = pages.select(host_of(F.col(url)).alias("host"), F.coalesce(page, F.lit("")).alias("html"))
    found = rows.mapInArrow(run, _WRAPPER)
    for groups in _MERGE_GROUPS:
        found = found.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(groups))).groupBy("host", "part").applyInArrow(merge, _WRAPPER)
    return found.groupBy("host").applyInArrow(merge, _WRAPPER)


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """The main text of every page: ``key``, ``url``, text, n_chars.

    Blocks of text stand in page order with an empty line between them; white space within one is a
    single space. NULL and empty pages, and pages without main text, give an empty text. Pages with a
    NULL or odd url share one wrapper. Repeated rows and NULL keys stay.
    """
    wrappers = store(infer_wrappers(pages, url, page), "wrappers")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen: dict[tuple[str, str], list[bool]] = {}
        for batch in bounded(batches, "html"):
            found = []
            for host, wrapper, facts, text in zip(*(batch.column(c).to_pylist() for c in ("host", "wrapper", "facts", "html"))):
                stream, texts = read_blocks(text)
                items, places = fold(stream)
                shape = (host, _shape(items))
                if shape not in chosen:
                    if len(chosen) > 20_000:
                        chosen.clear()
                    _, old, new = align(json.loads(wrapper), items)
                    known = [[a, b, low != high] for a, b, low, high in json.loads(facts)]
                    main = main_slots(json.loads(wrapper), known)
                    role, size = dict(zip(old, main)), {place: f[:2] for place, f in zip(old, known)}
                    # A text that isn't aligned counts if others in the same elements do.
                    places_known = {path for path, ok in zip(slot_places(json.loads(wrapper)), main) if ok}
                    # Only some of a site's pages, or a single one, may have a layout around their article.
                    own = main_slots(items, [[*size.get(place, (1, 0)), True] for place in new])
                    chosen[shape] = [
                        role.get(place, path in places_known) or ok and _in_article(path)
                        for place, path, ok in zip(new, slot_places(items), own)]
                found.append("\n\n".join(t for place, (t, _) in zip(places, texts) if chosen[shape][place]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                names=[key, url, "text", "n_chars"])

    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"), F.coalesce(page, F.lit("")).alias("html"))
    kind = pages.schema[key].dataType.simpleString()
    return rows.join(wrappers.drop("pages"), "host").mapInArrow(run, f"`{key}` {kind}, `{url}` string, text string, n_chars long")
