"""Parse HTML into text blocks, grouped by their tag path from the root, and group those paths by region.

A container element opens a region, unless it is a section or is nested in an article. Regions are numbered in order of
first appearance, starting at 0 for the body. Each records its ``parent``, the ``last`` region number in its subtree, and
its ``anchor``: itself if it is named or is a landmark, otherwise its parent's anchor. A path's ``weight`` is the product
of the weights of its tags and names (class, id and role); ``bond`` includes only the factors below its region's root.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa

_PATH_TYPE = pa.struct(
    {
        "tag": pa.string(),
        "weight": pa.float64(),
        "bond": pa.float64(),
        "link_chars": pa.int32(),
        "blocks": pa.list_(pa.struct({"place": pa.int32(), "text": pa.string()})),
    }
)
REGIONS_TYPE = pa.list_(
    pa.struct(
        dict.fromkeys(("number", "parent", "last", "anchor"), pa.int32())
        | {"paths": pa.list_(_PATH_TYPE)}
    )
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt figcaption figure li ol p pre summary table th tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())

# Score multipliers for text inside landmark tags. A header inside an article counts as content and is not penalized.
_CONTENT_TAG_WEIGHTS = {"article": 5.0, "main": 3.0}
_BOILERPLATE_TAG_WEIGHTS = dict.fromkeys(
    "aside dialog footer header menu nav".split(), 0.001
) | {"form": 0.1}

# Text directly inside a container is less likely to be prose than text in a paragraph.
_BARE_TEXT_WEIGHT = 1 / 3

# Maps a start tag to the open blocks that it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS | {"p"}, HEADING_TAGS
)

# Words in a class, id or role that indicate boilerplate. A name made up entirely of these words gets the full penalty;
# otherwise the weight is raised to the power of their fraction of the name.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr login masthead menu
    modal nav navbar navigation newsletter pager pagination popup promo replies reply share sharing sidebar signup
    sponsor sponsored subscribe toolbar topbar trending""".split()
)
_BOILERPLATE_NAME_WEIGHT = 0.01

# Words used for both boilerplate and article content, and their weights inside and outside an article or main element.
_AMBIGUOUS_WORDS = frozenset(
    "alert copyright disclaimer discussion foot header notice recommended related search side social widget".split()
)
_AMBIGUOUS_IN_STORY = 0.8
_AMBIGUOUS_ELSEWHERE = 0.3

# Names containing one of these words describe the page rather than the element, e.g. has-sidebar or comments-open.
_QUALIFIERS = frozenset("category closed enabled has no open tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>iframe|noscript|script|style|template|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class _Region:
    number: int = 0
    parent: int = 0
    last: int = 0
    anchor: int = 0
    paths: list[_Path] = field(default_factory=list)


@dataclass(eq=False)
class _Path:
    """A path of block-level tags. ``stories`` holds the content tags (article, main) that occur along it."""

    region: _Region
    tag: str = "body"
    stories: frozenset[str] = frozenset()
    weight: float = 1.0
    bond: float = 1.0
    link_chars: int = 0
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.region.paths.append(self)

    def as_row(self) -> tuple:
        weight = self.weight * (_BARE_TEXT_WEIGHT if self.tag in _CONTAINER_TAGS else 1)
        return self.tag, weight, self.bond, self.link_chars, self.blocks


class _ElementAttributes(NamedTuple):
    """The words in an element's names, the highest boilerplate fraction of any one name, and whether it is hidden."""

    words: frozenset[str]
    furniture_share: float
    hidden: bool


class _Element(NamedTuple):
    tag: str
    path: _Path
    in_link: bool
    hidden: bool


@lru_cache(maxsize=1024)
def _parse_attributes(rest: str, with_id: bool) -> _ElementAttributes:
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(rest)
    }
    names = " ".join(
        attributes.get(name, "") for name in ("class", "role", "id")[: 2 + with_id]
    ).split()
    word_sets = (
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} for name in names
    )
    word_sets = [words for words in word_sets if words and not words & _QUALIFIERS]
    boilerplate_ratio = max(
        (len(words & _BOILERPLATE_WORDS) / len(words) for words in word_sets), default=0
    )
    hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    return _ElementAttributes(frozenset().union(*word_sets), boilerplate_ratio, hidden)


class _PageParser:
    def __init__(self) -> None:
        self.regions = [_Region()]
        self.paths: dict[tuple, _Path] = {(): _Path(self.regions[0])}
        self.stack = [_Element("body", self.paths[()], False, False)]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.pieces: list[str] = []
        self.n_blocks = 0
        self.after_break = False

    def text(self, fragment: str) -> None:
        element = self.stack[-1]
        if fragment and not element.hidden:
            fragment = html.unescape(
                re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", fragment)
                if "&#" in fragment
                else fragment
            )
            self.pieces.append(fragment)
            self.after_break &= fragment.isspace()
            element.path.link_chars += element.in_link and len(fragment.strip())

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.stack[-1].path.blocks.append((self.n_blocks, text))
            self.n_blocks += 1
        self.pieces.clear()

    def start(self, tag: str, rest: str) -> None:
        if tag == "hr" or tag == "br" and self.after_break:
            self.end_block()
        elif tag == "br":
            self.text(" ")
            self.after_break = True
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, rest)
        elif tag not in _VOID_TAGS and (tag == "a" or not rest.endswith("/")):
            self._start_inline(tag, rest)

    def end(self, tag: str) -> None:
        if not self.depths[tag]:
            return
        depth = self.depths[tag][-1]
        if self.stack[depth - 1].path is not self.stack[-1].path:
            self.end_block()
        while len(self.stack) > depth:
            self.depths[self.stack.pop().tag].pop()

    def _push(self, element: _Element) -> None:
        self.depths[element.tag].append(len(self.stack))
        self.stack.append(element)

    def _start_inline(self, tag: str, rest: str) -> None:
        if tag == "a":
            self.end("a")
        parent = self.stack[-1]
        hidden = (
            parent.hidden
            or tag in _CONTROL_TAGS
            or _parse_attributes(rest, False).hidden
        )
        if hidden or tag in ("a", "code"):
            self._push(
                _Element(
                    tag,
                    parent.path,
                    parent.in_link or tag == "a" and "href" in rest.lower(),
                    hidden,
                )
            )

    def _start_block(self, tag: str, rest: str) -> None:
        self.end_block()
        self.end("p")
        while self.stack[-1].path.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.end(self.stack[-1].path.tag)
        attrs = _parse_attributes(rest, tag not in HEADING_TAGS)
        parent = self.stack[-1]
        path = self._extend(parent.path, tag, attrs)
        self._push(_Element(tag, path, parent.in_link, attrs.hidden or parent.hidden))

    def _extend(self, parent: _Path, tag: str, attrs: _ElementAttributes) -> _Path:
        """Get or create the child path. Unnamed regions and articles are keyed by position, other regions by name."""
        damping = (
            1.0
            if tag == "header" and parent.stories
            else _BOILERPLATE_TAG_WEIGHTS.get(tag, 1.0)
        )
        damping *= _BOILERPLATE_NAME_WEIGHT**attrs.furniture_share
        if attrs.words & _AMBIGUOUS_WORDS:
            damping *= _AMBIGUOUS_IN_STORY if parent.stories else _AMBIGUOUS_ELSEWHERE
        opens_region = (
            tag == "article"
            or tag in _CONTAINER_TAGS
            and tag != "section"
            and "article" not in parent.stories
        )
        region_key = (
            attrs.words if attrs.words and tag != "article" else len(self.paths)
        )
        path_key = parent, tag, damping, opens_region and region_key
        if path_key not in self.paths:
            content_tags = parent.stories | ({tag} & _CONTENT_TAG_WEIGHTS.keys())
            weight = (
                parent.weight
                * damping
                * (_CONTENT_TAG_WEIGHTS[tag] if content_tags != parent.stories else 1)
            )
            if opens_region:
                region_id = len(self.regions)
                is_named = attrs.words or tag in _CONTENT_TAG_WEIGHTS or damping < 1
                anchor = region_id if is_named else parent.region.anchor
                self.regions.append(
                    _Region(region_id, parent.region.number, region_id, anchor)
                )
                self.paths[path_key] = _Path(
                    self.regions[-1], tag, content_tags, weight
                )
            else:
                self.paths[path_key] = _Path(
                    parent.region, tag, content_tags, weight, parent.bond * damping
                )
        return self.paths[path_key]


def extract_tag_paths(markup: str) -> list[tuple]:
    """Return the regions and paths that contain text, as ``REGIONS_TYPE``. Accepts any string, even malformed HTML."""
    parser, cursor = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(markup):
        parser.text(markup[cursor : match.start()])
        cursor = match.end()
        if match["closing"]:
            parser.end(match["tag"].lower())
        elif match["tag"]:
            parser.start(match["tag"].lower(), match["rest"])
    parser.text(markup[cursor:])
    parser.end_block()
    for region in reversed(parser.regions):
        parser.regions[region.parent].last = max(
            parser.regions[region.parent].last, region.last
        )
    return [
        (region.number, region.parent, region.last, region.anchor, paths)
        for region in parser.regions
        if (paths := [path.as_row() for path in region.paths if path.blocks])
    ]
