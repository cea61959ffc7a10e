"""Select elements from a page of real-world HTML, which Spark's XPath functions reject.

Like a browser, the parser infers omitted end tags, ignores unmatched ones, moves misplaced table
content in front of the table (foster parenting), and does not parse markup inside comments, scripts,
frames and templates. SVG and MathML follow the foreign content rules. The parser only locates
elements, at any depth and in linear time; they are interpreted in Spark.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from html import unescape
from html.entities import html5
from itertools import accumulate

_ATTRIBUTE_TEXT = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_TEXT = re.compile(r"[^<]*+(?:<(?![A-Za-z!?/])[^<]*+)*+")
_SCRIPT_END = r"</script[\s/>]"
# Between "<!--" and "-->", a script may contain a nested script, whose end tag does not close the outer one.
_ESCAPED = rf"(?!-->|{_SCRIPT_END})."
_INNER_SCRIPT = rf"<script[\s/>] (?:{_ESCAPED})*+ (?:{_SCRIPT_END})?"
_SCRIPT = rf"[^<]++ | <!(?=--) (?:{_INNER_SCRIPT} | {_ESCAPED})*+ | (?!{_SCRIPT_END})<"


def _compile_tokenizer(raw_text_pattern: str) -> re.Pattern:
    """Compile a regex for one markup token and its trailing text.

    The capture groups are: raw-text tag, raw content, tag, attributes, text.
    """
    return re.compile(
        rf"""<(?: {raw_text_pattern}
                | (/?[a-z][^\s/>]*+) ({_ATTRIBUTE_TEXT}) >
                | /?[a-z] .*
                | !-- (?:-?>|.*?(?:--!?>|\Z))
                | [!?/] [^>]*+ >? ) ({_TEXT.pattern})""",
        re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
    )


_HTML_TOKEN = _compile_tokenizer(
    rf"""script(?=[\s/>]) {_ATTRIBUTE_TEXT} >? (?:{_SCRIPT})*+ [^>]*+ >?
       | (style|title|textarea|iframe|noembed|noframes|xmp)(?=[\s/>]) {_ATTRIBUTE_TEXT} >?
         (.*?) (?:</\1(?=[\s/>])[^>]*+>?|\Z)"""
)
_FOREIGN_TOKEN = _compile_tokenizer(r"!\[((?-i:CDATA))\[ (.*?) (?:\]\]>|\Z)")
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#?[0-9A-Za-z]+[;=]?)")
_SELECTOR_PART = re.compile(r"\.([\w-]+)|#([\w-]+)|\[class\*='([^']*)'\]")

# Element categories from the HTML standard's tree construction algorithm.
_UNTRACKED_TAGS = frozenset(
    "html head body area base br col embed img input link meta source track wbr".split()
)
_TABLE_PARTS = frozenset("caption thead tbody tfoot tr td th".split())
_TABLE_TAGS = _TABLE_PARTS | {"table"}
_CELL_TAGS = frozenset("caption td th".split())
# SVG and MathML elements are keyed by namespace and tag name. HTML parsing resumes inside the following ones.
_HTML_INTEGRATION_POINTS = frozenset(
    "svg foreignobject,svg desc,svg title,math mi,math mo,math mn,math ms,math mtext".split(
        ","
    )
)
_FOREIGN_BREAKOUT_TAGS = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta "
    "nobr ol p pre ruby s small span strike strong sub sup table tt u ul var /br /p".split()
)
_FONT_BREAKOUT_ATTRIBUTES = frozenset({"color", "face", "size"})
_HIDDEN_TAGS = frozenset(
    {"template", "svg script", "svg style", "math script", "math style"}
)
_SCOPE_TAGS = (
    _CELL_TAGS | _HTML_INTEGRATION_POINTS | {"table", "object", "math annotation-xml"}
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = frozenset(
    "address article aside blockquote center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table ul".split()
)
_STRUCTURAL_TAGS = _BLOCK_TAGS | _SCOPE_TAGS | _TABLE_PARTS | {"select", "button"}
_LIST_ITEM_BOUNDARIES = _STRUCTURAL_TAGS - {"address", "div", "p"}

# For each start tag, the open elements it implicitly closes, each with the scope boundaries that stop the search.
_PARAGRAPH_END_RULE = ("p", _SCOPE_TAGS)
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS, [_PARAGRAPH_END_RULE]),
    **dict.fromkeys(
        ("dd", "dt"),
        [
            ("dd", _LIST_ITEM_BOUNDARIES),
            ("dt", _LIST_ITEM_BOUNDARIES),
            _PARAGRAPH_END_RULE,
        ],
    ),
    **dict.fromkeys(
        ("thead", "tbody", "tfoot"),
        [(part, {"table"}) for part in sorted(_TABLE_PARTS)],
    ),
    **dict.fromkeys(
        ("td", "th"), [(part, {"table"}) for part in ("td", "th", "caption")]
    ),
    "tr": [(part, {"table"}) for part in ("tr", "caption")],
    "li": [("li", _LIST_ITEM_BOUNDARIES), _PARAGRAPH_END_RULE],
    "option": [("option", {"select"})],
    "optgroup": [("option", {"select"}), ("optgroup", {"select"})],
    "a": [("a", _STRUCTURAL_TAGS)],
    "template": [],
}
# For each end tag, the scope boundaries that stop the search for its open element. Defaults to all structural tags.
_END_TAG_BOUNDARIES = {
    **dict.fromkeys(_STRUCTURAL_TAGS | {"a"}, _SCOPE_TAGS),
    **dict.fromkeys(_TABLE_TAGS, {"table"}),
    "li": _SCOPE_TAGS | {"ul", "ol"},
    "template": (),
}


@lru_cache(maxsize=4096)
def _parse_attributes(source: str) -> dict[str, str]:
    def decode_entity(entity: re.Match) -> str:
        # In a URL, "&copy=1" is a query parameter, not a copyright sign.
        return (
            unescape(entity[0])
            if entity[1] in html5 or entity[1][0] == "#"
            else entity[0]
        )

    pairs = reversed(_ATTRIBUTE.findall(source))
    return {
        name.lower(): _ENTITY.sub(decode_entity, "".join(value))
        for name, *value in pairs
    }


@lru_cache(maxsize=4096)
def _matches(source: str, selector: str) -> bool:
    attributes = _parse_attributes(source)
    classes = attributes.get("class", "")
    return all(
        (
            class_name in classes.split()
            if class_name
            else attributes.get("id") == html_id if html_id else substring in classes
        )
        for class_name, html_id, substring in _SELECTOR_PART.findall(selector)
    )


def _raw_element_text(tag: str, content: str) -> str:
    """Return the text that a raw-text element contributes to the page, with entities still encoded."""
    if tag == "style":
        return ""
    return content if tag in ("title", "textarea") else content.replace("&", "&amp;")


class Page:
    """A parsed HTML page whose elements are addressed by integer IDs.

    The element opened by the n-th tag has ID ``2n + 1``, a table row implied by that tag has ID
    ``2n``, and the document root has ID 0. Text segment ``n`` follows the n-th tag.
    """

    def __init__(self, html: str):
        html = html.replace("\r\n", "\n").replace("\r", "\n")
        token = _TEXT.match(html)
        self._texts, self._sources = [token[0]], [""]
        self._by_tag, self._ends = defaultdict(list), {}
        # The stack of open elements holds (tag, ID, table position). The table position is set for elements inside
        # a table but outside its cells, and is otherwise 0. Depths are also indexed by tag to avoid scanning the stack.
        self._open = [("", 0, 0)]
        self._depths = defaultdict(list)
        self._hidden_from = 0
        # ``_floors`` maps each SVG or MathML element to the depth of its enclosing HTML element.
        # ``_foreign`` holds those that are not HTML integration points.
        self._floors, self._foreign = {}, set()
        fostered_by_table = defaultdict(list)
        position = 0
        current_id = 0
        while token := (
            _FOREIGN_TOKEN if current_id in self._foreign else _HTML_TOKEN
        ).match(html, token.end()):
            raw_tag, raw_content, tag, source, text = token.groups()
            position += 1
            if tag:
                self._take(tag.lower(), source, position, current_id in self._foreign)
            elif raw_tag:
                text = _raw_element_text(raw_tag.lower(), raw_content) + text
            self._texts.append("" if self._hidden_from else text)
            self._sources.append(source)
            parent_tag, current_id, table_position = self._open[-1]
            if (
                table_position
                and not self._hidden_from
                and (parent_tag not in _TABLE_TAGS or text.strip(" \t\n\f"))
            ):
                fostered_by_table[table_position].append(position)
        if fostered_by_table:
            self._move_before_tables(fostered_by_table)

    def _take(self, tag: str, source: str, position: int, is_foreign: bool) -> None:
        if is_foreign and (
            tag in _FOREIGN_BREAKOUT_TAGS
            or tag == "font"
            and _parse_attributes(source).keys() & _FONT_BREAKOUT_ATTRIBUTES
        ):
            while self._open[-1][1] in self._foreign:
                self._close_from(len(self._open) - 1, position)
            is_foreign = False
        if tag[0] == "/":
            self._end(tag[1:], position)
        elif is_foreign or tag in ("svg", "math"):
            self._start_foreign(
                self._open[-1][0].split()[0] if is_foreign else tag,
                tag,
                source,
                2 * position + 1,
            )
        elif tag not in _UNTRACKED_TAGS:
            self._start(tag, 2 * position + 1)

    def _nearest(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching one of ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for depths in map(self._depths.get, tags) if depths], default=0
        )

    def _close_from(self, depth: int, position: int) -> None:
        while len(self._open) > depth:
            tag, element, _ = self._open.pop()
            self._depths[tag].pop()
            self._ends[element] = position
        if depth <= self._hidden_from:
            self._hidden_from = 0

    def _close(
        self, tags: Iterable[str], boundaries: Iterable[str], position: int
    ) -> None:
        """Close the innermost of ``tags`` and its open descendants, unless a descendant is in ``boundaries``."""
        depth = self._nearest(tags)
        if depth and (
            depth == len(self._open) - 1
            or depth >= self._nearest([*boundaries, "template"])
        ):
            self._close_from(depth, position)

    def _end(self, tag: str, position: int) -> None:
        parent_tag, current_id, _ = self._open[-1]
        if tag == parent_tag:
            self._close_from(len(self._open) - 1, position)
        elif (depth := self._nearest([f"svg {tag}", f"math {tag}"])) > self._floors.get(
            current_id, depth
        ):
            self._close_from(depth, position)
        else:
            self._close(
                _HEADING_TAGS if tag in _HEADING_TAGS else [tag],
                _END_TAG_BOUNDARIES.get(tag, _STRUCTURAL_TAGS),
                position,
            )

    def _start(self, tag: str, element: int) -> None:
        position, (parent_tag, _, table_position) = element // 2, self._open[-1]
        if tag in _IMPLIED_END_TAGS:
            if tag in _TABLE_PARTS and not self._depths["table"]:
                return
            if table_position and tag in _TABLE_TAGS:
                self._close_from(
                    (
                        self._nearest(["table"])
                        if tag == "table"
                        else self._nearest(_TABLE_TAGS) + 1
                    ),
                    position,
                )
            if tag in _HEADING_TAGS and parent_tag in _HEADING_TAGS:
                self._end(parent_tag, position)
            for tag_to_close, boundaries in _IMPLIED_END_TAGS[tag]:
                if self._depths[tag_to_close]:
                    self._close([tag_to_close], boundaries, position)
            if tag == "hr":
                return
            if tag in ("td", "th") and self._open[-1][0] != "tr":
                self._start("tr", element - 1)
            table_position = (
                position
                if tag == "table"
                else 0 if tag in _CELL_TAGS or tag == "template" else self._open[-1][2]
            )
        if not self._hidden_from:
            self._by_tag[tag].append(element)
        self._push(tag, element, table_position)

    def _start_foreign(
        self, namespace: str, name: str, source: str, element: int
    ) -> None:
        tag, (_, parent_id, table_position) = f"{namespace} {name}", self._open[-1]
        if source.endswith("/") and all(
            match.end() < len(source) for match in _ATTRIBUTE.finditer(source)
        ):
            return
        encoding = (
            _parse_attributes(source).get("encoding", "").lower()
            if tag == "math annotation-xml"
            else ""
        )
        if tag not in _HTML_INTEGRATION_POINTS and encoding not in (
            "text/html",
            "application/xhtml+xml",
        ):
            self._foreign.add(element)
        self._floors[element] = self._floors.get(parent_id, len(self._open) - 1)
        self._push(tag, element, table_position)

    def _push(self, tag: str, element: int, table_position: int) -> None:
        if tag in _HIDDEN_TAGS:
            self._hidden_from = self._hidden_from or len(self._open)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element, table_position))

    def _move_before_tables(self, fostered_by_table: dict[int, list[int]]) -> None:
        """Apply foster parenting: move misplaced tags and text in front of their tables and renumber all elements."""
        texts = []
        sources = []
        position_map = {}
        fostered_map = {}
        ends = {}
        for position, (text, source) in enumerate(zip(self._texts, self._sources)):
            for fostered_position in fostered_by_table.get(position, ()):
                fostered_map[fostered_position] = len(texts)
                texts.append(self._texts[fostered_position])
                sources.append(self._sources[fostered_position])
            position_map[position] = len(texts)
            texts.append("" if position in fostered_map else text)
            sources.append(source)
        # A foster-parented element may end inside a template, whose content was not moved with it.
        last_fostered = list(
            accumulate(
                position_map, lambda acc, position: fostered_map.get(position, acc)
            )
        )
        for tag, elements in self._by_tag.items():
            for index, element in enumerate(elements):
                mapping = (
                    fostered_map
                    if element // 2 in fostered_map and tag not in _TABLE_TAGS
                    else position_map
                )
                elements[index] = 2 * mapping[element // 2] + element % 2
                last_position = self._ends.get(element, len(self._texts)) - 1
                ends[elements[index]] = (
                    last_fostered if mapping is fostered_map else position_map
                )[last_position] + 1
            elements.sort()
        self._texts, self._sources, self._ends = texts, sources, ends

    def _source(self, element: int) -> str:
        return self._sources[element // 2] if element % 2 else ""

    def select(self, parent: int, tag: str, selector: str) -> list[int]:
        """Return the ``tag`` descendants of ``parent`` matching a chain of ``.class``, ``#id`` and ``[class*='']``."""
        elements = self._by_tag[tag]
        end = self._ends.get(parent, len(self._texts))
        descendants = elements[
            bisect_right(elements, parent) : bisect_left(elements, 2 * end)
        ]
        return (
            [
                element
                for element in descendants
                if _matches(self._source(element), selector)
            ]
            if selector
            else descendants
        )

    def attribute(self, element: int, name: str) -> str | None:
        """Return an attribute's decoded value, or None if the element does not have it."""
        return _parse_attributes(self._source(element)).get(name)

    def text(self, element: int) -> str:
        """Return all text inside an element, decoded and concatenated without separators."""
        segments = self._texts[element // 2 : self._ends.get(element)]
        text = "".join(segments)
        return "".join(map(unescape, segments)) if "&" in text else text

    def extents(self, elements: Iterable[int]) -> tuple[str, list[tuple[int, int]]]:
        """Return the full page text and the (start, end) offsets of each element's text within it."""
        segments = [
            unescape(segment) if "&" in segment else segment for segment in self._texts
        ]
        offsets = [0, *accumulate(map(len, segments))]
        return "".join(segments), [
            (offsets[element // 2], offsets[self._ends.get(element, -1)])
            for element in elements
        ]
