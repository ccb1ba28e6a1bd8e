"""Parse a web page into an element tree, inserting implied tags.

Follows the HTML standard's tree construction rules where they affect the position or visibility of
text. Any string parses to a tree in linear time.
"""

import re
from dataclasses import dataclass, field
from html import unescape

# As in browsers, elements nested deeper than this become siblings. Their text is kept.
MAX_DEPTH = 128

# Tag names grouped by their role in the HTML standard's parsing rules.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("thead tbody tfoot".split())
BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr li listing main menu nav ol p pre search section summary
    table ul xmp""".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_FOREIGN = frozenset("math svg".split())
_TABLE_CONTAINERS = ROW_GROUPS | {"table", "tr"}
_TABLE_PARTS = ROW_GROUPS | CELLS | {"caption", "tr"}
_SCOPE = CELLS | {"caption", "object", "table", "template"}
_ITEM_SCOPE = (_SCOPE | BLOCKS) - {"address", "div", "p"}

# Maps a start tag to the open elements it closes and the scope boundaries that stop the search.
_IMPLICIT_CLOSE_RULES = {
    "a": ({"a"}, _SCOPE | BLOCKS),
    "button": ({"button"}, _SCOPE),
    "dd": ({"dd", "dt"}, _ITEM_SCOPE),
    "dt": ({"dd", "dt"}, _ITEM_SCOPE),
    "li": ({"li"}, _ITEM_SCOPE),
    "optgroup": ({"optgroup"}, _SCOPE | {"select"}),
    "option": ({"option"}, _SCOPE | {"select"}),
    "rp": ({"rp", "rt"}, _SCOPE | {"ruby"}),
    "rt": ({"rp", "rt"}, _SCOPE | {"ruby"}),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<closing>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")


@dataclass
class Element:
    """An HTML element whose children are elements and text strings."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)

    def elements(self, tags: frozenset[str] | set[str]) -> list["Element"]:
        """Return the child elements whose tag is in ``tags``."""
        return [
            node
            for node in self.children
            if not isinstance(node, str) and node.tag in tags
        ]


def parse(html: str) -> tuple[Element, list[str]]:
    """Parse ``html`` and return the root element and the text of its screen stylesheets."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, stylesheets, pos = _TreeBuilder(), [], 0
    while markup := _MARKUP.search(html, pos):
        builder.text(_unescape(html[pos : markup.start()]))
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["closing"]:
            builder.end(tag)
        elif tag:
            attributes = _parse_attributes(markup["attributes"])
            is_open = builder.start(tag, attributes, markup["attributes"].endswith("/"))
            if tag in ("listing", "pre", "textarea") and html.startswith("\n", pos):
                pos += 1
            if is_open and tag in _RAW_TEXT:
                end = (
                    re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                    .search(html, pos)
                    .start()
                )
                raw_text, pos = html[pos:end], end
                builder.text(_unescape(raw_text) if tag == "textarea" else raw_text)
                if tag == "style" and attributes.get("media", "all") in (
                    "all",
                    "screen",
                ):
                    stylesheets.append(raw_text)
    builder.text(_unescape(html[pos:]))
    return builder.open[0], stylesheets


def _unescape(text: str) -> str:
    # Python refuses to parse integers with thousands of digits; they are invalid code points anyway.
    return unescape(_OVERLONG_REFERENCE.sub("&#0;", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(source))
    return {name.lower(): _unescape("".join(value)) for name, *value in matches}


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("html")]

    def text(self, text: str) -> None:
        if text and not (self.open[-1].tag in _TABLE_CONTAINERS and text.isspace()):
            self._insert(text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> bool:
        """Handle a start tag and return whether its element remains open for content."""
        if tag == "html":
            self.open[0].attributes.update(attributes)
        if tag in ("html", "head", "colgroup"):
            return False
        if tag in _TABLE_PARTS and not self._prepare_table(tag):
            return False
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[tag])
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag in HEADINGS and self.open[-1].tag in HEADINGS:
            self.open.pop()
        if tag == "table" and self.open[-1].tag in _TABLE_CONTAINERS:
            self._close({"table"}, ())
        if len(self.open) > MAX_DEPTH and tag not in _TABLE_PARTS:
            del self.open[MAX_DEPTH:]

        element = Element(tag, attributes)
        if tag in _TABLE_PARTS:
            self.open[-1].children.append(element)
        else:
            self._insert(element)
        if (
            tag in _VOID
            or self_closing
            and (tag in _FOREIGN or self._find(_FOREIGN, ()))
        ):
            return False
        self.open.append(element)
        return True

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start("br", {})
        elif tag == "p":
            if not self._close({"p"}, _SCOPE):
                self._insert(Element("p"))
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close({tag}, ("table", "template"))
        elif tag == "li":
            self._close({tag}, _SCOPE | {"ol", "ul"})
        elif tag in BLOCKS or tag in ("button", "object"):
            self._close(HEADINGS if tag in HEADINGS else {tag}, _SCOPE)
        elif tag == "template":
            self._close({tag}, ())
        elif tag != "body" and (depth := self._find({tag}, _SCOPE)):
            # Closing a misnested inline element leaves any unclosed block inside it open.
            misnested = any(element.tag in BLOCKS for element in self.open[depth:])
            del self.open[depth : depth + 1 if misnested else None]

    def _prepare_table(self, tag: str) -> bool:
        """Unwind to a table part's parent, adding implied tags. Return False outside a table."""
        table_depth = self._find({"table"}, ("template",))
        if not table_depth:
            return False
        parent_tags, implied_tag = (
            ({"tr"}, "tr") if tag in CELLS else (ROW_GROUPS, "tbody")
        )
        if tag in ROW_GROUPS or tag == "caption":
            del self.open[table_depth + 1 :]
        elif parent_depth := self._find(parent_tags, ("table",)):
            del self.open[parent_depth + 1 :]
        else:
            self.start(implied_tag, {})
        return True

    def _insert(self, node: Element | str) -> None:
        if self.open[-1].tag not in _TABLE_CONTAINERS:
            self.open[-1].children.append(node)
        else:
            # Content outside a table's cells renders before its rows, as with foster parenting.
            self.open[self._find({"table"}, ())].children.append(node)

    def _find(self, tags, boundary_tags) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in boundary_tags:
                break
        return 0

    def _close(self, tags, boundary_tags) -> bool:
        if depth := self._find(tags, boundary_tags):
            del self.open[depth:]
        return depth > 0
