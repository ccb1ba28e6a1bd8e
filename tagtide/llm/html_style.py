"""Resolve element styles: browser defaults, then the CSS cascade of rules and inline styles.

Only rules outside at-rules are applied. They may use type, class, id and attribute selectors, with
child and descendant combinators. Selectors with pseudo-classes or sibling combinators are ignored,
and external stylesheets are not fetched.
"""

import math
import re
from collections.abc import Iterable

from tagtide.llm.html_tree import BLOCKS, Element

# Elements that browsers do not render, or that contain only fallback content.
_HIDDEN_TAGS = (
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp
    script style template title video""".split()
)

_DEFAULT_STYLES = {
    **{
        tag: {"display": "block"}
        for tag in (*BLOCKS, "body", "caption", "legend", "option")
    },
    **{tag: {"display": "none"} for tag in _HIDDEN_TAGS},
    **{
        tag: {"display": "block", "white-space": "pre"}
        for tag in ("listing", "pre", "textarea", "xmp")
    },
}

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|text-align|visibility|white-space)\s*+:\s*+([a-z-]++)[^;!]*+(!?)"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_SIMPLE_SELECTOR = re.compile(r"\*|[.#]?[\w-]++|\[[\w-]++(?:=[^\]]*+)?\]")
_SELECTOR_STEP = re.compile(rf"\s*+(>?)\s*+((?:{_SIMPLE_SELECTOR.pattern})++)")
_SELECTOR = re.compile(rf"(?:{_SELECTOR_STEP.pattern})+\s*")
_QUOTE = re.compile("[\"']")

# An element's *keys* are the simple selectors it matches, such as ``p``, ``.ad`` and ``[open]``.
# A path holds the keys of each element from the root down.
Path = tuple[frozenset[str], ...]

# One entry per compound selector: whether it follows a child combinator, and its required keys.
_Selector = tuple[tuple[bool, frozenset[str]], ...]


class Styles:
    """Resolves ``display``, ``text-align``, ``visibility`` and ``white-space`` for elements."""

    def __init__(self, stylesheets: Iterable[str]) -> None:
        # Index rules by one key of their rightmost compound selector, so elements test only a few.
        self._rules: dict[str, dict[_Selector, dict[str, tuple]]] = {}
        selectors, depth = "", 0
        tokens = _UP_TO_BRACE.findall(
            "".join(_COMMENT.sub("", sheet) for sheet in stylesheets)
        )
        for order, (text, brace) in enumerate(tokens):
            if brace == "{":
                selectors = "" if depth else text.rpartition(";")[2]
                depth = depth + 1
                continue
            if declarations := _parse_declarations(text):
                for selector in filter(
                    None, map(_parse_selector, selectors.split(","))
                ):
                    self._add(selector, order, declarations)
            selectors, depth = "", max(depth - 1, 0)

    def path_to(self, element: Element, parent_path: Path = ()) -> Path:
        """Return ``parent_path`` extended by ``element``, or an empty path if no rules exist."""
        if not self._rules:
            return ()
        attributes = element.attributes
        keys = {"*", element.tag, f"#{attributes.get('id', '')}"}
        keys.update(f".{name}" for name in attributes.get("class", "").split())
        keys.update(
            *((f"[{name}]", f"[{name}={value}]") for name, value in attributes.items())
        )
        return *parent_path, frozenset(keys)

    def of(self, element: Element, path: Path) -> dict[str, str]:
        """Return the properties set on ``element`` itself, excluding inherited values."""
        tag, attributes = element.tag, element.attributes
        style = _DEFAULT_STYLES.get(tag, {})
        if "hidden" in attributes or tag == "dialog" and "open" not in attributes:
            style = style | {"display": "none"}
        if not path and "style" not in attributes:
            return style
        inline = _parse_declarations(attributes.get("style", "")).items()
        candidates = [
            ((important, (math.inf,), 0, value), name)
            for (name, important), value in inline
        ]
        for key in path[-1] if path else ():
            for selector, rule in self._rules.get(key, {}).items():
                if _matches_selector(selector, path):
                    candidates += zip(rule.values(), rule)
        return style | {name: candidate[-1] for candidate, name in sorted(candidates)}

    def _add(
        self, selector: _Selector, order: int, declarations: dict[tuple[str, bool], str]
    ) -> None:
        """Index a rule. Precedence is ``!important``, then specificity, then source order."""
        prefixes = [key[0] for _, keys in selector for key in keys - {"*"}]
        specificity = (
            prefixes.count("#"),
            prefixes.count(".") + prefixes.count("["),
            len(prefixes),
        )
        rule = self._rules.setdefault(min(selector[-1][1]), {}).setdefault(selector, {})
        for (name, important), value in declarations.items():
            rule[name] = max(rule.get(name, ()), (important, specificity, order, value))


def _parse_declarations(text: str) -> dict[tuple[str, bool], str]:
    """Return the last declared value for each property name and ``!important`` flag."""
    return {
        (name, bool(important)): value
        for name, value, important in _DECLARATION.findall(text.lower())
    }


def _parse_selector(text: str) -> _Selector:
    """Parse a selector into compound selectors; return an empty tuple for unsupported syntax."""

    def parse_compound(compound: str) -> frozenset[str]:
        keys = _SIMPLE_SELECTOR.findall(_QUOTE.sub("", compound))
        return frozenset(key.lower() if key[0].isalpha() else key for key in keys)

    steps = _SELECTOR_STEP.findall(text.strip()) if _SELECTOR.fullmatch(text) else ()
    return tuple(
        (bool(combinator), parse_compound(compound)) for combinator, compound in steps
    )


def _matches_selector(selector: _Selector, path: Path) -> bool:
    # Track all candidate depths at once to avoid backtracking.
    depths: Iterable[int] = [len(path) - 1]
    for is_child, keys in reversed(selector):
        matched_depths = [
            depth for depth in depths if depth >= 0 and keys <= path[depth]
        ]
        if not matched_depths:
            return False
        depths = (
            [depth - 1 for depth in matched_depths]
            if is_child
            else range(max(matched_depths))
        )
    return True
