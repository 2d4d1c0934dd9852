"""Parse a web page into elements, tags and text blocks.

Real pages have unclosed and duplicate end tags, so the parser is lenient. It runs in time linear in the page length.
Scripts, styles and elements whose tag name or role marks them as boilerplate are treated as markup and yield no text.
A keyword in a block's id or class only flags it as suspected boilerplate; scoring decides whether its text is kept.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

# Block elements by scoring group. All other elements are inline.
_BLOCK_GROUPS = {
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p pre figcaption caption summary address",
    "item": "li dt dd",
    "list": "ul ol dl blockquote figure details hgroup",
    "break": "br hr",
    "row": "table thead tbody tfoot tr",
    "cell": "td th",
    "box": "html body main article section div center header footer nav aside form fieldset menu dialog",
}
_GROUP_OF = {
    name: group for group, names in _BLOCK_GROUPS.items() for name in names.split()
}
_HEADINGS = ("headline", "heading")
# Elements with an optional end tag, and the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _GROUP_OF.keys() - {"br", "hr"},
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th", "tr"}),
}
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Tag names, and keywords in the class, id and role attributes, used to infer an element's roles.
_BOILERPLATE_ELEMENTS = frozenset(
    "nav aside footer form menu dialog button select svg object video audio canvas".split()
)
_BOILERPLATE_PATTERN = re.compile(
    r"""ads? | ad(box|slot|unit|sbygoogle) | advert.* | sponsor.* | promo | .*banner | teasers?
    | .*nav | nav(bar|igation|links) | .*menu.* | breadcrumbs? | pagination | pager | (tool|top)bar | masthead | search
    | a?side | .*sidebar | widgets? | complementary | related | recommended | popular | trending | shar(e|ing) | social
    | foot | .*footer | contentinfo | copyright | legal | byline | tags | newsletter | subscribe | signup | login
    | cookie.* | consent | gdpr | notices? | notification | alert(dialog)? | dialog | popup | modal | overlay""",
    re.VERBOSE,
)
_COMMENTS_PATTERN = re.compile(
    r".*comment(?!ar).*|repl(y|ies)|respond|responses|discussion|disqus"
)
# Keywords from the patterns above that could also be the topic of an article section.
_TOPIC_WORDS = frozenset(
    """discussion responses related recommended popular side search social sharing legal copyright consent notice
    notices notification alert dialog modal overlay foot""".split()
)
_CONTENT_WORDS = frozenset("main content article post entry story".split())
# Classes such as 'has-sidebar' or 'tag-social' describe an element's context or topic, not the element itself.
_DESCRIPTIVE_WORDS = frozenset("has with without no tag category".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe)(?=[\s>/])[^>]*+(?:(?<=/)>|.*?(?:</\1\s*+>|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")


class Element:
    """An HTML element with its inferred roles and nearest ``block`` and container (``box``), which may be itself."""

    def __init__(self, name: str, roles: set[str], parent: Element | None) -> None:
        self.name, self.purposes, self.parent = name, roles, parent or self
        self.group = _GROUP_OF.get(name, "inline")
        self.block = self if self.group != "inline" else parent.block
        self.box = (
            self
            if self.group in ("box", "cell") and "header" not in roles
            else parent.box
        )
        self.in_link = name == "a" or (parent is not None and parent.in_link)
        self.holds = {name, *roles} & {"h1", "main", "article", "content"}
        self.n_characters = 0
        self.in_article = name == "article" or (
            parent is not None and parent.in_article
        )
        self.is_furniture = self.is_markup = self.in_header = self.in_content = False
        # The nearest ancestor, or this element itself, suspected of being boilerplate or comments.
        self.suspect: Element | None = None

    @property
    def is_heading(self) -> bool:
        """Whether the element is a heading of any level."""
        return self.group in _HEADINGS

    @property
    def is_doubtful(self) -> bool:
        """Whether the element is ambiguous: in suspected boilerplate, or a non-heading in a header (lead or byline)."""
        return self.suspect is not None or (self.in_header and not self.is_heading)


class Part(NamedTuple):
    """A text block with its count of link characters, or a block-level tag if ``text`` is empty."""

    element: Element
    text: str
    n_linked: int


def parse_page(page: str) -> tuple[list[Element], list[Part]]:
    """Return the elements (parents first) and parts in document order, decoding entities and collapsing whitespace."""
    elements, events = _parse_html(page)
    _mark_boilerplate(elements)
    return elements, list(_iter_tags_and_blocks(events))


def _parse_html(page: str) -> tuple[list[Element], list[tuple[Element, str | None]]]:
    """Return the elements (parents first) and ``(element, text)`` parse events, where ``text`` is None for a tag."""
    current = root = Element("html", set(), None)
    elements, events, open_by_name, position = [root], [], defaultdict(list), 0

    def close_element(element: Element) -> None:
        nonlocal current
        while current is not element.parent:
            events.append((open_by_name[current.name].pop(), None))
            current = current.parent

    def add_text(text: str) -> None:
        events.append((current, decoded := _unescape_html(text)))
        current.n_characters += len(decoded.strip())

    for match in _MARKUP.finditer(page):
        if match.start() > position:
            add_text(page[position : match.start()])
        position = match.end()
        _, is_end_tag, name, attributes = match.groups()
        if not name or (name := name.lower()) in ("html", "head"):
            continue
        group = _GROUP_OF.get(name)
        if is_end_tag and name != "br":
            if open_by_name[name] and (
                group or open_by_name[name][-1].block is current.block
            ):
                close_element(open_by_name[name][-1])
            continue
        while name in _IMPLICITLY_CLOSED_BY.get(current.block.name, ()):
            close_element(current.block)
        is_code = open_by_name["pre"] or open_by_name["code"]
        elements.append(
            Element(name, set() if is_code else _infer_roles(name, attributes), current)
        )
        events.append((elements[-1], None))
        if name not in _VOID_ELEMENTS and (
            group or name == "a" or not attributes.endswith("/")
        ):
            current = elements[-1]
            open_by_name[name].append(current)
    add_text(page[position:])
    return elements, [*events, (root, None)]


def _unescape_html(text: str) -> str:
    # Truncate numeric references: no code point needs nine digits, and Python rejects integers with thousands of them.
    return (
        html.unescape(re.sub(r"&#0*+([0-9]{1,9})[0-9]*+|&#0++", r"&#0\1", text))
        if "&" in text
        else text
    )


def _infer_roles(name: str, attributes: str) -> set[str]:
    """Infer an element's roles: 'hidden', 'comments', 'furniture' (boilerplate), 'header', 'article' or 'content'.

    Comments and boilerplate also get 'declared' if identified by tag name or role attribute, and 'named' if
    identified by an id or class that is not a topic word.
    """
    roles = (
        {"furniture", "declared"}
        if name in _BOILERPLATE_ELEMENTS
        else {"content" if name == "main" else name}
    )
    for key, raw_value in _ATTRIBUTE.findall(attributes) if name != "body" else ():
        key, value = key.lower(), raw_value.strip("\"'")
        normalized = f"{key}={value}".lower().replace(" ", "")
        if (
            key == "hidden"
            or normalized == "aria-hidden=true"
            or (key == "style" and "display:none" in normalized)
        ):
            roles.add("hidden")
        if key in ("class", "role") or (
            key == "id" and _GROUP_OF.get(name) not in _HEADINGS
        ):
            roles.update(
                *(_infer_label_roles(name, key, label) for label in value.split())
            )
    return roles


def _infer_label_roles(name: str, key: str, label: str) -> set[str]:
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", label)}
    # Generated names such as 'x7ad3' can match keywords by accident.
    if words & _DESCRIPTIVE_WORDS or re.search("[0-9][A-Za-z]", label):
        return set()
    for role, pattern in [
        ("comments", _COMMENTS_PATTERN),
        ("furniture", _BOILERPLATE_PATTERN),
    ]:
        if matches := set(filter(pattern.fullmatch, words)):
            if key == "role":
                return {role, "declared"}
            # The ids of sections and inline anchors are often derived from the heading text.
            if matches <= _TOPIC_WORDS or (name, key, role) == (
                "section",
                "id",
                "furniture",
            ):
                return {role} if name in _GROUP_OF or key != "id" else set()
            return {role, "named"}
    return (
        {"header"}
        if "header" in words
        else {"content"} if words & _CONTENT_WORDS else set()
    )


def _mark_boilerplate(elements: list[Element]) -> None:
    for element in reversed(elements[1:]):
        roles = element.purposes
        element.is_furniture = "hidden" in roles or (
            "comments" in roles and "h1" not in element.holds
        )
        if not element.is_furniture or (
            element.in_article and not roles & {"hidden", "declared", "named"}
        ):
            element.parent.n_characters += element.n_characters
            element.parent.holds |= element.holds
    for element in elements:
        # Some sites wrap the whole page in a form, or name the wrapper after the sidebar it contains.
        parent, roles = element.parent, element.purposes
        signals = (
            element.holds & {"h1"}
            if element.name in ("nav", "aside", "footer")
            else element.holds
        )
        is_wrapper = "main" in element.holds or (
            bool(signals) and 2 * element.n_characters > elements[0].n_characters
        )
        element.in_content = parent.in_content or bool(roles & {"article", "content"})
        element.in_header = parent.in_header or ("header" in roles and not is_wrapper)
        is_suspect = element.is_furniture or ("furniture" in roles and not is_wrapper)
        element.suspect = element if is_suspect else parent.suspect
        element.is_markup = (
            parent.is_markup
            or (is_suspect and bool(roles & {"hidden", "declared"}))
            or (element.in_header and not element.in_content)
        )
        element.is_furniture = element.is_markup or element.suspect is not None


def _iter_tags_and_blocks(events: list[tuple[Element, str | None]]) -> Iterator[Part]:
    block, fragments, n_linked = None, [], 0
    for element, text in events:
        if element.parent.is_markup:
            continue
        if text is not None:
            if not element.is_markup and element.suspect is element.block.suspect:
                block = element.block
                n_linked = n_linked + element.in_link * len(text)
                fragments.append(text)
        elif element.group != "inline":
            if block_text := " ".join("".join(fragments).split()):
                yield Part(block, block_text, min(n_linked, len(block_text)))
            fragments, n_linked = [], 0
            if not element.parent.is_furniture:
                yield Part(element, "", 0)
