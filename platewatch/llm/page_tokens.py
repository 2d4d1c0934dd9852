"""Tokenize a web page into tags and text blocks, each with the features used to score it."""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import NamedTuple

from platewatch.llm.page_tree import Element, Part, parse_page

# Text density multiplier for a container with such a heading, and the fraction of its weight added to its parent.
_HEADING_BONUS = {"h1": 8, "h2": 3}
_PARENT_SHARE = 0.4
# Down-weight a container with no heading and a first block this short: it looks like a comment under an author name.
_SIGNATURE_WORDS = 5
_SIGNED_SHARE = 0.2
# A container is plain prose if this fraction of its text is outside links and nested containers.
_PLAIN_SHARE = 0.8
# Maximum word counts for a block to be short, and for suspected boilerplate without a heading to be a note.
_SHORT_WORDS = 15
_NOTE_WORDS = 30

# Feature labels for ambiguous text that resembles article content.
CONTENT_PROSE_LABELS = ("topic prose", "header prose")


class Token(NamedTuple):
    """A text block, or a tag if ``text`` is empty."""

    features: tuple[str, ...]
    text: str
    n_words: int


def tokenize_page(page: str | None) -> list[Token]:
    """Return the tags and non-empty text blocks of a page in document order. A null page has no text blocks."""
    elements, parts = parse_page(page or "")
    layout = _Layout(
        elements, [part for part in parts if part.text and not part.element.is_doubtful]
    )
    labels = _describe_suspected_boilerplate(
        elements, [part for part in parts if part.text and part.element.suspect]
    )
    position = "before" if layout.headline else "without"
    tokens = []
    for element, text, n_linked in parts:
        position = "after" if text and element is layout.headline else position
        enclosing = element if text else element.parent
        context = (
            f"{position} headline",
            layout.mark_of(enclosing),
            layout.places[enclosing],
            element.group,
        )
        if text:
            n_words = text.count(" ") + 1
            style = (
                "links"
                if 2 * n_linked > len(text)
                else "long" if n_words > _SHORT_WORDS else "short"
            )
            if not element.is_doubtful:
                tokens.append(Token(("word", *context, style), text, n_words))
            elif layout.is_central(element):
                is_lead = style == "long" or (
                    style == "short"
                    and n_words > _SIGNATURE_WORDS
                    and text[-1] in ".!?"
                )
                label = labels.get(
                    element.suspect, "header prose" if is_lead else "header note"
                )
                location = (
                    "in article"
                    if layout.mark_of(element) == "article"
                    else "in content"
                )
                tokens.append(
                    Token(("word", label, "doubtful", location), text, n_words)
                )
        else:
            tokens.append(
                Token(("tag", *context, f"of {layout.role_of(element)}"), "", 0)
            )
    return tokens


def _describe_suspected_boilerplate(
    elements: list[Element], blocks: list[Part]
) -> dict[Element, str]:
    """Label suspected boilerplate by its id or class and its text style. Elements in a panel inherit its label."""
    blocks_by_suspect = defaultdict(list)
    first_blocks = {}
    labels = {}
    for block in blocks:
        blocks_by_suspect[block.element.suspect].append(block)
        first_blocks.setdefault(block.element.box, block)
    bylined = {
        container
        for container, first in first_blocks.items()
        if container.group == "box"
        and not first.element.is_heading
        and first.text.count(" ") < _SIGNATURE_WORDS
    }
    for suspect in (element for element in elements if element.suspect is element):
        parts, roles = blocks_by_suspect[suspect], suspect.purposes
        eligible = (
            block
            for block in parts
            if block.element.box not in bylined and block.element.box.name != "article"
        )
        prose_chars = sum(len(block.text) - block.n_linked for block in eligible)
        has_title = suspect.name == "section" or any(
            block.element.is_heading for block in parts
        )
        is_note = (
            not has_title
            and 0 < sum(block.text.count(" ") + 1 for block in parts) <= _NOTE_WORDS
        )
        is_panel = prose_chars < _PLAIN_SHARE * sum(len(block.text) for block in parts)
        category = (
            "topic"
            if "named" not in roles
            else "comments" if "comments" in roles else "furniture"
        )
        labels[suspect] = (
            f"{category} {'panel' if is_panel else 'note' if is_note else 'prose'}"
        )
        if (
            parent_label := labels.get(suspect.parent.suspect)
        ) and parent_label not in CONTENT_PROSE_LABELS:
            labels[suspect] = parent_label
    return labels


class _Layout:
    """A page's declared main content, its most text-dense container, and each element's position relative to them."""

    def __init__(self, elements: list[Element], blocks: list[Part]) -> None:
        self._prose = Counter()
        self._density = Counter()
        self._bonus = defaultdict(lambda: 1)
        self._weigh_boxes(blocks)
        self._marked = self._find_marked(elements)
        self._inside = {self._marked}
        for element in elements:
            if element.parent in self._inside:
                self._inside.add(element)

        candidates = [
            element for element in elements if element in self._inside
        ] or elements
        self._densest = max(
            candidates,
            key=lambda container: self._density[container] * self._bonus[container],
        )
        if self._bonus[self._densest.parent.box] > self._bonus[self._densest]:
            self._densest = self._densest.parent.box
        # The site name may also be an h1, but its container has low text density.
        headlines = (block.element for block in blocks if block.element.name == "h1")
        self.headline = max(
            headlines,
            key=lambda h1: (h1 in self._inside, self._density[h1.box]),
            default=None,
        )
        self.places = self._find_places(elements)

    def mark_of(self, element: Element) -> str:
        """Return a label for whether the page declares its main content and, if so, whether the element is in it."""
        if element not in self._inside:
            return "outside" if self._marked else "unmarked"
        return "article" if self._marked.name == "article" else "content"

    def is_central(self, element: Element) -> bool:
        """Return whether the element is inside the declared main content or the densest container."""
        return element in self._inside or self.places[element] != "elsewhere"

    def role_of(self, element: Element) -> str:
        """Return the layout role of the content enclosed by the element's tags."""
        if element in (self._marked, self._densest):
            return "centre"
        return "furniture" if element.is_furniture else self.places[element]

    def _weigh_boxes(self, blocks: list[Part]) -> None:
        blocks_by_container = defaultdict(list)
        for block in blocks:
            blocks_by_container[block.element.box].append(block)
        for container, parts in blocks_by_container.items():
            prose_chars = sum(len(block.text) - block.n_linked for block in parts)
            self._bonus[container] = max(
                _HEADING_BONUS.get(block.element.name, 1) for block in parts
            )
            # Treat a container that only wraps a single block as a paragraph of its parent container.
            is_paragraph = (
                container.name == "div"
                and len(parts) == 1
                and 2 * prose_chars > container.n_characters
            )
            owner = container.parent.box if is_paragraph else container
            self._prose.update(dict.fromkeys({container, owner}, prose_chars))
            has_byline = (
                self._bonus[container] == 1
                and parts[0].text.count(" ") < _SIGNATURE_WORDS
            )
            weight = prose_chars * (_SIGNED_SHARE if has_byline else 1)
            self._density[owner] += weight
            self._density[owner.parent.box] += _PARENT_SHARE * weight

    def _find_marked(self, elements: list[Element]) -> Element | None:
        """Find the best element marked up as content. Teasers use the same markup but are short and lack a headline."""
        min_chars = max(self._density.values(), default=0) / 4
        candidates = [
            element
            for element in elements
            if element.purposes & {"article", "content"}
            and element.group != "inline"
            and not element.is_furniture
            if element.holds & {"h1", "main"} or element.n_characters > min_chars
        ]
        scores = {
            node: ("h1" in node.holds, node.name == "article", node.n_characters)
            for node in candidates
        }
        return max(scores, key=scores.get, default=None)

    def _find_places(self, elements: list[Element]) -> dict[Element, str]:
        """Assign each element to a layout region.

        The core is the densest container plus any nested one with far more prose. Other containers inside the core
        are insets if they are plain prose, and panels otherwise.
        """
        regions = {}
        for element in elements:
            parent_region = regions.get(element.parent, "elsewhere")
            is_body = (
                parent_region == "core"
                and self._prose[element] > 2 * self._prose[element.parent.box]
            )
            if element is self._densest or is_body:
                regions[element] = "core"
            elif element.box is element and parent_region in ("core", "inset"):
                is_plain = (
                    self._prose[element] > _PLAIN_SHARE * element.n_characters
                    or element.name == "section"
                )
                regions[element] = "inset" if is_plain else "panel"
            else:
                regions[element] = parent_region
        return regions
