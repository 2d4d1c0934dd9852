"""Maximum widths of the warehouse's text columns, in code points."""

from __future__ import annotations

from dataclasses import dataclass

from platewatch.functions.text import truncate_to_width

SHORT_TEXT_WIDTH = 200
LONG_TEXT_WIDTH = 500


@dataclass(frozen=True)
class TextWidths:
    """Truncation limits for short text (e.g. names) and long text (e.g. reasons). None disables truncation."""

    short_text: int | None
    long_text: int | None

    def short(self, expr: str) -> str:
        """Truncate a string expression to the short text limit, if set."""
        return truncate_to_width(expr, self.short_text) if self.short_text else expr

    def long(self, expr: str) -> str:
        """Truncate a string expression to the long text limit, if set."""
        return truncate_to_width(expr, self.long_text) if self.long_text else expr


DECLARED_WIDTHS = TextWidths(SHORT_TEXT_WIDTH, LONG_TEXT_WIDTH)
UNLIMITED_WIDTHS = TextWidths(None, None)
