"""SQL expression builders for parsing and normalizing manually entered text."""

from __future__ import annotations


def parse_number(text: str) -> str:
    """Parse a number with an optional sign, fractional part and surrounding spaces. Return null for other input."""
    return rf"if({text} RLIKE r'\A *[+-]?[0-9]+(\.[0-9]+)? *\z', try_cast({text} AS double), NULL)"


def normalize_text(text: str) -> str:
    """Trim surrounding spaces and convert to lowercase."""
    return f"lower(trim({text}))"
