"""Format HTML list item markers: bullets, numbers, letters and Roman numerals."""

from __future__ import annotations

from string import ascii_lowercase

# The Roman numerals with their values, largest first.
_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)
_LARGEST_ROMAN = 3999
_BULLETS = ("disc", "circle", "square")


def list_marker(list_style: str, number: int, is_ordered: bool) -> str:
    """Return the marker for item ``number`` with a trailing space, or ``""`` for style ``none``.

    Unknown styles fall back to the default for the list type, and numbers that a style cannot
    represent fall back to decimal in ordered lists.
    """
    prefix, _, system = list_style.partition("-")
    if list_style == "none":
        return ""
    if system in ("alpha", "latin") and number > 0:
        label = _to_letters(number)
    elif system == "roman" and 0 < number <= _LARGEST_ROMAN:
        label = _to_roman(number)
    elif prefix == "decimal" or (is_ordered and list_style not in _BULLETS):
        label = str(number)
    else:
        return "- "
    return f"{label.upper() if prefix == 'upper' else label}. "


def _to_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, len(ascii_lowercase))
    return (_to_letters(quotient) if quotient else "") + ascii_lowercase[remainder]


def _to_roman(number: int) -> str:
    parts = []
    for numeral, value in _NUMERALS.items():
        count, number = divmod(number, value)
        parts.append(numeral * count)
    return "".join(parts)
