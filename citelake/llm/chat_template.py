"""Chat template: render and parse turns with role markers and reversible escaping."""

from __future__ import annotations

import re

WINDOW_START = "<s>"
_MARKERS = {
    "system": ("<<SYS>>\n", "\n<</SYS>>"),
    "user": ("[INST]\n", "\n[/INST]"),
    "assistant": ("[ANSWER]\n", "</s>"),
}
# Other roles use a generic format: [ROLE]tool[TEXT] ... [END]
_ROLE = "[ROLE]"
_TEXT = "[TEXT]\n"
_END = "\n[END]"

_ALL_MARKERS = (WINDOW_START, *sum(_MARKERS.values(), ()), _ROLE, _TEXT, _END)
CONTROL_STRINGS = tuple(marker.strip() for marker in _ALL_MARKERS)

# Escaping inserts a backslash after the first character of a control string. If backslashes are
# already there, another is added, so removing one always restores the original text.
_ESCAPABLE = re.compile(
    "|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS)
)
_ESCAPED = re.compile(rf"({_ESCAPABLE.pattern})\\")
_ANY_MARKER = re.compile(f"({'|'.join(map(re.escape, _ALL_MARKERS))})")
_ROLE_BY_OPENER = {opener: role for role, (opener, _) in _MARKERS.items()}


def escape(text: str) -> str:
    """Escape every control string in ``text``, leaving all other text unchanged."""
    return _ESCAPABLE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return _ESCAPED.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening marker, escaped text and closing marker."""
    opener, closer = _MARKERS.get(role) or (f"{_ROLE}{escape(role)}{_TEXT}", _END)
    return opener, escape(text), closer


def parse_window(window: str) -> list[tuple[str, str]]:
    """Parse a rendered window into the role and original text of each turn."""
    parts = _ANY_MARKER.split(window)
    turns, role = [], ""
    for marker, content in zip(parts[1::2], map(unescape, parts[2::2])):
        if marker == _ROLE:
            role = content
        elif marker == _TEXT or marker in _ROLE_BY_OPENER:
            turns.append((_ROLE_BY_OPENER.get(marker, role), content))
    return turns
