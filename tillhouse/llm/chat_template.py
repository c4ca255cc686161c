"""A lossless chat template: rendered turns can be parsed back exactly.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi.</s>[ROLE]tool[TEXT]42[/ROLE]

Markers inside a message are escaped with a backslash after their first character, and literal
backslashes are doubled. This prevents message content from closing a turn or injecting a new one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

BOS_TOKEN = "<s>"
TRAINED_ROLE = "assistant"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    TRAINED_ROLE: ("[REPLY]", "</s>"),
}
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_ROLE = "[/ROLE]"
MARKERS = [
    BOS_TOKEN,
    ROLE,
    TEXT,
    END_ROLE,
    *(marker for pair in ROLE_DELIMITERS.values() for marker in pair),
]

_ROLE_BY_OPENER = {opener: role for role, (opener, _) in ROLE_DELIMITERS.items()}
_MARKER_PATTERN = "|".join(map(re.escape, MARKERS))
_NEEDS_ESCAPE = re.compile(rf"\\|(?={_MARKER_PATTERN}).")


def escape(text: str) -> str:
    """Escape template markers and backslashes in ``text``."""
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`, restoring the original text."""
    return re.sub(r"\\(.)", r"\1", text)


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Return the rendered (role, text) turns and the code point range of each assistant message."""
    parts = [BOS_TOKEN]
    length = len(BOS_TOKEN)
    loss_spans = []
    for role, text in turns:
        opener, closer = ROLE_DELIMITERS.get(role) or (
            ROLE + escape(role) + TEXT,
            END_ROLE,
        )
        body, start = escape(text), length + len(opener)
        if role == TRAINED_ROLE:
            loss_spans.append((start, start + len(body)))
        parts += [opener, body, closer]
        length = start + len(body) + len(closer)
    return "".join(parts), loss_spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation back into (role, text) turns."""
    parts = re.split(f"({_MARKER_PATTERN})", formatted)
    turns = []
    role = ""
    for marker, content in zip(parts[1::2], map(unescape, parts[2::2])):
        if marker == ROLE:
            role = content
        elif marker == TEXT or marker in _ROLE_BY_OPENER:
            turns.append((_ROLE_BY_OPENER.get(marker, role), content))
    return turns
