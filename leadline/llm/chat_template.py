r"""Format and parse conversation turns using the chat template.

    <s>
    [SYS]Be brief.[/SYS]
    [INST]What does <\/s> mean?[/INST]
    [ANS]The end of an answer.</s>
    [ROLE]tool[/ROLE]Any other role is named.[/TURN]

Text is escaped by doubling backslashes and inserting one after the first character of each control string.
This prevents text from being parsed as template markup and is fully reversible.
"""

from __future__ import annotations

import re

BOS_PREFIX = "<s>\n"

_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
_CLOSING_TAGS = [*(closing for _, closing in _ROLE_DELIMITERS.values()), "[/TURN]"]
CONTROL_STRINGS = [
    "<s>",
    *(opening for opening, _ in _ROLE_DELIMITERS.values()),
    "[ROLE]",
    "[/ROLE]",
    *_CLOSING_TAGS,
]

_ROLE_BY_OPENING_TAG = {
    opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()
}
_ESCAPE_PATTERN = re.compile("|".join(map(re.escape, ["\\", *CONTROL_STRINGS])))
_UNESCAPE_PATTERN = re.compile(r"\\(.)")
_TURN_PATTERN = re.compile(
    rf"(?:({'|'.join(map(re.escape, _ROLE_BY_OPENING_TAG))})|\[ROLE\](.*?)\[/ROLE\])(.*?)(?:{'|'.join(map(re.escape, _CLOSING_TAGS))})\n",
    re.DOTALL,
)


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """Return the turn as a template line, with the start and end offsets of its escaped text."""
    opening, closing = _ROLE_DELIMITERS.get(role) or (
        f"[ROLE]{escape(role)}[/ROLE]",
        "[/TURN]",
    )
    body = escape(text)
    return f"{opening}{body}{closing}\n", len(opening), len(opening) + len(body)


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into ``(role, text)`` pairs."""
    return [
        (_ROLE_BY_OPENING_TAG.get(opening_tag) or unescape(role), unescape(text))
        for opening_tag, role, text in _TURN_PATTERN.findall(formatted_text)
    ]
