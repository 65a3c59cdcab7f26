"""CSV dialects of spreadsheet exports. Locales with a decimal comma use a semicolon as the field separator."""

from __future__ import annotations

from dataclasses import dataclass

from leadline.functions.sql import literal

SEPARATORS = (",", ";", "\t", "|")
# Both encode quotes and newlines as single bytes that never occur within another character, so files are splittable.
ENCODINGS = ("utf-8", "windows-1252")

# Spark can decode Latin-1 but not Windows-1252, so map Latin-1 control codes to their Windows-1252 characters.
_WINDOWS_1252_CHAR_MAP = {
    chr(n): own
    for n in range(0x80, 0xA0)
    if (own := bytes([n]).decode("windows-1252", "ignore"))
}


@dataclass(frozen=True)
class Dialect:
    """A CSV field separator and encoding, validated against ``SEPARATORS`` and ``ENCODINGS``."""

    separator: str = ","
    encoding: str = "utf-8"

    def __post_init__(self) -> None:
        if self.separator not in SEPARATORS or self.encoding not in ENCODINGS:
            raise ValueError(
                f"the separator must be one of {SEPARATORS} and the encoding one of {ENCODINGS}"
            )

    def decoded(self, line_expr: str) -> str:
        """Return a SQL expression that decodes a line's raw bytes using this dialect's encoding."""
        if self.encoding == "utf-8":
            return line_expr
        control_codes, replacements = (
            literal("".join(chars)) for chars in zip(*_WINDOWS_1252_CHAR_MAP.items())
        )
        return f"translate(decode(binary({line_expr}), 'ISO-8859-1'), {control_codes}, {replacements})"


DEFAULT_DIALECT = Dialect()
