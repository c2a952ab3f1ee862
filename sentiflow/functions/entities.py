"""Character tables used to decode text.

Both tables come from the Python standard library rather than being typed out:
the HTML 4 named character references (252 names) and the Windows-1252 code
page, whose bytes 0x80 to 0x9F differ from ISO-8859-1.
"""

from __future__ import annotations

import html.entities

# HTML 4 named character references: name (without '&' and ';') -> code point.
HTML4_ENTITIES: dict[str, int] = dict(html.entities.name2codepoint)


def _cp1252_upper_controls() -> dict[int, str]:
    """Bytes 0x80..0x9F that Windows-1252 maps to printable characters.

    Five bytes (0x81, 0x8D, 0x8F, 0x90, 0x9D) are undefined in the code page
    and are left out.
    """
    table = {}
    for byte in range(0x80, 0xA0):
        try:
            table[byte] = bytes([byte]).decode("cp1252")
        except UnicodeDecodeError:
            continue
    return table


CP1252_UPPER_CONTROLS: dict[int, str] = _cp1252_upper_controls()

# Latin-1 decoding yields U+0080..U+009F for these bytes; translating them to
# their Windows-1252 characters completes a windows-1252 decode.
LATIN1_TO_CP1252_FROM = "".join(chr(b) for b in CP1252_UPPER_CONTROLS)
LATIN1_TO_CP1252_TO = "".join(CP1252_UPPER_CONTROLS.values())
