"""Words of letters and digits: A-Z folded to a-z, every other ASCII character a separator, all other characters kept."""

from __future__ import annotations

# For each byte of a UTF-8 text, the byte that takes its place.
PLAIN = bytes(b if b >= 0x80 or chr(b).islower() or chr(b).isdigit() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def plain(text: bytes | None) -> bytes:
    """``text`` with its words in lower case between spaces; empty for null."""
    return (text or b"").translate(PLAIN)
