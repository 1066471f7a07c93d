"""Terms of texts: runs of digits, letters and characters beyond ASCII, A-Z in lower case."""

from __future__ import annotations

_KEPT = [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]
_TO_TERMS = bytes(byte if byte in _KEPT else byte + 32 if 0x41 <= byte <= 0x5A else 0x20 for byte in range(256))


def terms(text: str) -> list[bytes]:
    """The text's terms in order, as UTF-8."""
    return text.encode().translate(_TO_TERMS).split()
