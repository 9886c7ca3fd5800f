"""Terms of a text: runs of letters and digits, with A-Z in lower case.

Every character beyond ASCII counts as a letter. Texts are handled as UTF-8 bytes, where one translation and one
split find all terms.
"""

from __future__ import annotations

_TERM = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_CLEAN = bytes(b if b in _TERM else 0x20 for b in bytes(range(256)).lower())


def text_terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; none for a null text."""
    return text.translate(_CLEAN).split() if text else []
