"""SQL expressions for the ``text`` column of a files table."""

from collections.abc import Collection

EMPTY = "empty_file"
UNREADABLE = "unreadable_file"

IS_EMPTY = "(text IS NULL OR text = '')"
TEXT_BYTES = "bigint(coalesce(octet_length(text), 0))"
TEXT_SHA256 = "sha2(text, 256)"
TEXT_WITHOUT_BOM = (
    "if(startswith(text, '\N{BYTE ORDER MARK}'), substring(text, 2), text)"
)


def missing_text_reason(columns: Collection[str]) -> str:
    """Return the reason a file has no text, or null if it has text.

    In a directory scan, a null size marks a file that could not be opened.
    """
    is_unreadable = (
        "size_bytes IS NULL" if {"size_bytes", "sha256"} <= set(columns) else "false"
    )
    return f"if({IS_EMPTY}, if({is_unreadable}, '{UNREADABLE}', '{EMPTY}'), NULL)"
