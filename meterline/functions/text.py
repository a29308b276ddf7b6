"""String expressions for IDs and codes."""

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim, upper

# Each visible ASCII character has a full-width Unicode equivalent at a fixed code point offset.
_VISIBLE_ASCII = "".join(map(chr, range(ord("!"), ord("~") + 1)))
_FULL_WIDTH = "".join(chr(ord(character) + 0xFEE0) for character in _VISIBLE_ASCII)


def normalize_code(code: Column) -> Column:
    """Convert full-width characters and no-break spaces in `code` to ASCII, then trim and uppercase it."""
    return upper(
        trim(translate(code, _FULL_WIDTH + "\N{NO-BREAK SPACE}", _VISIBLE_ASCII + " "))
    )
