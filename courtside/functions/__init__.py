"""Column-level helpers: text parsing, names and game-clock arithmetic."""

from courtside.functions.text import (
    display_name,
    display_name_strict,
    game_date,
    int_text,
    minutes_to_seconds,
    name_key,
    nfc,
    utc_date,
)

__all__ = [
    "display_name",
    "display_name_strict",
    "game_date",
    "int_text",
    "minutes_to_seconds",
    "name_key",
    "nfc",
    "utc_date",
]
