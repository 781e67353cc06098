"""Tokenizer expressions: split at a single character, lower-case, strip non-alphanumeric edges."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every piece: anything but ASCII letters and digits.
EDGE_PATTERN = r"^[^A-Za-z0-9]+|[^A-Za-z0-9]+$"

# Pieces are separated by one space character only; tabs and newlines stay inside a piece.
DELIMITER = " "


def split_pieces(text: Column, delimiter: str = DELIMITER) -> Column:
    """Split ``text`` at every occurrence of ``delimiter``, keeping empty pieces (so positions count them)."""
    return F.split(text, re.escape(delimiter), -1)


def normalize_token(piece: Column, edge_pattern: str = EDGE_PATTERN) -> Column:
    """Lower-case by full Unicode rules, then strip the edge pattern. An all-punctuation piece becomes ''."""
    return F.regexp_replace(F.lower(piece), edge_pattern, "")
