"""Column expressions shared by the operators."""

from wordcast.functions.dates import day_from_yyyymmdd, parse_post_time, parse_term_day
from wordcast.functions.sampling import md5_keep
from wordcast.functions.text import normalize_token, split_pieces

__all__ = [
    "day_from_yyyymmdd",
    "md5_keep",
    "normalize_token",
    "parse_post_time",
    "parse_term_day",
    "split_pieces",
]
