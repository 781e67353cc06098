"""Readers, cleaning ingest and writers."""

from wordcast.sources.ingest import Ingested, clean_daily_cases, clean_posts, clean_term_counts, write_ingested
from wordcast.sources.readers import english_stop_words, table, word_list
from wordcast.sources.sinks import read_vocabulary, write_partitions, write_report, write_table, write_vocabulary

__all__ = [
    "Ingested",
    "clean_daily_cases",
    "clean_posts",
    "clean_term_counts",
    "english_stop_words",
    "read_vocabulary",
    "table",
    "word_list",
    "write_ingested",
    "write_partitions",
    "write_report",
    "write_table",
    "write_vocabulary",
]
