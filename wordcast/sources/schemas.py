"""Declared schemas of the raw inputs. Readers never infer types."""

from pyspark.sql import types as T

POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("user_location", T.StringType()),
        T.StructField("user_followers", T.LongType()),
        T.StructField("user_verified", T.BooleanType()),
        T.StructField("date", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("hashtags", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("is_repost", T.BooleanType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

TERM_COUNTS = T.StructType(
    [
        T.StructField("word1", T.StringType()),
        T.StructField("n", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

DAILY_CASES = T.StructType(
    [
        T.StructField("date", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("positive", T.LongType()),
        T.StructField("positiveIncrease", T.LongType()),
        T.StructField("totalTestResultsIncrease", T.LongType()),
        T.StructField("deathIncrease", T.LongType()),
        T.StructField("hospitalizedCurrently", T.LongType()),
        T.StructField("lastModified", T.TimestampNTZType()),
    ]
)

TERM_LISTS = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("idx", T.IntegerType()),
        T.StructField("term", T.StringType()),
    ]
)

STOP_WORDS = T.StructType([T.StructField("lang", T.StringType()), T.StructField("word", T.StringType())])

BY_NAME = {
    "posts": POSTS,
    "term_counts": TERM_COUNTS,
    "daily_cases": DAILY_CASES,
    "term_lists": TERM_LISTS,
    "stop_words": STOP_WORDS,
}
