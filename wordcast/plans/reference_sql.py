"""Reference SQL (DuckDB dialect) stating what each exactly-defined job returns.

The statements run over views named like the raw tables (posts, term_counts, daily_cases, term_lists,
stop_words). They are written for clarity, not speed, and the test suite compares every job with its
statement. Jobs with p-values, approximate sketches or minimum-norm fits have no statement here.
"""

# Latest copy per post, its validated time, and the clean dated posts.
_POSTS = r"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) AS rn
    FROM posts WHERE post_id IS NOT NULL) WHERE rn = 1
),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(date,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]|T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z)')
    THEN try_cast(substr(date, 1, 10) || ' ' || substr(date, 12, 8) AS TIMESTAMP) END AS posted_at
  FROM latest
),
clean_posts AS (
  SELECT post_id, CAST(posted_at AS DATE) AS day, posted_at, user_name, text, fetched_at
  FROM timed WHERE posted_at IS NOT NULL
),
stop AS (
  SELECT DISTINCT lower(trim(word)) AS term FROM stop_words WHERE lang = 'en' AND trim(word) <> ''
)"""

# Tokens: split at single spaces, full lower-casing (U+0130 becomes i + U+0307), strip edges.
_TOKENS = r"""
pieces AS (
  SELECT post_id, day, unnest(range(len(s))) AS pos, unnest(s) AS piece
  FROM (SELECT post_id, day, string_split(text, ' ') AS s FROM {source} WHERE text IS NOT NULL)
),
tok AS (
  SELECT post_id, day, CAST(pos AS INTEGER) AS pos,
         regexp_replace(lower(replace(piece, 'İ', 'i' || chr(775))), '^[^A-Za-z0-9]+|[^A-Za-z0-9]+$', '', 'g') AS token
  FROM pieces
),
tokens AS (SELECT * FROM tok WHERE token <> '')"""

_DAILY_COUNTS = r"""
daily AS (
  SELECT day, token AS term, CAST(count(*) AS BIGINT) AS n FROM tokens
  WHERE length(token) >= 2 AND token NOT IN (SELECT term FROM stop) GROUP BY day, token
)"""

# Strictly parsed pre-counted rows, each distinct valid row once.
_COUNTS = r"""
clean_counts AS (
  SELECT DISTINCT batch_id, word1 AS term, CAST(trim(n) AS BIGINT) AS n, CAST(substr(date, 1, 10) AS DATE) AS day
  FROM term_counts
  WHERE word1 IS NOT NULL AND regexp_full_match(n, ' *[0-9]+ *') AND try_cast(trim(n) AS BIGINT) IS NOT NULL
    AND date IS NOT NULL AND regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(substr(date, 1, 10) AS DATE) IS NOT NULL
)"""

# The current series: latest publication per (state, real day); national values and labels.
_SERIES = r"""
cases AS (
  SELECT *, CASE WHEN regexp_full_match(CAST(date AS VARCHAR), '[0-9]{8}') THEN try_cast(
      substr(CAST(date AS VARCHAR), 1, 4) || '-' || substr(CAST(date AS VARCHAR), 5, 2) || '-' ||
      substr(CAST(date AS VARCHAR), 7, 2) AS DATE) END AS day
  FROM daily_cases
),
series AS (
  SELECT state, day, positiveIncrease AS value, positive, totalTestResultsIncrease AS tests,
         deathIncrease AS deaths, hospitalizedCurrently AS hospitalized, lastModified AS last_modified
  FROM (SELECT *, row_number() OVER (PARTITION BY state, day ORDER BY lastModified DESC) AS rn
        FROM cases WHERE day IS NOT NULL) WHERE rn = 1
),
national AS (SELECT day, CAST(value AS DOUBLE) AS value FROM series WHERE state = 'ALL' AND value IS NOT NULL),
labelled AS (
  SELECT a.day, a.value, b.value AS label FROM national a JOIN national b ON b.day = a.day + INTERVAL 1 DAY
),
kept AS (SELECT * FROM labelled WHERE day >= DATE '2024-03-01'),
split AS (
  SELECT *, CAST(row_number() OVER (ORDER BY day) - 1 AS INTEGER) AS step,
         CASE WHEN row_number() OVER (ORDER BY day) - 1 < floor(count(*) OVER () * 4 / 5) THEN 'train' ELSE 'test' END AS split
  FROM kept
),
model AS (
  SELECT regr_slope(label, value) AS slope, regr_intercept(label, value) AS intercept, count(*) AS n_train
  FROM split WHERE split = 'train'
),
forecast AS (
  SELECT s.day, s.value, s.label AS actual, m.intercept + m.slope * s.value AS predicted
  FROM split s, model m WHERE s.split = 'test'
)"""


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(blocks)


INGEST_POSTS = _with(_POSTS) + "\nSELECT * FROM clean_posts"

INGEST_TERM_COUNTS = _with(_COUNTS) + "\nSELECT batch_id, term, n, day FROM clean_counts"

INGEST_DAILY_SERIES = _with(_SERIES) + "\nSELECT * FROM series"

POST_TOKENS = _with(_POSTS, _TOKENS.format(source="(SELECT post_id, CAST(NULL AS DATE) AS day, text FROM latest)")) + "\nSELECT post_id, pos, token FROM tokens"

WORD_COUNTS = _with(_POSTS, _TOKENS.format(source="(SELECT post_id, CAST(NULL AS DATE) AS day, text FROM latest)")) + r"""
SELECT token AS term, CAST(count(*) AS BIGINT) AS n FROM tokens
WHERE length(token) >= 3 AND token NOT IN (SELECT term FROM stop) GROUP BY token"""

DAILY_WORD_COUNTS = _with(_POSTS, _TOKENS.format(source="clean_posts"), _DAILY_COUNTS) + "\nSELECT * FROM daily"

TOP_TERMS_BY_DAY = _with(_POSTS, _TOKENS.format(source="clean_posts"), _DAILY_COUNTS) + r"""
SELECT day, CAST(rnk AS INTEGER) AS rank, term, n FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, term ASC) AS rnk FROM daily) WHERE rnk <= 10"""

DAILY_POST_VOLUME = _with(_POSTS, _TOKENS.format(source="clean_posts"), _DAILY_COUNTS) + r"""
, cal AS (SELECT CAST(unnest(range(DATE '2024-01-20', DATE '2024-11-05', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT c.day,
  CAST(coalesce((SELECT count(post_id) FROM clean_posts p WHERE p.day = c.day), 0) AS BIGINT) AS posts,
  CAST(coalesce((SELECT count(text) FROM clean_posts p WHERE p.day = c.day), 0) AS BIGINT) AS with_text,
  CAST(coalesce((SELECT sum(n) FROM daily d WHERE d.day = c.day), 0) AS BIGINT) AS tokens,
  CAST(coalesce((SELECT count(*) FROM daily d WHERE d.day = c.day), 0) AS BIGINT) AS terms
FROM cal c"""

SAMPLE_POSTS = _with(_POSTS) + r"""
SELECT post_id FROM clean_posts
WHERE ('0x' || substr(md5('42:' || CAST(post_id AS VARCHAR)), 1, 8))::UBIGINT < 0.2 * 4294967296"""

VOCABULARY_FROM_POSTS = WORD_COUNTS.replace("\nSELECT token AS term", "\n, wc AS (SELECT token AS term", 1) + r""")
SELECT CAST(row_number() OVER (ORDER BY n DESC, term ASC) - 1 AS INTEGER) AS idx, term, n
FROM wc ORDER BY n DESC, term ASC LIMIT 2000"""

TERM_TOTALS = _with(_COUNTS) + "\nSELECT term, CAST(sum(n) AS BIGINT) AS n FROM clean_counts GROUP BY term"

DAILY_TERM_TOTALS = _with(_COUNTS) + "\nSELECT day, term, CAST(sum(n) AS BIGINT) AS n FROM clean_counts GROUP BY day, term"

SAMPLE_TERM_COUNTS = _with(_COUNTS) + r"""
SELECT batch_id, term, n, day FROM clean_counts
WHERE ('0x' || substr(md5('42:' || CAST(batch_id AS VARCHAR) || ':' || term), 1, 8))::UBIGINT < 0.05 * 4294967296"""

VOCABULARY_FROM_COUNTS = _with(_COUNTS) + r"""
, tt AS (SELECT term, CAST(sum(n) AS BIGINT) AS n FROM clean_counts GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY n DESC, term ASC) - 1 AS INTEGER) AS idx, term, n
FROM tt ORDER BY n DESC, term ASC LIMIT 5000"""

VOCABULARY_COVERAGE = _with(_POSTS, _TOKENS.format(source="clean_posts"), _DAILY_COUNTS, _COUNTS) + r"""
, lists AS (SELECT DISTINCT list_name, idx, term FROM term_lists)
SELECT l.list_name, l.idx, l.term,
  CAST(coalesce((SELECT sum(n) FROM daily d WHERE d.term = l.term), 0) AS BIGINT) AS in_posts,
  CAST(coalesce((SELECT sum(n) FROM clean_counts c WHERE c.term = l.term), 0) AS BIGINT) AS in_counts
FROM lists l"""

NATIONAL_SERIES = _with(_SERIES) + "\nSELECT day, value FROM national"

NEXT_DAY_LABELS = _with(_SERIES) + r"""
, v AS (SELECT state, day, CAST(value AS DOUBLE) AS value FROM series),
l AS (
  SELECT a.state, a.day, a.value, b.value AS label,
         lead(a.value) OVER (PARTITION BY a.state ORDER BY a.day) AS next_row_label
  FROM v a LEFT JOIN v b ON b.state = a.state AND b.day = a.day + INTERVAL 1 DAY
)
SELECT state, day, value, label, next_row_label FROM l
WHERE value IS NOT NULL AND (label IS NOT NULL OR next_row_label IS NOT NULL)"""

SERIES_GAPS = _with(_SERIES) + r"""
, spans AS (SELECT state, min(day) AS lo, max(day) AS hi FROM series GROUP BY state),
every AS (SELECT state, CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT e.state, e.day, 'missing' AS kind FROM every e
WHERE NOT EXISTS (SELECT 1 FROM series s WHERE s.state = e.state AND s.day = e.day)
UNION ALL
SELECT state, day, 'null_value' AS kind FROM series WHERE value IS NULL"""

DAY_COVERAGE = _with(_POSTS, _COUNTS, _SERIES) + r"""
, cal AS (SELECT CAST(unnest(range(DATE '2024-01-20', DATE '2024-11-05', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT c.day,
  EXISTS (SELECT 1 FROM clean_posts p WHERE p.day = c.day AND p.text IS NOT NULL) AS has_posts,
  EXISTS (SELECT 1 FROM clean_counts k WHERE k.day = c.day) AS has_counts,
  n.value, b.value AS label
FROM cal c LEFT JOIN national n ON n.day = c.day LEFT JOIN national b ON b.day = c.day + INTERVAL 1 DAY"""

SPLIT_BY_FRACTION = _with(_SERIES) + "\nSELECT day, step, split FROM split"

SPLIT_SUMMARY = _with(_SERIES) + r"""
SELECT count(*) FILTER (WHERE split = 'train') AS train, count(*) FILTER (WHERE split = 'test') AS test,
       CAST(floor(100 * count(*) FILTER (WHERE split = 'train') / count(*)) AS INTEGER) AS train_pct
FROM split"""

LABEL_STATS = _with(_SERIES) + r"""
SELECT count(label) AS n, avg(label) AS mean, stddev_pop(label) AS std FROM split WHERE split = 'test'"""

POOLED_LABEL_STATS = _with(_SERIES) + r"""
SELECT count(label) AS n, avg(label) AS mean, stddev_pop(label) AS std FROM split"""

FIT_AR1 = _with(_SERIES) + "\nSELECT n_train, slope, intercept FROM model"

AR1_FORECAST = _with(_SERIES) + "\nSELECT day, value, actual, predicted FROM forecast"

AR1_FORECAST_BY_STATE = _with(_SERIES) + r"""
, v AS (SELECT state, day, CAST(value AS DOUBLE) AS value FROM series WHERE value IS NOT NULL),
lab AS (
  SELECT a.state, a.day, a.value, b.value AS label FROM v a
  JOIN v b ON b.state = a.state AND b.day = a.day + INTERVAL 1 DAY WHERE a.day >= DATE '2024-03-01'
),
sp AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY state ORDER BY day) - 1
                      < floor(count(*) OVER (PARTITION BY state) * 4 / 5) THEN 'train' ELSE 'test' END AS split
  FROM lab
),
m AS (
  SELECT state, CASE WHEN min(value) < max(value) THEN regr_slope(label, value) END AS slope,
         CASE WHEN min(value) < max(value) THEN regr_intercept(label, value) END AS intercept
  FROM sp WHERE split = 'train' GROUP BY state
)
SELECT s.state, s.day, s.value, s.label AS actual, m.intercept + m.slope * s.value AS predicted
FROM sp s JOIN m USING (state) WHERE s.split = 'test'"""

ROLLING_ORIGIN_AR1 = _with(_SERIES) + r"""
SELECT t.day, count(*) AS n_train, any_value(t.label) AS actual,
       regr_intercept(h.label, h.value) + regr_slope(h.label, h.value) * any_value(t.value) AS predicted
FROM split t JOIN split h ON h.day < t.day WHERE t.split = 'test' GROUP BY t.day"""

FORECAST_ERRORS = _with(_SERIES) + r"""
SELECT day, actual, predicted, predicted - actual AS diff,
       CASE WHEN actual <> 0 THEN predicted / actual END AS ratio FROM forecast"""

FORECAST_RMSE = _with(_SERIES) + r"""
SELECT count(*) AS n, sqrt(avg(pow(predicted - actual, 2))) AS rmse FROM forecast"""

WITHIN_TOLERANCE = _with(_SERIES) + r"""
, t AS (SELECT CAST(unnest([0.1, 0.4, 0.5]) AS DOUBLE) AS tolerance)
SELECT t.tolerance, count(*) FILTER (WHERE abs(f.predicted - f.actual) <= t.tolerance * abs(f.actual)) AS n_within,
       count(*) AS n_test,
       count(*) FILTER (WHERE abs(f.predicted - f.actual) <= t.tolerance * abs(f.actual)) / count(*) AS share
FROM t, forecast f GROUP BY t.tolerance"""

RATIO_HISTOGRAM = _with(_SERIES) + r"""
, r AS (SELECT predicted / actual AS ratio FROM forecast WHERE actual <> 0),
e AS (SELECT CASE WHEN min(ratio) = max(ratio) THEN min(ratio) - 0.5 ELSE min(ratio) END AS lo,
             CASE WHEN min(ratio) = max(ratio) THEN max(ratio) + 0.5 ELSE max(ratio) END AS hi FROM r),
b AS (SELECT CAST(unnest(range(10)) AS INTEGER) AS bin)
SELECT b.bin, e.lo + b.bin * (e.hi - e.lo) / 10 AS lo, e.lo + (b.bin + 1) * (e.hi - e.lo) / 10 AS hi,
  (SELECT count(*) FROM r WHERE least(floor((r.ratio - e.lo) * 10 / (e.hi - e.lo)), 9) = b.bin) AS n
FROM b, e"""

CALIBRATION_POINTS = _with(_SERIES) + r"""
SELECT day, actual, predicted, min(actual) OVER () AS line_lo, max(actual) OVER () AS line_hi FROM forecast"""

PERSISTENCE_POINTS = _with(_SERIES) + r"""
SELECT day, 'actual' AS series, value, actual AS next_value FROM forecast
UNION ALL SELECT day, 'predicted' AS series, value, predicted AS next_value FROM forecast"""

TREND_SERIES = _with(_SERIES) + r"""
, s AS (SELECT *, CAST(row_number() OVER (ORDER BY day) - 1 AS INTEGER) AS step FROM forecast)
SELECT step, day, 'actual' AS series, actual AS y FROM s
UNION ALL SELECT step, day, 'predicted' AS series, predicted AS y FROM s"""

# Shards of the linear job's training days: days of the selected-word vectors with a value and label.
_EXAMPLES = r"""
sel AS (SELECT DISTINCT idx, term FROM term_lists WHERE list_name = 'selected'),
vec_days AS (SELECT DISTINCT c.day FROM clean_counts c JOIN sel USING (term)),
ex AS (
  SELECT l.* FROM labelled l JOIN vec_days USING (day) WHERE l.day >= DATE '2024-03-01'
),
ex_split AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY day) - 1 < floor(count(*) OVER () * 4 / 5)
                 THEN 'train' ELSE 'test' END AS split FROM ex
)"""

ASSIGN_SHARDS = _with(_COUNTS, _SERIES, _EXAMPLES) + r"""
SELECT day, CAST(((day - DATE '1970-01-01') % 4 + 4) % 4 AS INTEGER) AS shard FROM ex_split WHERE split = 'train'"""

SHARD_SIZES = _with(_COUNTS, _SERIES, _EXAMPLES) + r"""
SELECT CAST(((day - DATE '1970-01-01') % 4 + 4) % 4 AS INTEGER) AS shard, count(*) AS n_rows
FROM ex_split WHERE split = 'train' GROUP BY 1"""

BY_QUERY = {
    "ingest_posts": INGEST_POSTS,
    "ingest_term_counts": INGEST_TERM_COUNTS,
    "ingest_daily_series": INGEST_DAILY_SERIES,
    "post_tokens": POST_TOKENS,
    "word_counts": WORD_COUNTS,
    "daily_word_counts": DAILY_WORD_COUNTS,
    "top_terms_by_day": TOP_TERMS_BY_DAY,
    "daily_post_volume": DAILY_POST_VOLUME,
    "sample_posts": SAMPLE_POSTS,
    "vocabulary_from_posts": VOCABULARY_FROM_POSTS,
    "term_totals": TERM_TOTALS,
    "daily_term_totals": DAILY_TERM_TOTALS,
    "sample_term_counts": SAMPLE_TERM_COUNTS,
    "vocabulary_from_counts": VOCABULARY_FROM_COUNTS,
    "vocabulary_coverage": VOCABULARY_COVERAGE,
    "national_series": NATIONAL_SERIES,
    "next_day_labels": NEXT_DAY_LABELS,
    "series_gaps": SERIES_GAPS,
    "day_coverage": DAY_COVERAGE,
    "split_by_fraction": SPLIT_BY_FRACTION,
    "split_summary": SPLIT_SUMMARY,
    "label_stats": LABEL_STATS,
    "pooled_label_stats": POOLED_LABEL_STATS,
    "fit_ar1": FIT_AR1,
    "ar1_forecast": AR1_FORECAST,
    "ar1_forecast_by_state": AR1_FORECAST_BY_STATE,
    "rolling_origin_ar1": ROLLING_ORIGIN_AR1,
    "forecast_errors": FORECAST_ERRORS,
    "forecast_rmse": FORECAST_RMSE,
    "within_tolerance": WITHIN_TOLERANCE,
    "ratio_histogram": RATIO_HISTOGRAM,
    "calibration_points": CALIBRATION_POINTS,
    "persistence_points": PERSISTENCE_POINTS,
    "trend_series": TREND_SERIES,
    "assign_shards": ASSIGN_SHARDS,
    "shard_sizes": SHARD_SIZES,
}
