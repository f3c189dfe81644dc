"""Independent DuckDB statements of what the batch jobs compute.

Each constant is one self-contained query over the raw tables registered as
views named ``game_pages``, ``game_lines``, ``works_raw`` and ``tags_raw``. The
tests run them in DuckDB and compare the rows with the Spark jobs. They share
the cleaning and matching steps below as common table expressions.
"""

# Text read as a number (spaces trimmed) or as an integer; else null.
_NUMBER = ("CASE WHEN regexp_full_match(trim({x}), "
           "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
           "THEN CAST(trim({x}) AS DOUBLE) END")
_INTEGER = ("CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') "
            "THEN TRY_CAST(trim({x}) AS BIGINT) END")
# Title key: lower case, drop (...) spans, non [a-z0-9 ] to space, collapse, trim.
_NORM = ("trim(regexp_replace(regexp_replace(regexp_replace(lower({x}), "
         "'\\([^)]*\\)', '', 'g'), '[^a-z0-9 ]', ' ', 'g'), ' +', ' ', 'g'))")


def number(x: str) -> str:
    return _NUMBER.format(x=x)


def integer(x: str) -> str:
    return _INTEGER.format(x=x)


def norm(x: str) -> str:
    return _NORM.format(x=x)


WORKS_CTE = """
works_src AS (
  SELECT nullif(creation_date, '') AS creation_date, nullif(language, '') AS language,
         nullif(restricted, '') AS restricted, nullif(complete, '') AS complete,
         nullif(word_count, '') AS word_count, nullif(tags, '') AS tags
  FROM works_raw),
works_clean AS (
  SELECT creation_date, language, complete, word_count, tags FROM works_src
  WHERE creation_date IS NOT NULL AND word_count IS NOT NULL AND tags IS NOT NULL),
tags_src AS (
  SELECT nullif(id, '') AS id, nullif(type, '') AS type, nullif(name, '') AS name,
         nullif(canonical, '') AS canonical, nullif(cached_count, '') AS cached_count,
         nullif(merger_id, '') AS merger_id
  FROM tags_raw),
tags_clean AS (
  SELECT id, name, canonical, cached_count, merger_id FROM tags_src
  WHERE type = 'Fandom' AND name IS NOT NULL),
tokens AS (
  SELECT unnest(string_split(tags, '+')) AS tag_id, """ + number("word_count") + """ AS wc
  FROM works_clean),
fandoms AS (
  SELECT t.name AS fandom_name, count(*) AS fic_count, avg(k.wc) AS avg_word_count,
         sum(""" + number("t.cached_count") + """) AS cached_count
  FROM tokens k JOIN tags_clean t ON k.tag_id = t.id
  GROUP BY t.name)
"""

GAMES_CTE = """
lines AS (
  SELECT line FROM game_lines WHERE NOT regexp_full_match(line, '\\s*')),
records AS (
  SELECT CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
  FROM lines),
raw_games AS (
  SELECT j->>'$.appid' AS appid, j->>'$.name' AS name, j->>'$.developer' AS developer,
         j->>'$.publisher' AS publisher, j->>'$.price' AS price,
         j->>'$.initialprice' AS initialprice, j->>'$.discount' AS discount,
         j->>'$.owners' AS owners, j->>'$.average_forever' AS average_forever,
         j->>'$.average_2weeks' AS average_2weeks, j->>'$.median_forever' AS median_forever,
         j->>'$.median_2weeks' AS median_2weeks, j->>'$.ccu' AS ccu,
         j->>'$.positive' AS positive, j->>'$.negative' AS negative
  FROM records),
complete_games AS (
  SELECT * FROM raw_games
  WHERE appid IS NOT NULL AND name IS NOT NULL AND developer IS NOT NULL
    AND publisher IS NOT NULL AND price IS NOT NULL AND initialprice IS NOT NULL
    AND discount IS NOT NULL AND owners IS NOT NULL AND average_forever IS NOT NULL
    AND average_2weeks IS NOT NULL AND median_forever IS NOT NULL
    AND median_2weeks IS NOT NULL AND ccu IS NOT NULL AND positive IS NOT NULL
    AND negative IS NOT NULL),
typed_games AS (
  SELECT """ + integer("appid") + """ AS appid, name, developer, publisher, discount, owners,
         """ + integer("average_forever") + """ AS average_forever,
         """ + integer("average_2weeks") + """ AS average_2weeks,
         """ + integer("median_forever") + """ AS median_forever,
         """ + integer("median_2weeks") + """ AS median_2weeks,
         """ + integer("ccu") + """ AS ccu,
         """ + integer("positive") + """ AS positive,
         """ + integer("negative") + """ AS negative,
         """ + number("price") + """ / 100.0 AS price_usd,
         """ + number("initialprice") + """ / 100.0 AS initialprice_usd,
         TRY_CAST(nullif(regexp_extract(replace(owners, ',', ''), '^(\\d+)\\s*\\.\\.', 1), '')
                  AS DOUBLE) AS owners_low,
         TRY_CAST(nullif(regexp_extract(replace(owners, ',', ''), '\\.\\.\\s*(\\d+)$', 1), '')
                  AS DOUBLE) AS owners_high
  FROM complete_games),
games AS (
  SELECT appid, name, developer, publisher, discount, owners, average_forever,
         average_2weeks, median_forever, median_2weeks, ccu, positive, negative,
         price_usd, initialprice_usd, owners_low, owners_high,
         (owners_low + owners_high) / 2.0 AS owners_mid,
         positive + negative AS total_reviews,
         CASE WHEN positive + negative > 0
              THEN CAST(positive AS DOUBLE) / (positive + negative) END AS rating,
         price_usd * ((owners_low + owners_high) / 2.0) AS estimated_revenue
  FROM typed_games)
"""

MATCH_CTE = """
fandoms_keyed AS (
  SELECT *, """ + norm("fandom_name") + """ AS tag_norm FROM fandoms),
games_keyed AS (
  SELECT *, """ + norm("name") + """ AS name_norm FROM games),
pairs AS (
  SELECT g.*, f.fandom_name, f.fic_count, f.avg_word_count, f.cached_count, f.tag_norm
  FROM games_keyed g JOIN fandoms_keyed f ON g.name_norm = f.tag_norm
  {pair_filter}),
matched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY appid, tag_norm
      ORDER BY fic_count DESC, fandom_name, name NULLS FIRST, developer NULLS FIRST,
               publisher NULLS FIRST) AS rn
    FROM pairs) WHERE rn = 1),
metrics AS (
  SELECT *, CASE WHEN rating > 0.8 THEN 1 ELSE 0 END AS is_top_rated,
         CASE WHEN fic_count > 0 THEN CAST(average_forever AS DOUBLE) / fic_count END
           AS avg_per_tag,
         CASE WHEN fic_count > 0 THEN CAST(median_forever AS DOUBLE) / fic_count END
           AS med_per_tag,
         CASE WHEN fic_count > 0 THEN CAST(ccu AS DOUBLE) / fic_count END AS ccu_per_tag
  FROM matched),
metric_rows AS (
  SELECT * FROM metrics
  WHERE avg_per_tag IS NOT NULL AND med_per_tag IS NOT NULL AND ccu_per_tag IS NOT NULL),
medians AS (
  SELECT quantile_disc(avg_per_tag, 0.5) AS m_avg, quantile_disc(med_per_tag, 0.5) AS m_med,
         quantile_disc(ccu_per_tag, 0.5) AS m_ccu
  FROM metric_rows),
flagged AS (
  SELECT k.*,
         CASE WHEN avg_per_tag > m_avg THEN 1 ELSE 0 END AS avg_above_med,
         CASE WHEN med_per_tag > m_med THEN 1 ELSE 0 END AS med_above_med,
         CASE WHEN ccu_per_tag > m_ccu THEN 1 ELSE 0 END AS ccu_above_med
  FROM metric_rows k, medians),
analysis AS (
  SELECT *, avg_above_med + med_above_med + ccu_above_med AS female_engagement_score,
         CASE WHEN avg_above_med + med_above_med + ccu_above_med >= 2 THEN 1 ELSE 0 END
           AS is_high_female_engagement,
         CAST(is_top_rated AS VARCHAR) ||
         CAST(CASE WHEN avg_above_med + med_above_med + ccu_above_med >= 2 THEN 1 ELSE 0 END
              AS VARCHAR) AS rating_engagement_combo
  FROM flagged)
"""


def _with(*ctes: str, pair_filter: str = "") -> str:
    body = ",\n".join(c.strip() for c in ctes)
    return "WITH " + body.replace("{pair_filter}", pair_filter) + "\n"


_ALL = (WORKS_CTE, GAMES_CTE, MATCH_CTE)
_NO_EMPTY = "WHERE g.name_norm <> '' AND f.tag_norm <> ''"

CLEAN_GAMES_SQL = _with(GAMES_CTE) + "SELECT * FROM games"

CLEAN_WORKS_SQL = _with(WORKS_CTE) + "SELECT * FROM works_clean"

CLEAN_TAGS_SQL = _with(WORKS_CTE) + "SELECT * FROM tags_clean"

FANDOM_ROLLUP_SQL = _with(WORKS_CTE) + """
SELECT fandom_name, fic_count, avg_word_count, CAST(cached_count AS DOUBLE) AS cached_count
FROM fandoms"""

# Each work's tags and fandoms, once each; equal works are told apart by their row.
WORK_SETS_CTE = """
work_rows AS (SELECT row_number() OVER () AS w, tags, word_count FROM works_clean),
work_tokens AS (SELECT DISTINCT w, unnest(string_split(tags, '+')) AS id FROM work_rows),
work_fandoms AS (SELECT DISTINCT w, t.name FROM work_tokens k JOIN tags_clean t ON k.id = t.id),
fandom_sizes AS (SELECT name, count(*) AS n FROM work_fandoms GROUP BY name)"""

FANDOM_CROSSOVERS_SQL = _with(WORKS_CTE, WORK_SETS_CTE) + """
, pairs AS (
  SELECT a.name AS fandom_a, b.name AS fandom_b, count(*) AS shared_works
  FROM work_fandoms a JOIN work_fandoms b ON a.w = b.w AND a.name < b.name GROUP BY ALL)
SELECT fandom_a, fandom_b, shared_works,
       shared_works::DOUBLE / (a.n + b.n - shared_works) AS overlap
FROM pairs JOIN fandom_sizes a ON fandom_a = a.name JOIN fandom_sizes b ON fandom_b = b.name"""

FANDOM_CONTENT_MIX_SQL = _with(WORKS_CTE, WORK_SETS_CTE) + """
, content AS (
  SELECT DISTINCT w, t.type, t.name FROM work_tokens k JOIN tags_raw t ON k.id = t.id
  WHERE t.type IN ('Rating', 'ArchiveWarning', 'Category') AND t.name <> '')
SELECT f.name AS fandom_name, c.type AS tag_type, c.name AS tag_name, count(*) AS works,
       count(*)::DOUBLE / any_value(s.n) AS share
FROM work_fandoms f JOIN content c ON f.w = c.w JOIN fandom_sizes s ON s.name = f.name
GROUP BY ALL"""

TAG_HOME_FANDOMS_SQL = _with(WORKS_CTE, WORK_SETS_CTE) + """
, carried AS (
  SELECT DISTINCT w, t.id, t.type, nullif(t.name, '') AS name FROM work_tokens k JOIN tags_raw t ON k.id = t.id
  WHERE t.type IN ('Character', 'Relationship')),
totals AS (SELECT id, type, name, count(*) AS works FROM carried GROUP BY ALL),
homes AS (
  SELECT c.id, c.type, c.name, f.name AS fandom, count(*) AS n
  FROM carried c JOIN work_fandoms f ON c.w = f.w GROUP BY c.id, c.type, c.name, f.name
  QUALIFY row_number() OVER (PARTITION BY c.id, c.type, c.name ORDER BY count(*) DESC, f.name) = 1)
SELECT t.id AS tag_id, t.type AS tag_type, t.name AS tag_name, works, fandom AS home_fandom,
       coalesce(n, 0) AS home_works, coalesce(n, 0)::DOUBLE / works AS share
FROM totals t LEFT JOIN homes h ON h.id = t.id AND h.type = t.type AND h.name IS NOT DISTINCT FROM t.name"""

# Tags are linked through their title and their mergers; each title reaches all titles of its franchise.
FRANCHISE_WORKS_SQL = _with(WORKS_CTE, WORK_SETS_CTE).replace("WITH ", "WITH RECURSIVE ", 1) + """
, titled AS (
  SELECT id, name, merger_id, coalesce(nullif(""" + norm("name") + """, ''), '=' || name) AS title FROM tags_clean),
merged AS (SELECT a.title AS one, b.title AS other FROM titled a JOIN titled b ON a.merger_id = b.id OR a.id = b.id),
links AS (SELECT one, other FROM merged UNION SELECT other, one FROM merged),
reached AS (
  SELECT title AS start, title AS title FROM titled
  UNION SELECT start, l.other FROM reached r JOIN links l ON l.one = r.title),
placed AS (
  SELECT id, name, franchise FROM titled JOIN
    (SELECT start, min(title) AS franchise FROM reached GROUP BY start) ON start = title),
sizes AS (SELECT franchise, min(id) AS franchise_id, count(DISTINCT id) AS tags FROM placed GROUP BY franchise),
main AS (
  SELECT franchise, fandom_name FROM (SELECT DISTINCT franchise, name FROM placed) JOIN fandoms ON name = fandom_name
  QUALIFY row_number() OVER (PARTITION BY franchise ORDER BY fic_count DESC, fandom_name) = 1),
carried AS (SELECT DISTINCT w, franchise FROM work_tokens JOIN placed USING (id))
SELECT franchise_id, any_value(fandom_name) AS main_fandom, any_value(sizes.tags) AS tags, count(*) AS works,
       avg(""" + number("word_count") + """) AS avg_word_count
FROM carried JOIN work_rows USING (w) JOIN sizes USING (franchise) JOIN main USING (franchise)
GROUP BY franchise_id"""

COMPARABLE_GAME_REVENUE_SQL = _with(*_ALL) + """
, paid AS (
  SELECT appid, price_usd, rating, estimated_revenue,
         appid IN (SELECT appid FROM matched WHERE appid IS NOT NULL) AS has_fandom
  FROM games WHERE appid IS NOT NULL AND rating IS NOT NULL AND estimated_revenue IS NOT NULL AND price_usd > 0
  QUALIFY row_number() OVER (PARTITION BY appid ORDER BY price_usd, rating, estimated_revenue) = 1)
SELECT g.appid, g.price_usd, g.rating, g.estimated_revenue, c.appid AS control_appid,
       c.rating AS control_rating, c.estimated_revenue AS control_revenue
FROM paid g LEFT JOIN paid c ON NOT c.has_fandom AND c.price_usd = g.price_usd
WHERE g.has_fandom
QUALIFY row_number() OVER (PARTITION BY g.appid ORDER BY abs(g.rating - c.rating), c.appid) = 1"""

PUBLISHER_FAN_WORKS_SQL = _with(*_ALL, WORK_SETS_CTE) + """
, listed AS (
  SELECT DISTINCT lower(publisher) AS publisher_clean, appid, estimated_revenue FROM games WHERE appid IS NOT NULL),
drawn AS (
  SELECT DISTINCT publisher_clean, l.appid, fandom_name FROM listed l JOIN matched m ON l.appid = m.appid),
fans AS (
  SELECT publisher_clean, count(DISTINCT w) AS fan_works
  FROM drawn JOIN work_fandoms f ON f.name = fandom_name GROUP BY ALL),
found AS (
  SELECT publisher_clean, count(DISTINCT appid) AS matched_games, count(DISTINCT fandom_name) AS fandoms
  FROM drawn GROUP BY ALL)
SELECT l.publisher_clean, count(DISTINCT appid) AS games, coalesce(any_value(matched_games), 0) AS matched_games,
       sum(estimated_revenue) AS total_revenue, coalesce(any_value(fandoms), 0) AS fandoms,
       coalesce(any_value(fan_works), 0) AS fan_works
FROM listed l LEFT JOIN found f ON f.publisher_clean = l.publisher_clean
LEFT JOIN fans w ON w.publisher_clean = l.publisher_clean GROUP BY l.publisher_clean"""

_COMPLETE_RECORD = " AND ".join(f"j->>'$.{field}' IS NOT NULL" for field in [
    "appid", "name", "developer", "publisher", "price", "initialprice", "discount", "owners", "average_forever",
    "average_2weeks", "median_forever", "median_2weeks", "ccu", "positive", "negative"])

ENGAGEMENT_BY_GAME_TAG_SQL = _with(*_ALL) + """
, game_tags AS (
  SELECT DISTINCT """ + integer("j->>'$.appid'") + """ AS appid, unnest(json_keys(j, '$.tags')) AS game_tag
  FROM records WHERE json_type(j, '$.tags') = 'OBJECT' AND """ + _COMPLETE_RECORD + """)
SELECT game_tag, count(*) AS games, sum(is_top_rated)::BIGINT AS top_rated_games,
       sum(is_high_female_engagement)::BIGINT AS high_engagement_games,
       avg(estimated_revenue) FILTER (price_usd > 0) AS avg_estimated_revenue
FROM analysis LEFT JOIN game_tags USING (appid) GROUP BY game_tag"""

TOP_FANDOMS_SQL = _with(WORKS_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY fic_count DESC, fandom_name) AS INTEGER) AS rank,
       fandom_name, fic_count, avg_word_count, CAST(cached_count AS DOUBLE) AS cached_count
FROM fandoms ORDER BY fic_count DESC, fandom_name LIMIT 20"""

TAG_USAGE_COUNTS_SQL = _with(WORKS_CTE) + """
SELECT t.id AS tag_id, t.type, t.cached_count, count(*) AS uses
FROM tokens k JOIN tags_src t ON k.tag_id = t.id
GROUP BY t.id, t.type, t.cached_count"""

UNKNOWN_TAG_TOKENS_SQL = _with(WORKS_CTE) + """
SELECT tag_id AS token, count(*) AS occurrences
FROM tokens WHERE tag_id NOT IN (SELECT id FROM tags_src WHERE id IS NOT NULL)
GROUP BY tag_id"""

TITLE_NORMAL_FORMS_SQL = _with(WORKS_CTE, GAMES_CTE) + """
SELECT source, title, """ + norm("title") + """ AS title_norm,
       """ + norm("title") + """ AS title_main
FROM (SELECT DISTINCT 'game' AS source, name AS title FROM games
      UNION SELECT DISTINCT 'fandom', fandom_name FROM fandoms)"""

EMPTY_KEY_TITLES_SQL = _with(WORKS_CTE, GAMES_CTE) + """
SELECT DISTINCT source, title
FROM (SELECT 'game' AS source, name AS title FROM games
      UNION ALL SELECT 'fandom', fandom_name FROM fandoms)
WHERE """ + norm("title") + " = ''"

TITLE_JOIN_PAIRS_SQL = _with(*_ALL) + """
SELECT appid, name, fandom_name, tag_norm FROM pairs"""

MATCH_TITLES_SQL = _with(*_ALL) + """
SELECT appid, name, name_norm, tag_norm, fandom_name, fic_count, avg_word_count FROM matched"""

MATCH_TITLES_NO_EMPTY_KEYS_SQL = _with(*_ALL, pair_filter=_NO_EMPTY) + """
SELECT appid, name, name_norm, tag_norm, fandom_name, fic_count, avg_word_count FROM matched"""

MATCH_COUNTS_SQL = _with(*_ALL) + """
SELECT (SELECT count(*) FROM pairs) AS exact_pairs, (SELECT count(*) FROM pairs) AS main_pairs,
       (SELECT count(*) FROM matched) AS combined"""

FANDOM_KEY_COLLISIONS_SQL = _with(*_ALL) + """
SELECT tag_norm, count(*) AS fandoms, CAST(sum(fic_count) AS BIGINT) AS total_fic_count,
       arg_min(fandom_name, (-fic_count, fandom_name)) AS kept_fandom
FROM fandoms_keyed GROUP BY tag_norm HAVING count(*) >= 2"""

ENGAGEMENT_ANALYSIS_SQL = _with(*_ALL) + """
SELECT appid, tag_norm, fandom_name, fic_count, avg_word_count, price_usd, rating,
       estimated_revenue, avg_per_tag, med_per_tag, ccu_per_tag,
       CAST(avg_above_med AS INTEGER) AS avg_above_med,
       CAST(med_above_med AS INTEGER) AS med_above_med,
       CAST(ccu_above_med AS INTEGER) AS ccu_above_med,
       CAST(female_engagement_score AS INTEGER) AS female_engagement_score,
       CAST(is_high_female_engagement AS INTEGER) AS is_high_female_engagement,
       CAST(is_top_rated AS INTEGER) AS is_top_rated, rating_engagement_combo
FROM analysis"""

_COMBO_COUNTS = """
SELECT rating_engagement_combo, count(*) AS count FROM analysis GROUP BY 1"""

COMBO_COUNTS_SQL = _with(*_ALL) + _COMBO_COUNTS

COMBO_COUNTS_NO_EMPTY_KEYS_SQL = _with(*_ALL, pair_filter=_NO_EMPTY) + _COMBO_COUNTS

REVENUE_BY_COMBO_SQL = _with(*_ALL) + """
SELECT rating_engagement_combo, min(estimated_revenue) AS min_estimated_revenue,
       max(estimated_revenue) AS max_estimated_revenue,
       avg(estimated_revenue) AS avg_estimated_revenue,
       quantile_disc(estimated_revenue, 0.5) AS median_estimated_revenue,
       count(*) AS group_count
FROM analysis WHERE price_usd > 0 GROUP BY 1"""

WORD_COUNT_BY_COMBO_SQL = _with(*_ALL) + """
SELECT rating_engagement_combo, min(avg_word_count) AS min_word_count_per_game,
       max(avg_word_count) AS max_word_count_per_game,
       avg(avg_word_count) AS avg_word_count_per_game,
       quantile_disc(avg_word_count, 0.5) AS median_word_count_per_game,
       count(*) AS group_count
FROM analysis GROUP BY 1"""

RATIO_MEDIANS_SQL = _with(*_ALL) + """
SELECT m_avg AS avg_per_tag_median, m_med AS med_per_tag_median, m_ccu AS ccu_per_tag_median
FROM medians"""

RATING_ENGAGEMENT_CORRELATION_SQL = _with(*_ALL) + """
SELECT ratio, pairs,
       CASE WHEN pairs >= 2 AND vr > 0 AND vx > 0 THEN r END AS pearson
FROM (
  SELECT 'avg_per_tag' AS ratio, count(*) AS pairs, corr(rating, avg_per_tag) AS r,
         var_pop(rating) AS vr, var_pop(avg_per_tag) AS vx FROM analysis WHERE rating IS NOT NULL
  UNION ALL
  SELECT 'med_per_tag', count(*), corr(rating, med_per_tag), var_pop(rating),
         var_pop(med_per_tag) FROM analysis WHERE rating IS NOT NULL
  UNION ALL
  SELECT 'ccu_per_tag', count(*), corr(rating, ccu_per_tag), var_pop(rating),
         var_pop(ccu_per_tag) FROM analysis WHERE rating IS NOT NULL)"""

_NUMERIC_GAME_COLUMNS = [
    "discount", "average_forever", "average_2weeks", "median_forever", "median_2weeks",
    "ccu", "positive", "negative", "price_usd", "initialprice_usd", "owners_low",
    "owners_high", "owners_mid", "total_reviews", "rating", "estimated_revenue"]

NUMERIC_GAMES_CTE = """
numeric_games AS (
  SELECT """ + number("discount") + """ AS discount, """ + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" for c in _NUMERIC_GAME_COLUMNS[1:]) + """
  FROM games),
long_games AS (
  """ + "\n  UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS x FROM numeric_games"
                           for c in _NUMERIC_GAME_COLUMNS) + """)
"""

PROFILE_RAW_ARCHIVE_SQL = _with(WORKS_CTE) + """
SELECT 'works_raw' AS source, 'language' AS column_name, language AS value, count(*) AS count
FROM works_src GROUP BY language
UNION ALL SELECT 'works_raw', 'complete', complete, count(*) FROM works_src GROUP BY complete
UNION ALL SELECT 'works_raw', 'restricted', restricted, count(*) FROM works_src
  GROUP BY restricted
UNION ALL SELECT 'works_raw', '*', NULL, count(*) FROM works_src
UNION ALL SELECT 'tags_raw', 'type', type, count(*) FROM tags_src GROUP BY type
UNION ALL SELECT 'tags_raw', 'canonical', canonical, count(*) FROM tags_src GROUP BY canonical
UNION ALL SELECT 'tags_raw', '*', NULL, count(*) FROM tags_src"""

PROFILE_CLEAN_ARCHIVE_SQL = _with(WORKS_CTE) + """
SELECT 'works_cleaned' AS source, 'language' AS column_name, language AS value,
       count(*) AS count
FROM works_clean GROUP BY language
UNION ALL SELECT 'works_cleaned', 'complete', complete, count(*) FROM works_clean
  GROUP BY complete
UNION ALL SELECT 'works_cleaned', '*', NULL, count(*) FROM works_clean
UNION ALL SELECT 'tags_cleaned', 'canonical', canonical, count(*) FROM tags_clean
  GROUP BY canonical
UNION ALL SELECT 'tags_cleaned', '*', NULL, count(*) FROM tags_clean"""

_DISTINCT_FIELDS = ["appid", "name", "price", "initialprice", "discount", "owners",
                    "average_forever", "average_2weeks", "ccu", "positive", "negative"]

PROFILE_RAW_GAMES_SQL = _with(GAMES_CTE) + """
, fields AS (
  SELECT """ + ", ".join(f"j->>'$.{c}' AS {c}" for c in _DISTINCT_FIELDS) + """ FROM records)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL "
    f"THEN 1 ELSE 0 END) AS distinct_values FROM fields" for c in _DISTINCT_FIELDS) + """
UNION ALL SELECT '*', count(*) FROM fields"""

PROFILE_GAMES_SQL = _with(GAMES_CTE, NUMERIC_GAMES_CTE) + """
SELECT column_name, avg(x) AS mean, quantile_disc(x, 0.5) AS median,
       stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value
FROM long_games GROUP BY column_name"""

GAME_COLUMN_MODES_SQL = _with(GAMES_CTE, NUMERIC_GAMES_CTE) + """
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, frequency FROM (
  SELECT column_name, x AS value, count(*) AS frequency,
         row_number() OVER (PARTITION BY column_name
                            ORDER BY count(*) DESC, x ASC NULLS FIRST) AS rank
  FROM long_games GROUP BY column_name, x)
WHERE rank <= 5"""

TOP_RATED_SPLIT_SQL = _with(GAMES_CTE) + """
SELECT CAST(CASE WHEN rating > 0.8 THEN 1 ELSE 0 END AS INTEGER) AS is_top_rated,
       count(*) AS games
FROM games GROUP BY 1"""

GAMES_LOWERCASED_TEXT_SQL = _with(GAMES_CTE) + """
SELECT appid, lower(name) AS name_clean, lower(developer) AS developer_clean,
       lower(publisher) AS publisher_clean
FROM games"""

OWNER_RANGE_PARSE_FAILURES_SQL = _with(GAMES_CTE) + """
SELECT appid, owners, owners_low, owners_high FROM games
WHERE owners_low IS NULL OR owners_high IS NULL"""

_WORD_COUNTS = "wc AS (SELECT " + number("word_count") + " AS w FROM works_clean)"

PROFILE_WORKS_SQL = _with(WORKS_CTE, _WORD_COUNTS) + """
SELECT count(w) AS numeric_works, avg(w) AS mean_word_count,
       quantile_disc(w, 0.5) AS median_word_count, stddev_samp(w) AS stddev_word_count,
       min(w) AS min_word_count, max(w) AS max_word_count,
       CAST(count(*) FILTER (WHERE w > 10000) AS DOUBLE) / count(*) AS long_fic_share
FROM wc"""

WORD_COUNT_MODES_SQL = _with(WORKS_CTE, _WORD_COUNTS) + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, w ASC NULLS FIRST) AS INTEGER) AS rank,
       w AS word_count, count(*) AS works
FROM wc GROUP BY w ORDER BY count(*) DESC, w ASC NULLS FIRST LIMIT 5"""

LONG_FIC_SPLIT_SQL = _with(WORKS_CTE, _WORD_COUNTS) + """
SELECT CAST(CASE WHEN w > 10000 THEN 1 ELSE 0 END AS INTEGER) AS is_long_fic, count(*) AS works
FROM wc GROUP BY 1"""

WORKS_LANGUAGE_FOLDED_SQL = _with(WORKS_CTE) + """
SELECT lower(language) AS language_clean, count(*) AS works FROM works_clean GROUP BY 1"""

REPEATED_RAW_ROWS_SQL = _with(WORKS_CTE, GAMES_CTE) + """
SELECT 'works_raw' AS source, sum(c) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE c > 1) AS repeated_groups, sum(c) - count(*) AS extra_copies
FROM (SELECT creation_date, language, restricted, complete, word_count, tags,
             count(*) AS c FROM works_src GROUP BY ALL)
UNION ALL
SELECT 'game_lines', sum(c), count(*), count(*) FILTER (WHERE c > 1), sum(c) - count(*)
FROM (SELECT line, count(*) AS c FROM lines GROUP BY line)"""

STAGE_ROW_COUNTS_SQL = _with(WORKS_CTE, GAMES_CTE) + """
SELECT 'game_lines_read' AS stage, count(*) AS rows FROM lines
UNION ALL SELECT 'games_cleaned', count(*) FROM games
UNION ALL SELECT 'works_raw', count(*) FROM works_src
UNION ALL SELECT 'works_cleaned', count(*) FROM works_clean
UNION ALL SELECT 'tags_raw', count(*) FROM tags_src
UNION ALL SELECT 'tags_cleaned', count(*) FROM tags_clean"""

PAGES_CTE = """
pages_utc AS (
  SELECT page, timezone('UTC', fetched_at) AS fetched_at, body FROM game_pages),
valid_pages AS (
  SELECT page, fetched_at, body FROM pages_utc
  WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)),
keyed_entries AS (
  SELECT page, fetched_at, body,
         CAST(generate_subscripts(json_keys(body), 1) - 1 AS INTEGER) AS pos,
         unnest(json_keys(body)) AS entry_key
  FROM valid_pages),
entry_values AS (
  SELECT page, fetched_at, pos, entry_key,
         json_extract(body, '$."' || replace(entry_key, '"', '\\"') || '"') AS v
  FROM keyed_entries),
typed_entries AS (
  SELECT *, json_type(v) = 'OBJECT' AS is_record, json_type(v, '$.appid') AS id_type,
         v->>'$.appid' AS id_text
  FROM entry_values),
entries AS (
  SELECT page, fetched_at, pos, entry_key, is_record, v,
         is_record AND (id_type IS NULL OR id_type = 'NULL'
              OR (id_type = 'VARCHAR' AND id_text = '')
              OR (id_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(id_text AS DOUBLE) = 0)
              OR (id_type = 'BOOLEAN' AND id_text = 'false'))
           AS backfilled,
         CASE WHEN is_record THEN
           CASE WHEN id_type IS NULL OR id_type = 'NULL' OR (id_type = 'VARCHAR' AND id_text = '')
                     OR (id_type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                         AND TRY_CAST(id_text AS DOUBLE) = 0)
                     OR (id_type = 'BOOLEAN' AND id_text = 'false')
                THEN coalesce(CASE WHEN regexp_full_match(trim(entry_key), '[+-]?[0-9]+')
                                   THEN CAST(TRY_CAST(trim(entry_key) AS BIGINT) AS VARCHAR) END,
                              entry_key)
                ELSE id_text END
         END AS appid
  FROM typed_entries),
ranked_records AS (
  SELECT *, row_number() OVER (PARTITION BY appid ORDER BY fetched_at, pos, page) AS seen
  FROM entries WHERE is_record),
kept AS (
  SELECT appid, entry_key, page, fetched_at, pos, v->>'$.name' AS name, v
  FROM ranked_records WHERE seen = 1)
"""

EXPLODE_PAGE_ENTRIES_SQL = _with(PAGES_CTE) + """
SELECT page, fetched_at, pos, entry_key, is_record, appid FROM entries"""

INGEST_CATALOGUE_PAGES_SQL = _with(PAGES_CTE) + """
SELECT appid, entry_key, page, fetched_at, name FROM kept"""

CATALOGUE_PAGE_COUNTS_SQL = _with(PAGES_CTE) + """
SELECT page, records, CAST(sum(records) OVER (ORDER BY page) AS BIGINT) AS running_total
FROM (SELECT p.page, CAST(count(k.appid) AS BIGINT) AS records
      FROM (SELECT DISTINCT page FROM pages_utc) p LEFT JOIN kept k ON k.page = p.page
      GROUP BY p.page)"""

CATALOGUE_INGEST_REPORT_SQL = _with(PAGES_CTE) + """
SELECT g.page, g.fetched_at,
       coalesce(CASE WHEN json_valid(g.body) THEN json_type(g.body) = 'OBJECT' END, false) AS valid,
       count(e.pos) AS entries,
       count(e.pos) FILTER (WHERE NOT e.is_record) AS non_records,
       count(e.pos) FILTER (WHERE e.backfilled) AS backfilled,
       count(e.pos) FILTER (WHERE e.is_record AND k.appid IS NULL) AS repeats,
       count(k.appid) AS kept
FROM pages_utc g
LEFT JOIN entries e ON e.page = g.page AND e.fetched_at = g.fetched_at
LEFT JOIN kept k ON k.appid = e.appid AND k.fetched_at = e.fetched_at AND k.page = e.page
                AND k.pos = e.pos
GROUP BY g.page, g.fetched_at, g.body"""

FLATTEN_CATALOGUE_RECORDS_SQL = _with(PAGES_CTE) + """
SELECT appid, CASE WHEN json_type(v, '$.tags') = 'NULL' THEN NULL
                   ELSE json_extract(v, '$.tags')::VARCHAR END AS tags_json,
       v->>'$.languages' AS languages, v->>'$.genre' AS genre
FROM kept"""

QUARANTINE_BAD_RECORDS_SQL = _with(GAMES_CTE) + """
SELECT 'game_pages' AS source, CAST(page AS VARCHAR) AS item,
       timezone('UTC', fetched_at) AS fetched_at
FROM game_pages
WHERE NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
UNION ALL
SELECT 'game_lines', line, NULL FROM lines
WHERE NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)"""

RESOLVE_TAG_MERGERS_SQL = """
WITH RECURSIVE t AS (
  SELECT nullif(id, '') AS id, nullif(merger_id, '') AS merger_id FROM tags_raw),
link AS (
  SELECT id, merger_id AS parent FROM t
  WHERE merger_id IS NOT NULL AND merger_id <> id AND merger_id IN (SELECT id FROM t)),
walk(id, step, node, path) AS (
  SELECT id, 0, id, [id] FROM t
  UNION ALL
  SELECT w.id, w.step + 1, l.parent, list_append(w.path, l.parent)
  FROM walk w JOIN link l ON l.id = w.node
  WHERE NOT list_contains(w.path, l.parent)),
last_step AS (
  SELECT w.id, w.node AS cur, w.step, l.parent AS p
  FROM walk w JOIN (SELECT id, max(step) AS s FROM walk GROUP BY id) m
    ON m.id = w.id AND m.s = w.step
  LEFT JOIN link l ON l.id = w.node),
cycle_root AS (
  SELECT e.id, min(w.node) AS root
  FROM last_step e
  JOIN walk entry ON entry.id = e.id AND entry.node = e.p
  JOIN walk w ON w.id = e.id AND w.step >= entry.step
  WHERE e.p IS NOT NULL GROUP BY e.id),
resolved AS (
  SELECT e.id, coalesce(c.root, e.cur) AS root_id FROM last_step e
  LEFT JOIN cycle_root c ON c.id = e.id)
SELECT r.id, r.root_id, CAST(min(w.step) AS INTEGER) AS hops
FROM resolved r JOIN walk w ON w.id = r.id AND w.node = r.root_id
GROUP BY r.id, r.root_id"""

UPSERT_CATALOGUE_LATEST_SQL = _with(PAGES_CTE) + """
SELECT appid, page, fetched_at, name, ccu FROM (
  SELECT appid, page, fetched_at, v->>'$.name' AS name,
         """ + integer("v->>'$.ccu'") + """ AS ccu,
         row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, pos DESC, page DESC) AS r
  FROM entries WHERE is_record)
WHERE r = 1"""

# Main-title key: lower case, drop (...) spans, cut at the first ':', finish.
_MAIN = ("trim(regexp_replace(regexp_replace(split_part(regexp_replace(lower({x}), "
         "'\\([^)]*\\)', '', 'g'), ':', 1), '[^a-z0-9 ]', ' ', 'g'), ' +', ' ', 'g'))")


def main_key(x: str) -> str:
    return _MAIN.format(x=x)


_EXACT_PAIRS = """pairs AS (
  SELECT g.*, f.fandom_name, f.fic_count, f.avg_word_count, f.cached_count, f.tag_norm
  FROM games_keyed g JOIN fandoms_keyed f ON g.name_norm = f.tag_norm
  {pair_filter}),"""
_MAIN_PAIRS = """pairs AS (
  SELECT g.*, f.fandom_name, f.fic_count, f.avg_word_count, f.cached_count, f.tag_norm
  FROM games_keyed g JOIN fandoms_keyed f ON g.name_norm = f.tag_norm
  UNION
  SELECT g.*, f.fandom_name, f.fic_count, f.avg_word_count, f.cached_count, f.tag_norm
  FROM games_keyed g JOIN fandoms_keyed f
    ON """ + main_key("g.name") + " = " + main_key("f.fandom_name") + """),"""
assert _EXACT_PAIRS in MATCH_CTE
MAIN_MATCH_CTE = MATCH_CTE.replace(_EXACT_PAIRS, _MAIN_PAIRS)

MATCH_TITLES_MAIN_TITLE_SQL = _with(WORKS_CTE, GAMES_CTE, MAIN_MATCH_CTE) + """
SELECT appid, name, tag_norm, fandom_name, fic_count, avg_word_count FROM matched"""

COMBO_COUNTS_MAIN_TITLE_SQL = _with(WORKS_CTE, GAMES_CTE, MAIN_MATCH_CTE) + _COMBO_COUNTS

_LINE_RECORDS = """lines AS (
  SELECT line FROM game_lines WHERE NOT regexp_full_match(line, '\\s*')),
records AS (
  SELECT CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
  FROM lines),"""
_LINE_APPID = "SELECT j->>'$.appid' AS appid,"
assert _LINE_RECORDS in GAMES_CTE and _LINE_APPID in GAMES_CTE
PAGE_GAMES_CTE = GAMES_CTE.replace(_LINE_RECORDS, """records AS (
  SELECT v AS j, appid AS kept_appid FROM kept),""").replace(
    _LINE_APPID, "SELECT CASE WHEN regexp_full_match(trim(kept_appid), '[+-]?[0-9]+') "
                 "THEN kept_appid END AS appid,")

CLEAN_CATALOGUE_PAGES_SQL = _with(PAGES_CTE, PAGE_GAMES_CTE) + "SELECT * FROM games"

COMBO_COUNTS_FROM_PAGES_SQL = _with(PAGES_CTE, WORKS_CTE, PAGE_GAMES_CTE, MATCH_CTE) + \
    _COMBO_COUNTS

_PREFERRED = ["appid", "name", "developer", "publisher", "score_rank", "owners",
              "average_forever", "average_2weeks", "median_forever", "median_2weeks", "ccu",
              "price", "initialprice", "discount", "tags", "languages", "genre"]

EXPORT_CATALOGUE_CSV_SQL = _with(PAGES_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY coalesce(p.i, 1000), k.key) AS INTEGER) AS position,
       k.key AS column_name
FROM (SELECT DISTINCT unnest(json_keys(v)) AS key FROM kept) k
LEFT JOIN (SELECT unnest(""" + "[" + ", ".join(f"'{c}'" for c in _PREFERRED) + "]" + """) AS key,
                  generate_subscripts(""" + "[" + ", ".join(f"'{c}'" for c in _PREFERRED) + "]" + """, 1) AS i) p
  ON p.key = k.key"""

_GAME_TYPES = [("appid", "BIGINT"), ("name", "STRING"), ("developer", "STRING"),
               ("publisher", "STRING"), ("discount", "STRING"), ("owners", "STRING"),
               ("average_forever", "BIGINT"), ("average_2weeks", "BIGINT"),
               ("median_forever", "BIGINT"), ("median_2weeks", "BIGINT"), ("ccu", "BIGINT"),
               ("positive", "BIGINT"), ("negative", "BIGINT"), ("price_usd", "DOUBLE"),
               ("initialprice_usd", "DOUBLE"), ("owners_low", "DOUBLE"),
               ("owners_high", "DOUBLE"), ("owners_mid", "DOUBLE"),
               ("total_reviews", "BIGINT"), ("rating", "DOUBLE"),
               ("estimated_revenue", "DOUBLE")]
_WORKS_COLUMNS = ["creation_date", "language", "complete", "word_count", "tags"]
_TAGS_COLUMNS = ["id", "name", "canonical", "cached_count", "merger_id"]

DESCRIBE_CLEAN_SCHEMAS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    [f"('games', {i + 1}, '{c}', '{t}')" for i, (c, t) in enumerate(_GAME_TYPES)]
    + [f"('works_cleaned', {i + 1}, '{c}', 'STRING')" for i, c in enumerate(_WORKS_COLUMNS)]
    + [f"('tags_cleaned', {i + 1}, '{c}', 'STRING')" for i, c in enumerate(_TAGS_COLUMNS)]) + \
    ") AS t(table_name, position, column_name, data_type)"

REGISTER_ARCHIVE_TABLES_SQL = _with(WORKS_CTE) + """
SELECT 'works_cleaned' AS table_name, count(*) AS rows FROM works_clean
UNION ALL SELECT 'tags_cleaned', count(*) FROM tags_clean"""

# Query name -> DuckDB statement.
BY_QUERY = {
    "clean_games": CLEAN_GAMES_SQL,
    "clean_works": CLEAN_WORKS_SQL,
    "clean_tags": CLEAN_TAGS_SQL,
    "fandom_rollup": FANDOM_ROLLUP_SQL,
    "top_fandoms": TOP_FANDOMS_SQL,
    "tag_usage_counts": TAG_USAGE_COUNTS_SQL,
    "unknown_tag_tokens": UNKNOWN_TAG_TOKENS_SQL,
    "title_normal_forms": TITLE_NORMAL_FORMS_SQL,
    "empty_key_titles": EMPTY_KEY_TITLES_SQL,
    "title_join_pairs": TITLE_JOIN_PAIRS_SQL,
    "match_titles": MATCH_TITLES_SQL,
    "match_titles_no_empty_keys": MATCH_TITLES_NO_EMPTY_KEYS_SQL,
    "match_counts": MATCH_COUNTS_SQL,
    "fandom_key_collisions": FANDOM_KEY_COLLISIONS_SQL,
    "engagement_analysis": ENGAGEMENT_ANALYSIS_SQL,
    "combo_counts": COMBO_COUNTS_SQL,
    "combo_counts_no_empty_keys": COMBO_COUNTS_NO_EMPTY_KEYS_SQL,
    "revenue_by_combo": REVENUE_BY_COMBO_SQL,
    "word_count_by_combo": WORD_COUNT_BY_COMBO_SQL,
    "ratio_medians": RATIO_MEDIANS_SQL,
    "rating_engagement_correlation": RATING_ENGAGEMENT_CORRELATION_SQL,
    "profile_raw_archive": PROFILE_RAW_ARCHIVE_SQL,
    "profile_clean_archive": PROFILE_CLEAN_ARCHIVE_SQL,
    "profile_raw_games": PROFILE_RAW_GAMES_SQL,
    "profile_games": PROFILE_GAMES_SQL,
    "game_column_modes": GAME_COLUMN_MODES_SQL,
    "top_rated_split": TOP_RATED_SPLIT_SQL,
    "games_lowercased_text": GAMES_LOWERCASED_TEXT_SQL,
    "owner_range_parse_failures": OWNER_RANGE_PARSE_FAILURES_SQL,
    "profile_works": PROFILE_WORKS_SQL,
    "word_count_modes": WORD_COUNT_MODES_SQL,
    "long_fic_split": LONG_FIC_SPLIT_SQL,
    "works_language_folded": WORKS_LANGUAGE_FOLDED_SQL,
    "fandom_crossovers": FANDOM_CROSSOVERS_SQL,
    "fandom_content_mix": FANDOM_CONTENT_MIX_SQL,
    "tag_home_fandoms": TAG_HOME_FANDOMS_SQL,
    "comparable_game_revenue": COMPARABLE_GAME_REVENUE_SQL,
    "publisher_fan_works": PUBLISHER_FAN_WORKS_SQL,
    "franchise_works": FRANCHISE_WORKS_SQL,
    "engagement_by_game_tag": ENGAGEMENT_BY_GAME_TAG_SQL,
    "repeated_raw_rows": REPEATED_RAW_ROWS_SQL,
    "stage_row_counts": STAGE_ROW_COUNTS_SQL,
    "explode_page_entries": EXPLODE_PAGE_ENTRIES_SQL,
    "ingest_catalogue_pages": INGEST_CATALOGUE_PAGES_SQL,
    "catalogue_page_counts": CATALOGUE_PAGE_COUNTS_SQL,
    "catalogue_ingest_report": CATALOGUE_INGEST_REPORT_SQL,
    "flatten_catalogue_records": FLATTEN_CATALOGUE_RECORDS_SQL,
    "quarantine_bad_records": QUARANTINE_BAD_RECORDS_SQL,
    "resolve_tag_mergers": RESOLVE_TAG_MERGERS_SQL,
    "upsert_catalogue_latest": UPSERT_CATALOGUE_LATEST_SQL,
    "resume_catalogue_ingest": INGEST_CATALOGUE_PAGES_SQL,
    "catalogue_ingest_stream": INGEST_CATALOGUE_PAGES_SQL,
    "fandom_rollup_upsert": FANDOM_ROLLUP_SQL,
    "fandom_rollup_stream": FANDOM_ROLLUP_SQL,
    "clean_works_stream": CLEAN_WORKS_SQL,
    "match_titles_main_title": MATCH_TITLES_MAIN_TITLE_SQL,
    "combo_counts_main_title": COMBO_COUNTS_MAIN_TITLE_SQL,
    "end_to_end_refresh": COMBO_COUNTS_SQL,
    "clean_catalogue_pages": CLEAN_CATALOGUE_PAGES_SQL,
    "combo_counts_from_pages": COMBO_COUNTS_FROM_PAGES_SQL,
    "export_catalogue_csv": EXPORT_CATALOGUE_CSV_SQL,
    "describe_clean_schemas": DESCRIBE_CLEAN_SCHEMAS_SQL,
    "register_archive_tables": REGISTER_ARCHIVE_TABLES_SQL,
}
