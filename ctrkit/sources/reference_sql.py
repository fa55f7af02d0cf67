"""Reference SQL (DuckDB) for the log readers, used by the tests to check the Spark jobs.

Each constant reads the raw tables as views named after them and returns exactly the columns of its job.
"""

from __future__ import annotations

from ctrkit.functions.text import DECIMAL_PATTERN, NULL_TOKENS
from ctrkit.spec import DISPLAY_CATEGORICAL, DISPLAY_NUMERIC, MOBILE_COLUMNS, SEARCH_FIELDS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def null_token_sql(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def decimal_sql(x: str) -> str:
    pattern = DECIMAL_PATTERN.strip("^$")
    return f"(CASE WHEN regexp_full_match({x}, '{pattern}') THEN TRY_CAST({x} AS DOUBLE) END)"


_DISPLAY_NAMES = ["raw_label", *DISPLAY_NUMERIC, *DISPLAY_CATEGORICAL]

READ_DISPLAY_LOG_SQL = (
    "WITH parts AS (SELECT line_no AS row_id, string_split(line, chr(9)) AS p FROM display_log WHERE line <> '')\n"
    "SELECT row_id, " + ", ".join(f"{null_token_sql(f'p[{i + 1}]')} AS {n}" for i, n in enumerate(_DISPLAY_NAMES))
    + " FROM parts"
)

READ_MOBILE_AD_LOG_SQL = "SELECT " + ", ".join(
    f"{null_token_sql(c)} AS {'raw_label' if c == 'click' else c}" for c in MOBILE_COLUMNS) + " FROM mobile_ad_log"

NORMALIZE_NULLS_SQL = "SELECT " + ", ".join(
    f"{null_token_sql(c)} AS {c}" for c in MOBILE_COLUMNS) + " FROM mobile_ad_log"

_SEARCH_NAMES = ["raw_clicks", *SEARCH_FIELDS]

READ_SEARCH_AD_LOG_SQL = (
    "WITH seps AS (SELECT file_name, CASE WHEN strpos(arg_min(line, line_no), chr(9)) > 0 THEN chr(9) ELSE ',' END"
    " AS sep FROM search_ad_log GROUP BY file_name),\n"
    "parts AS (SELECT l.line_no AS row_id, l.file_name, string_split(l.line, s.sep) AS p FROM search_ad_log l"
    " JOIN seps s USING (file_name) WHERE l.line <> '')\n"
    "SELECT row_id, file_name, " + ", ".join(
        f"{null_token_sql(f'p[{i + 1}]')} AS {n}" for i, n in enumerate(_SEARCH_NAMES)) + " FROM parts"
)

_COMMON_LINES = (
    "SELECT line_no, string_split(line, ',') AS p FROM shop_common"
)
_SAMPLE_LINES = (
    "SELECT line_no, sample_set, string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), ',') AS p"
    " FROM shop_samples"
)
_BAG = "regexp_split_to_array({bag}, '[\\x01\\x02\\x03]')"

DROP_MALFORMED_SQL = f"""
WITH c AS ({_COMMON_LINES}), s AS ({_SAMPLE_LINES}),
t AS (
  SELECT 'common' AS source, line_no, len(p) AS n, CASE WHEN len(p) >= 3 THEN len({_BAG.format(bag='p[3]')}) END AS k,
         3 AS need FROM c
  UNION ALL
  SELECT 'samples', line_no, len(p), CASE WHEN len(p) >= 6 THEN len({_BAG.format(bag='p[6]')}) END, 6 FROM s)
SELECT source, line_no,
       (n >= need AND k >= 3) AS kept,
       CASE WHEN n < need THEN 'short_line' WHEN k < 3 THEN 'short_bag' END AS reason
FROM t
"""

# Triple j of a bag is (tokens[3j + 1], tokens[3j + 2]) in 1-based terms; an entry is kept only if no later
# triple names the same field, so the last repeat wins.
PARSE_FEATURE_BAG_SQL = f"""
WITH c AS ({_COMMON_LINES}), s AS ({_SAMPLE_LINES}),
b AS (
  SELECT 'common' AS source, line_no, CASE WHEN len(p) >= 3 THEN {_BAG.format(bag='p[3]')} END AS toks FROM c
  UNION ALL
  SELECT 'samples', line_no, CASE WHEN len(p) >= 6 THEN {_BAG.format(bag='p[6]')} END FROM s),
n AS (SELECT source, line_no, toks, coalesce(len(toks), 0) // 3 AS triples FROM b)
SELECT source, line_no, coalesce(len(toks), 0)::INTEGER AS n_tokens,
       CASE WHEN toks IS NOT NULL THEN map_from_entries(
         [{{'key': toks[3 * j + 1], 'value': toks[3 * j + 2]}}
          FOR j IN range(triples)
          IF NOT list_contains([toks[3 * q + 1] FOR q IN range(j + 1, triples)], toks[3 * j + 1])])
       END AS features
FROM n
"""

READ_SHOP_COMMON_SQL = f"""
WITH bags AS ({PARSE_FEATURE_BAG_SQL}),
c AS ({_COMMON_LINES}),
kept AS (SELECT c.p[1] AS common_key, c.line_no, bags.features FROM c
         JOIN bags ON bags.source = 'common' AND bags.line_no = c.line_no
         WHERE len(c.p) >= 3 AND bags.n_tokens >= 3)
SELECT common_key, arg_max(features, line_no) AS features FROM kept GROUP BY common_key
"""

READ_SHOP_SAMPLES_SQL = f"""
WITH bags AS ({PARSE_FEATURE_BAG_SQL}),
s AS ({_SAMPLE_LINES})
SELECT s.line_no AS row_id, s.sample_set, CAST(s.p[2] AS INTEGER) AS click, CAST(s.p[3] AS INTEGER) AS purchase,
       s.p[4] AS common_key, bags.features
FROM s JOIN bags ON bags.source = 'samples' AND bags.line_no = s.line_no
WHERE len(s.p) >= 6 AND NOT (s.p[2] = '0' AND s.p[3] = '1') AND bags.n_tokens >= 3
"""

# map_concat lets the later map win a key clash: the common side.
JOIN_COMMON_FEATURES_SQL = f"""
WITH smp AS ({READ_SHOP_SAMPLES_SQL}), com AS ({READ_SHOP_COMMON_SQL})
SELECT smp.row_id, smp.sample_set, smp.click, smp.purchase, smp.common_key, com.common_key IS NOT NULL AS matched,
       CASE WHEN com.common_key IS NULL THEN smp.features ELSE map_concat(smp.features, com.features) END AS features
FROM smp LEFT JOIN com ON smp.common_key = com.common_key
"""

DROP_INCONSISTENT_LABELS_SQL = f"""
WITH s AS ({_SAMPLE_LINES})
SELECT line_no, p[2] AS click, p[3] AS purchase FROM s
WHERE len(p) >= 6 AND NOT (p[2] = '0' AND p[3] = '1')
"""
