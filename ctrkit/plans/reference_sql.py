"""Reference SQL (DuckDB) for the vocabulary, encoding, numeric and metric jobs, used by the tests.

The statements restate each job's definition with plain window functions and joins over the raw tables
(registered as views under their names); they are small-data checks, not the distributed plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from ctrkit.sources.reference_sql import (JOIN_COMMON_FEATURES_SQL, READ_DISPLAY_LOG_SQL, READ_MOBILE_AD_LOG_SQL,
                                          READ_SEARCH_AD_LOG_SQL, decimal_sql)
from ctrkit.spec import DISPLAY_CATEGORICAL, DISPLAY_NUMERIC, MOBILE_FIELDS, SEARCH_FIELDS, SHOP_FIELDS


def _fields_values(fields: Sequence[str]) -> str:
    return "SELECT * FROM (VALUES " + ", ".join(f"({i}, '{f}')" for i, f in enumerate(fields)) + \
        ") AS f(field_pos, field)"


def vocab_base(raw_sql: str, fields: Sequence[str], min_count: int, strict: bool, start: int,
               reserved: int) -> str:
    """Common table expressions raw, f, long, counts, kept (with rank r), sizes and layout."""
    cmp = ">" if strict else ">="
    cols = ", ".join(fields)
    base = f"""
raw AS ({raw_sql}),
f AS ({_fields_values(fields)}),
long AS (SELECT field, value FROM (UNPIVOT (SELECT {cols} FROM raw) ON {cols} INTO NAME field VALUE value)),
counts AS (SELECT field, value, count(*) AS cnt FROM long GROUP BY field, value),
kept AS (SELECT f.field_pos, c.field, c.value, c.cnt,
                row_number() OVER (PARTITION BY c.field ORDER BY c.cnt DESC, c.value) AS r
         FROM counts c JOIN f USING (field) WHERE c.cnt {cmp} {min_count}),
sizes AS (SELECT f.field_pos, f.field, count(k.value) + {reserved} AS size FROM f LEFT JOIN kept k USING (field_pos)
          GROUP BY f.field_pos, f.field),
layout AS (SELECT field_pos, field, size,
                  {start} + coalesce(sum(size) OVER (ORDER BY field_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                  AS "offset",
                  {start} + sum(size) OVER () AS feature_space
           FROM sizes)"""
    return base


def vocab_sql(raw_sql: str, fields: Sequence[str], min_count: int, strict: bool, start: int, reserved: int,
              kept_shift: int) -> tuple[str, str]:
    """(vocabulary, layout) statements for one frequency layout."""
    base = vocab_base(raw_sql, fields, min_count, strict, start, reserved)
    vocab = f"""WITH {base}
SELECT k.field_pos::INTEGER AS field_pos, k.field, k.value, k.cnt::BIGINT AS cnt,
       (l."offset" + k.r + {kept_shift})::BIGINT AS feature_id
FROM kept k JOIN layout l USING (field_pos)"""
    layout = f"WITH {base}\nSELECT * FROM layout"
    return vocab, layout


VOCAB_DISPLAY_SQL, DISPLAY_LAYOUT_SQL = vocab_sql(READ_DISPLAY_LOG_SQL, DISPLAY_CATEGORICAL, 10, True, 13, 2, 1)
VOCAB_MOBILE_SQL, MOBILE_LAYOUT_SQL = vocab_sql(READ_MOBILE_AD_LOG_SQL, MOBILE_FIELDS, 5, False, 0, 1, 0)
VOCAB_SHARED_SQL, _ = vocab_sql(READ_MOBILE_AD_LOG_SQL, MOBILE_FIELDS, 5, False, 1, 0, -1)
VOCAB_SEARCH_SQL, SEARCH_LAYOUT_SQL = vocab_sql(READ_SEARCH_AD_LOG_SQL, SEARCH_FIELDS, 1, False, 1, 1, 0)

_MOBILE_COLS = ", ".join(MOBILE_FIELDS)
VALUE_COUNTS_SQL = f"""
WITH raw AS ({READ_MOBILE_AD_LOG_SQL}), w AS (SELECT {_MOBILE_COLS} FROM raw)
SELECT field, value, count(*)::BIGINT AS cnt
FROM w UNPIVOT INCLUDE NULLS (value FOR field IN ({_MOBILE_COLS}))
GROUP BY field, value
"""

_CAT_COLS = ", ".join(DISPLAY_CATEGORICAL)
ENCODE_CATEGORICAL_SQL = f"""
WITH {vocab_base(READ_DISPLAY_LOG_SQL, DISPLAY_CATEGORICAL, 10, True, 13, 2)},
vocab AS (SELECT k.field, k.value, l."offset" + k.r + 1 AS feature_id FROM kept k JOIN layout l USING (field_pos)),
w AS (SELECT row_id, {_CAT_COLS} FROM raw),
wide AS (SELECT row_id, field, value FROM w UNPIVOT INCLUDE NULLS (value FOR field IN ({_CAT_COLS}))),
ids AS (SELECT wide.row_id, layout.field_pos, coalesce(v.feature_id, layout."offset" + 1) AS id
        FROM wide JOIN layout ON layout.field = wide.field
        LEFT JOIN vocab v ON v.field = wide.field AND v.value = wide.value)
SELECT row_id, list(id::BIGINT ORDER BY field_pos) AS cat_index FROM ids GROUP BY row_id
"""

_NUM_VALUES = "[" + ", ".join(f"coalesce({decimal_sql(f)}, 0.0)" for f in DISPLAY_NUMERIC) + "]"
_NUM_INDEX = "[" + ", ".join(str(i + 1) for i in range(len(DISPLAY_NUMERIC))) + "]::BIGINT[]"

ENCODE_NUMERIC_SQL = f"""
WITH raw AS ({READ_DISPLAY_LOG_SQL})
SELECT row_id, {_NUM_INDEX} AS num_index, {_NUM_VALUES} AS num_value FROM raw
"""

SCALE_LOG_SQUARE_SQL = f"""
WITH raw AS ({READ_DISPLAY_LOG_SQL})
SELECT row_id, list_transform({_NUM_VALUES}, lambda x: CASE WHEN x > 2 THEN floor(pow(ln(x), 2)) ELSE x END) AS scaled
FROM raw
"""

SCALE_LOG_SQUARE_SMOOTH_SQL = f"""
WITH raw AS ({READ_DISPLAY_LOG_SQL})
SELECT row_id, list_transform({_NUM_VALUES}, lambda x: CASE WHEN x > 2 THEN pow(ln(x), 2) ELSE x END) AS scaled FROM raw
"""

# Per-field fits over the parsed count values, in long form (one row per row_id and field position).
_NUM_LONG = f"""
raw AS ({READ_DISPLAY_LOG_SQL}),
v AS (SELECT row_id, {_NUM_VALUES} AS num_value FROM raw),
long AS (SELECT row_id, generate_subscripts(num_value, 1) AS i, unnest(num_value) AS x FROM v)"""

SCALE_MINMAX_SQL = f"""
WITH {_NUM_LONG},
fit AS (SELECT i, min(x) AS lo, max(x) AS hi FROM long GROUP BY i)
SELECT row_id, list(CASE WHEN hi = lo THEN 0.0 ELSE (x - lo) / (hi - lo) END ORDER BY i) AS scaled
FROM long JOIN fit USING (i) GROUP BY row_id
"""

SCALE_STANDARD_SQL = f"""
WITH {_NUM_LONG},
fit AS (SELECT i, avg(x) AS mu, sqrt(var_pop(x)) AS sd FROM long GROUP BY i)
SELECT row_id, list(CASE WHEN sd = 0 THEN 1.0 ELSE (x - mu) / sd + 1.0 END ORDER BY i) AS scaled
FROM long JOIN fit USING (i) GROUP BY row_id
"""

HEAD_ROWS_SQL = "SELECT line_no, line FROM display_log ORDER BY line_no LIMIT 1000"

CARDINALITY_REPORT_SQL = f"""
WITH raw AS ({READ_DISPLAY_LOG_SQL}),
f AS ({_fields_values(DISPLAY_CATEGORICAL)}),
w AS (SELECT {_CAT_COLS} FROM raw),
long AS (SELECT field, value FROM w UNPIVOT INCLUDE NULLS (value FOR field IN ({_CAT_COLS}))),
c AS (SELECT field, value, count(*) AS cnt FROM long GROUP BY field, value)
SELECT f.field_pos::INTEGER AS field_pos, f.field,
       count(*) FILTER (WHERE value IS NOT NULL)::BIGINT AS distinct_values,
       count(*) FILTER (WHERE value IS NOT NULL AND cnt > 10)::BIGINT AS kept_values,
       (count(*) FILTER (WHERE value IS NOT NULL) - count(*) FILTER (WHERE value IS NOT NULL AND cnt > 10))::BIGINT
         AS rare_values,
       coalesce(sum(cnt) FILTER (WHERE value IS NULL), 0)::BIGINT AS missing_rows,
       count(*) FILTER (WHERE value IS NOT NULL AND cnt > 10) > 10000 AS large
FROM c JOIN f USING (field) GROUP BY f.field_pos, f.field
"""

_NUM_COLS = ", ".join(DISPLAY_NUMERIC)
QUANTILE_EDGES_SQL = f"""
WITH raw AS ({READ_DISPLAY_LOG_SQL}),
f AS ({_fields_values(DISPLAY_NUMERIC)}),
vals AS (SELECT {", ".join(f"{decimal_sql(c)} AS {c}" for c in DISPLAY_NUMERIC)} FROM raw),
long AS (SELECT field, x FROM (UNPIVOT (SELECT {_NUM_COLS} FROM vals) ON {_NUM_COLS} INTO NAME field VALUE x)
         WHERE NOT isnan(x)),
o AS (SELECT field, x, row_number() OVER (PARTITION BY field ORDER BY x) - 1 AS pos,
             count(*) OVER (PARTITION BY field) AS n FROM long),
q AS (SELECT DISTINCT field, n FROM o),
qq AS (SELECT field, j, ((n - 1) * j) // 100 AS lo_pos, ((n - 1) * j) % 100 AS rem FROM q, range(0, 101) r(j)),
e AS (SELECT qq.field, qq.rem, lo.x AS lo, hi.x AS hi FROM qq
      JOIN o lo ON lo.field = qq.field AND lo.pos = qq.lo_pos
      LEFT JOIN o hi ON hi.field = qq.field AND hi.pos = qq.lo_pos + 1),
edges AS (SELECT field, list_sort(list_distinct(list(
            CASE WHEN rem = 0 OR hi IS NULL THEN lo
                 WHEN rem / 100.0 >= 0.5 THEN hi - (hi - lo) * (1 - rem / 100.0)
                 ELSE lo + (hi - lo) * (rem / 100.0) END))) AS edges FROM e GROUP BY field)
SELECT f.field_pos::INTEGER AS field_pos, f.field, coalesce(edges, []::DOUBLE[]) AS edges
FROM f LEFT JOIN edges USING (field)
"""

BUCKETIZE_SQL = f"""
WITH e AS ({QUANTILE_EDGES_SQL}),
raw AS ({READ_DISPLAY_LOG_SQL}),
vals AS (SELECT row_id, [{", ".join(decimal_sql(c) for c in DISPLAY_NUMERIC)}] AS xs FROM raw),
long AS (SELECT row_id, generate_subscripts(xs, 1) - 1 AS field_pos, unnest(xs) AS x FROM vals)
SELECT row_id, list((CASE WHEN x IS NULL THEN 0
                          ELSE 1 + len(list_filter(list_slice(edges, 2, len(edges) - 1), lambda t: t <= x)) END)::INTEGER
                    ORDER BY field_pos) AS bucket
FROM long JOIN e USING (field_pos) GROUP BY row_id
"""

# ---------------------------------------------------------------------------------------------------------------
# Prediction metrics

_VALID = "SELECT model, label, score, loss, batch_id FROM score_log WHERE score IS NOT NULL"

AUC_EXACT_SQL = f"""
WITH v AS ({_VALID}),
s AS (SELECT model, score, count(*) AS n, count(*) FILTER (WHERE label = 1) AS p,
             count(*) FILTER (WHERE label = 0) AS q FROM v GROUP BY model, score),
r AS (SELECT *, coalesce(sum(q) OVER (PARTITION BY model ORDER BY score
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS qb FROM s)
SELECT model, sum(n)::BIGINT AS n,
       CASE WHEN sum(p) > 0 AND sum(q) > 0 THEN sum(p * (qb + 0.5 * q)) / (sum(p)::DOUBLE * sum(q)) END AS auc
FROM r GROUP BY model
"""

AUC_BINNED_SQL = f"""
WITH v AS (SELECT model, label, least(greatest(score, 0.0), 1.0) AS s FROM score_log WHERE score IS NOT NULL),
b AS (SELECT model, label, len(list_filter(range(1, 199), lambda i: s > i / 199.0)) AS m FROM v),
t AS (SELECT model, count(*) AS n, count(*) FILTER (WHERE label = 1) AS np, count(*) FILTER (WHERE label = 0) AS nq
      FROM b GROUP BY model),
g AS (SELECT t.model, r.i FROM t, range(0, 200) r(i)),
c AS (SELECT g.model, g.i, count(*) FILTER (WHERE b.label = 1) AS tp, count(*) FILTER (WHERE b.label = 0) AS fp
      FROM g LEFT JOIN b ON b.model = g.model AND b.m >= g.i GROUP BY g.model, g.i),
rates AS (SELECT c.model, c.i, tp / t.np AS tpr, fp / t.nq AS fpr, t.n, t.np, t.nq FROM c JOIN t USING (model)),
terms AS (SELECT model, i, n, np, nq,
                 (fpr - lead(fpr) OVER w) * (tpr + lead(tpr) OVER w) / 2 AS term
          FROM rates WINDOW w AS (PARTITION BY model ORDER BY i))
SELECT model, any_value(n)::BIGINT AS n,
       CASE WHEN any_value(np) > 0 AND any_value(nq) > 0 THEN sum(term) END AS auc
FROM terms WHERE i < 199 GROUP BY model
"""

LOG_LOSS_SQL = f"""
WITH v AS ({_VALID}), p AS (SELECT model, label, least(greatest(score, 1e-15), 1 - 1e-15) AS p FROM v)
SELECT model, count(*)::BIGINT AS n, avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS log_loss FROM p GROUP BY model
"""

_CONFUSION = """
SELECT model, '{rule}' AS rule,
  count(*) FILTER (WHERE score {op} 0.5 AND label = 1)::BIGINT AS tp,
  count(*) FILTER (WHERE score {op} 0.5 AND label <> 1)::BIGINT AS fp,
  count(*) FILTER (WHERE NOT (score {op} 0.5) AND label = 1)::BIGINT AS fn,
  count(*) FILTER (WHERE NOT (score {op} 0.5) AND label <> 1)::BIGINT AS tn
FROM v GROUP BY model"""

THRESHOLD_METRICS_SQL = f"""
WITH v AS ({_VALID}),
c AS ({_CONFUSION.format(rule='ge', op='>=')} UNION ALL {_CONFUSION.format(rule='gt', op='>')}),
s AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM c)
SELECT model, rule, tp, fp, fn, tn, CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) ELSE 0.0 END
       AS accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM s
"""

METRICS_REPORT_SQL = f"""
WITH a AS ({AUC_EXACT_SQL}), l AS ({LOG_LOSS_SQL}),
t AS (SELECT * FROM ({THRESHOLD_METRICS_SQL}) WHERE rule = 'ge'),
v AS ({_VALID}),
bl AS (SELECT model, avg(m) AS mean_batch_loss FROM
       (SELECT model, batch_id, avg(loss) AS m FROM v WHERE loss IS NOT NULL GROUP BY model, batch_id) GROUP BY model)
SELECT a.model, a.n, a.auc, l.log_loss, t.accuracy, t.precision, t.recall, t.f1, bl.mean_batch_loss
FROM a LEFT JOIN l USING (model) LEFT JOIN (SELECT * FROM t WHERE tp + fp + fn + tn > 0) t USING (model) LEFT JOIN bl USING (model)
"""

RUN_SUMMARY_SQL = """
SELECT model, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE test_auc IS NULL OR test_loss IS NULL)::BIGINT AS failed,
       avg(test_auc) FILTER (WHERE test_auc IS NOT NULL AND test_loss IS NOT NULL) AS auc_mean,
       stddev_pop(test_auc) FILTER (WHERE test_auc IS NOT NULL AND test_loss IS NOT NULL) AS auc_std,
       avg(test_loss) FILTER (WHERE test_auc IS NOT NULL AND test_loss IS NOT NULL) AS loss_mean,
       stddev_pop(test_loss) FILTER (WHERE test_auc IS NOT NULL AND test_loss IS NOT NULL) AS loss_std
FROM run_results GROUP BY model
"""

BEST_STEP_SQL = """
WITH d AS (SELECT run_id, epoch, arg_max(model, log_id) AS model, arg_max(coalesce(val_auc, 0.0), log_id) AS v
           FROM train_history GROUP BY run_id, epoch),
w AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS i,
             max(v) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
      FROM d),
x AS (SELECT *, (best IS NULL OR v > best) AS imp FROM w),
y AS (SELECT *, max(CASE WHEN imp THEN i END) OVER (PARTITION BY run_id ORDER BY epoch
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last FROM x),
z AS (SELECT *, min(CASE WHEN i - last >= 3 THEN i END) OVER (PARTITION BY run_id) AS stop FROM y),
u AS (SELECT * FROM z WHERE stop IS NULL OR i <= stop)
SELECT run_id, any_value(model) AS model,
       arg_max(epoch, CASE WHEN imp THEN i END)::INTEGER AS best_epoch,
       arg_max(v, CASE WHEN imp THEN i END) AS best_val_auc,
       max(CASE WHEN i = stop THEN epoch END)::INTEGER AS stop_epoch,
       count(*)::INTEGER AS epochs_used
FROM u GROUP BY run_id
"""


def _num_sql(x: str) -> str:
    from ctrkit.sources.reference_sql import null_token_sql

    return f"coalesce({decimal_sql(null_token_sql(x))}, 0.0)"


def _trunc_sql(x: str) -> str:
    return f"coalesce(TRY_CAST(trunc({_num_sql(x)}) AS INTEGER), 0)"


DERIVE_LABEL_SQL = f"""
SELECT 'display' AS source, CAST(row_id AS VARCHAR) AS row_ref, {_trunc_sql('raw_label')} AS label
FROM ({READ_DISPLAY_LOG_SQL})
UNION ALL
SELECT 'mobile', id, CASE WHEN {_trunc_sql('raw_label')} <> 0 THEN 1 ELSE 0 END FROM ({READ_MOBILE_AD_LOG_SQL})
UNION ALL
SELECT 'search', CAST(row_id AS VARCHAR), CASE WHEN {_num_sql('raw_clicks')} > 0 THEN 1 ELSE 0 END
FROM ({READ_SEARCH_AD_LOG_SQL})
"""


_SHOP_SAMPLES = ("SELECT sample_set, string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), ',') AS p "
                 "FROM shop_samples")

LABEL_DISTRIBUTION_SQL = f"""
WITH d AS ({DERIVE_LABEL_SQL}),
s AS (SELECT 'shop_' || sample_set AS dataset, CAST(p[2] AS INTEGER) AS label FROM ({_SHOP_SAMPLES})
      WHERE len(p) >= 6 AND len(regexp_split_to_array(p[6], '[\\x01\\x02\\x03]')) >= 3
        AND NOT (p[2] = '0' AND p[3] = '1')),
a AS (SELECT source AS dataset, label FROM d UNION ALL SELECT dataset, label FROM s)
SELECT dataset, count(*)::BIGINT AS rows, count(*) FILTER (WHERE label = 0)::BIGINT AS label0,
       count(*) FILTER (WHERE label = 1)::BIGINT AS label1,
       count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1))::BIGINT AS other,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = 1) / count(*) END AS positive_ratio
FROM a GROUP BY dataset
"""

RUN_LOG_ROUNDTRIP_SQL = """
SELECT run_id, epoch, round(coalesce(train_loss, 0.0), 6) AS train_loss, round(coalesce(train_auc, 0.0), 6) AS train_auc,
       round(coalesce(val_loss, 0.0), 6) AS val_loss, round(coalesce(val_auc, 0.0), 6) AS val_auc, logged_at
FROM train_history
"""

# ---------------------------------------------------------------------------------------------------------------
# Shop log

PROJECT_FIELDS_SQL = f"""
WITH j AS ({JOIN_COMMON_FEATURES_SQL})
SELECT row_id, sample_set, {", ".join(f"coalesce(features['{f}'], '0') AS f{f}" for f in SHOP_FIELDS)}
FROM j
"""

_SHOP_COLS = ", ".join(f"f{f}" for f in SHOP_FIELDS)

# Weight: the text after the first colon as a finite plain decimal, else 1.0.
SPLIT_ID_WEIGHT_SQL = f"""
WITH p AS ({PROJECT_FIELDS_SQL}),
long AS (SELECT row_id, field, v FROM (UNPIVOT (SELECT row_id, {_SHOP_COLS} FROM p) ON {_SHOP_COLS}
                                       INTO NAME field VALUE v)),
w AS (SELECT row_id, field, v,
             CASE WHEN strpos(v, ':') > 0 THEN {decimal_sql("substr(v, strpos(v, ':') + 1)")} END AS x FROM long)
SELECT row_id, field, split_part(v, ':', 1) AS feature_id,
       CASE WHEN x IS NOT NULL AND isfinite(x) THEN x ELSE 1.0 END AS weight
FROM w
"""

# Ids over training samples: missing tokens are not counted, kept if seen over five times, rank by count then
# value, each field's range after the previous ones with its rare id first.
VOCAB_SHOP_SQL = f"""
WITH s AS ({SPLIT_ID_WEIGHT_SQL}),
p AS ({PROJECT_FIELDS_SQL}),
f AS ({_fields_values([f"f{x}" for x in SHOP_FIELDS])}),
c AS (SELECT s.field, s.feature_id AS value, count(*) AS cnt FROM s JOIN p USING (row_id)
      WHERE p.sample_set = 'train' AND s.feature_id NOT IN ('', 'nan', 'None', '0') GROUP BY s.field, s.feature_id),
k AS (SELECT field, value, cnt, row_number() OVER (PARTITION BY field ORDER BY cnt DESC, value) AS r
      FROM c WHERE cnt > 5),
sizes AS (SELECT f.field_pos, f.field, (SELECT count(*) FROM k WHERE k.field = f.field) + 1 AS size FROM f),
offs AS (SELECT field_pos, field,
                coalesce(sum(size) OVER (ORDER BY field_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
         FROM sizes)
SELECT offs.field_pos::INTEGER AS field_pos, k.field, k.value, k.cnt::BIGINT AS cnt, (offs.off + k.r)::BIGINT AS feature_id
FROM k JOIN offs USING (field)
"""

# Within each label, rows ordered by (h(2018, row_id), row_id); the i-th (0-based) goes to fold i mod 10 + 1.
# h is the first 15 hex digits of md5('<seed>:<key>') read as a number.
STRATIFIED_KFOLD_SQL = f"""
WITH raw AS ({READ_DISPLAY_LOG_SQL}),
l AS (SELECT row_id, {_trunc_sql('raw_label')} AS label FROM raw),
h AS (SELECT row_id, label, ('0x' || substr(md5('2018:' || CAST(row_id AS VARCHAR)), 1, 15))::BIGINT AS h FROM l)
SELECT row_id, label::INTEGER AS label,
       ((row_number() OVER (PARTITION BY label ORDER BY h, row_id) - 1) % 10 + 1)::INTEGER AS fold
FROM h
"""
