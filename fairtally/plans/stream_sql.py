"""Plain-SQL statements of what the deterministic stream jobs return.

Each constant is one DuckDB query over views named after the input tables
(``item_lines``, ``stream_runs``). They restate the rules in the simplest
SQL, with no regard for scale, and the test suite compares every job with
its statement. The shared fragments below define typed items, valid runs and
the batch prefix once.
"""

from __future__ import annotations

from fairtally.functions.numbers import ASCII_VALUES, UNICODE_DIGITS
from fairtally.operators.countmin import PRIME

CLASSIFIED_LINES = f"""
uniq AS (
  SELECT stream_id, seq, any_value(batch_id) AS batch_id, any_value(batch_time) AS batch_time,
         any_value(sent_at) AS sent_at, any_value(text) AS text
  FROM item_lines GROUP BY stream_id, seq),
mapped AS (SELECT *, translate(text, '{UNICODE_DIGITS}', '{ASCII_VALUES}') AS ascii FROM uniq),
classified AS (
  SELECT *,
    CASE WHEN text IS NULL OR length(text) = 0 THEN 'empty'
         WHEN NOT regexp_full_match(ascii, '[+-]?[0-9]+') THEN 'not_integer'
         WHEN try_cast(ascii AS BIGINT) IS NULL THEN 'out_of_range' END AS reason,
    try_cast(ascii AS BIGINT) AS value
  FROM mapped),
items AS (
  SELECT stream_id, seq, batch_id, batch_time, value AS item FROM classified WHERE reason IS NULL)
"""

CHECKED_RUNS = """
checked_runs AS (
  SELECT s.*,
    CASE WHEN NOT (phi > 0 AND phi < 1) THEN 'phi'
         WHEN NOT (epsilon > 0 AND epsilon < phi) THEN 'epsilon'
         WHEN NOT (delta > 0 AND delta < 1) THEN 'delta'
         WHEN n IS NULL OR n < 1 THEN 'n'
         WHEN NOT (d >= 1) THEN 'd'
         WHEN NOT (w >= 1) THEN 'w'
         WHEN cm_a IS NULL OR cm_b IS NULL OR len(cm_a) <> d OR len(cm_b) <> d THEN 'coefficients'
         WHEN s.stream_id NOT IN (SELECT DISTINCT stream_id FROM item_lines) THEN 'stream'
    END AS reason
  FROM stream_runs s),
vruns AS (
  SELECT *, ceil(ln(1.0 / (delta * phi)) / epsilon)::BIGINT AS rate,
         floor(phi * n)::BIGINT AS exact_threshold,
         (phi - epsilon) * n AS sticky_threshold,
         phi * n AS cm_threshold,
         least(1.0, ceil(ln(1.0 / (delta * phi)) / epsilon)::BIGINT / n::DOUBLE) AS p
  FROM checked_runs WHERE reason IS NULL)
"""

BATCH_PREFIX = """
bsize AS (SELECT stream_id, batch_id, count(*) AS items FROM items GROUP BY stream_id, batch_id),
bcum AS (
  SELECT *,
    coalesce(sum(items) OVER (PARTITION BY stream_id ORDER BY batch_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS items_before,
    lead(batch_id) OVER (PARTITION BY stream_id ORDER BY batch_id) IS NULL AS stream_last
  FROM bsize),
admitted AS (
  SELECT v.run_id, b.stream_id, b.batch_id, b.items, b.items_before::BIGINT AS items_before,
         (b.items_before + b.items >= v.n) OR b.stream_last AS last
  FROM bcum b JOIN vruns v ON v.stream_id = b.stream_id
  WHERE b.items_before < v.n),
prefix AS (
  SELECT a.run_id, i.stream_id, i.batch_id, i.seq, i.item
  FROM items i JOIN admitted a ON a.stream_id = i.stream_id AND a.batch_id = i.batch_id),
phist AS (SELECT run_id, item, count(*) AS freq FROM prefix GROUP BY run_id, item)
"""


def _pm(x: str) -> str:
    return f"((({x}) % {PRIME} + {PRIME}) % {PRIME})"


def _bucket(item: str, a: str, b: str, w: str) -> str:
    return f"((({_pm(a)} * {_pm(item)} + {_pm(b)}) % {PRIME}) % {w})::INTEGER"


ROW_COEFFS = """
coeffs AS (
  SELECT run_id, w, unnest(range(1, d + 1)) AS j, cm_a, cm_b FROM vruns),
hashes AS (SELECT run_id, w, (j - 1)::INTEGER AS hash_row, cm_a[j] AS a, cm_b[j] AS b FROM coeffs)
"""

SKETCH = f"""
cells AS (
  SELECT h.run_id, h.hash_row, {_bucket('p.item', 'h.a', 'h.b', 'h.w')} AS bucket, p.freq
  FROM phist p JOIN hashes h ON h.run_id = p.run_id),
sketch AS (SELECT run_id, hash_row, bucket, sum(freq)::BIGINT AS cnt FROM cells
           GROUP BY run_id, hash_row, bucket)
"""

PREFIX_ESTIMATES = f"""
keyed AS (
  SELECT p.run_id, p.item, h.hash_row, {_bucket('p.item', 'h.a', 'h.b', 'h.w')} AS bucket
  FROM phist p JOIN hashes h ON h.run_id = p.run_id),
estimates AS (
  SELECT k.run_id, k.item, min(coalesce(s.cnt, 0))::BIGINT AS estimate
  FROM keyed k LEFT JOIN sketch s
    ON s.run_id = k.run_id AND s.hash_row = k.hash_row AND s.bucket = k.bucket
  GROUP BY k.run_id, k.item)
"""

CM_FREQUENT = f"""
pbatch AS (SELECT run_id, batch_id, item, count(*) AS c FROM prefix GROUP BY run_id, batch_id, item),
pcells AS (
  SELECT p.run_id, p.batch_id, p.item, h.hash_row,
         {_bucket('p.item', 'h.a', 'h.b', 'h.w')} AS bucket, p.c
  FROM pbatch p JOIN hashes h ON h.run_id = p.run_id),
added AS (SELECT run_id, hash_row, bucket, batch_id, sum(c) AS add FROM pcells
          GROUP BY run_id, hash_row, bucket, batch_id),
running AS (
  SELECT *, sum(add) OVER (PARTITION BY run_id, hash_row, bucket ORDER BY batch_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM added),
after_batch AS (
  SELECT c.run_id, c.batch_id, c.item, min(r.cum) AS estimate
  FROM pcells c JOIN running r
    ON r.run_id = c.run_id AND r.hash_row = c.hash_row AND r.bucket = c.bucket
   AND r.batch_id = c.batch_id
  GROUP BY c.run_id, c.batch_id, c.item),
cm_joined AS (
  SELECT a.run_id, a.item, min(a.batch_id) AS joined_batch
  FROM after_batch a JOIN vruns v ON v.run_id = a.run_id
  WHERE a.estimate >= v.cm_threshold
  GROUP BY a.run_id, a.item)
"""

STICKY = """
tried AS (
  SELECT p.*, (('0x' || substr(md5(v.seed::VARCHAR || ':' || p.stream_id::VARCHAR || ':'
                                    || p.seq::VARCHAR), 1, 8))::BIGINT::DOUBLE / 4294967296.0::DOUBLE) < v.p
              AS success
  FROM prefix p JOIN vruns v ON v.run_id = p.run_id),
tb AS (
  SELECT run_id, item, batch_id, count(*) AS occ, count_if(success) AS succ
  FROM tried GROUP BY run_id, item, batch_id),
tb_admit AS (
  SELECT *, min(CASE WHEN succ > 0 THEN batch_id END) OVER (PARTITION BY run_id, item) AS admit
  FROM tb),
dict AS (
  SELECT run_id, item,
         sum(CASE WHEN batch_id = admit THEN succ WHEN batch_id > admit THEN occ ELSE 0 END)::BIGINT
           AS sampled_count
  FROM tb_admit WHERE admit IS NOT NULL GROUP BY run_id, item),
ss AS (
  SELECT d.run_id, d.item, d.sampled_count, h.freq AS true_freq
  FROM dict d JOIN vruns v ON v.run_id = d.run_id
  LEFT JOIN phist h ON h.run_id = d.run_id AND h.item = d.item
  WHERE d.sampled_count >= v.sticky_threshold)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


READ_ITEM_LINES = _with(CLASSIFIED_LINES) + """
SELECT stream_id, seq, batch_id, batch_time, item FROM items"""

ITEM_LINE_REJECTS = _with(CLASSIFIED_LINES) + """
SELECT stream_id, seq, batch_id, reason, text FROM classified WHERE reason IS NOT NULL"""

REDELIVERED_LINES = """
SELECT stream_id, batch_id, count(DISTINCT seq) AS lines,
       (count(*) - count(DISTINCT seq))::BIGINT AS extra_copies
FROM item_lines GROUP BY stream_id, batch_id
HAVING count(*) > count(DISTINCT seq)"""

LATE_LINES = _with(CLASSIFIED_LINES) + """
SELECT stream_id, count(*) AS lines,
       count_if(sent_at IS NOT NULL
                AND (epoch_us(batch_time) - epoch_us(sent_at)) / 1e6 > 60) AS late_lines,
       count_if(sent_at IS NULL) AS unknown_sent,
       max((epoch_us(batch_time) - epoch_us(sent_at)) / 1e6) AS max_lag_seconds
FROM uniq GROUP BY stream_id"""

STREAM_PROFILE = _with(CLASSIFIED_LINES) + """,
per_batch AS (SELECT stream_id, batch_id, count(*) AS lines, count_if(reason IS NULL) AS items,
                     min(batch_time) AS t0, max(batch_time) AS t1
              FROM classified GROUP BY stream_id, batch_id)
SELECT p.stream_id, sum(lines)::BIGINT AS lines, sum(items)::BIGINT AS items,
       (SELECT count(*) FROM item_lines l WHERE l.stream_id = p.stream_id) AS stored_rows,
       count(*) AS batches, min(t0) AS first_batch_time, max(t1) AS last_batch_time,
       max(lines) AS max_batch_lines
FROM per_batch p GROUP BY p.stream_id"""

BATCH_SIZES = _with(CLASSIFIED_LINES) + """
SELECT stream_id, batch_id, max(batch_time) AS batch_time, count(*) AS lines,
       count_if(reason IS NULL) AS items
FROM classified GROUP BY stream_id, batch_id"""

VALIDATE_STREAM_RUNS = _with(CHECKED_RUNS) + """
SELECT run_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN ceil(ln(1.0 / (delta * phi)) / epsilon)::BIGINT END AS r,
       CASE WHEN reason IS NULL THEN floor(phi * n)::BIGINT END AS exact_threshold,
       CASE WHEN reason IS NULL THEN (phi - epsilon) * n END AS sticky_threshold,
       CASE WHEN reason IS NULL THEN phi * n END AS cm_threshold
FROM checked_runs"""

BATCH_ITEM_COUNTS = _with(CLASSIFIED_LINES) + """
SELECT stream_id, batch_id, item, count(*) AS freq FROM items GROUP BY stream_id, batch_id, item"""

ITEM_HISTOGRAM = _with(CLASSIFIED_LINES) + """
SELECT stream_id, item, count(*) AS freq, min(seq) AS first_seq, max(seq) AS last_seq
FROM items GROUP BY stream_id, item"""

HISTOGRAM_UPDATES = _with(CLASSIFIED_LINES) + """,
pb AS (SELECT stream_id, batch_id, item, count(*) AS freq FROM items GROUP BY ALL)
SELECT stream_id, batch_id, item,
       sum(freq) OVER (PARTITION BY stream_id, item ORDER BY batch_id)::BIGINT AS freq_so_far
FROM pb"""

DISTINCT_ITEMS = _with(CLASSIFIED_LINES) + """
SELECT stream_id, item, min(batch_id) AS first_batch FROM items GROUP BY stream_id, item"""

DISTINCT_GROWTH = _with(CLASSIFIED_LINES) + """,
pb AS (SELECT stream_id, batch_id, count(*) AS items FROM items GROUP BY ALL),
firsts AS (SELECT stream_id, first_batch AS batch_id, count(*) AS new_items
           FROM (SELECT stream_id, item, min(batch_id) AS first_batch FROM items GROUP BY ALL)
           GROUP BY ALL)
SELECT pb.stream_id, pb.batch_id,
       sum(items) OVER w::BIGINT AS items_so_far,
       coalesce(new_items, 0)::BIGINT AS new_items,
       sum(coalesce(new_items, 0)) OVER w::BIGINT AS distinct_so_far
FROM pb LEFT JOIN firsts USING (stream_id, batch_id)
WINDOW w AS (PARTITION BY pb.stream_id ORDER BY pb.batch_id)"""

DISTINCT_SUMMARY = _with(CLASSIFIED_LINES) + """
SELECT stream_id, count_if(reason IS NULL) AS items,
       count(DISTINCT value) FILTER (WHERE reason IS NULL) AS distinct_items,
       max(value) FILTER (WHERE reason IS NULL) AS largest_item,
       min(value) FILTER (WHERE reason IS NULL) AS smallest_item,
       count_if(reason IS NOT NULL) AS bad_lines
FROM classified GROUP BY stream_id"""

GLOBAL_DISTINCT_SUMMARY = _with(CLASSIFIED_LINES) + """
SELECT count(*) AS items, count(DISTINCT item) AS distinct_items, max(item) AS largest_item,
       min(item) AS smallest_item, count(DISTINCT stream_id) AS streams
FROM items"""

TOP_FREQUENT_ITEMS = _with(CLASSIFIED_LINES) + """,
h AS (SELECT stream_id, item, count(*) AS freq FROM items GROUP BY ALL),
n AS (SELECT stream_id, count(*) AS n_items FROM items GROUP BY ALL),
ranked AS (SELECT h.*, row_number() OVER (PARTITION BY stream_id ORDER BY freq DESC, item) AS rank
           FROM h)
SELECT r.stream_id, r.rank::INTEGER AS rank, r.item, r.freq, r.freq / n.n_items AS share
FROM ranked r JOIN n USING (stream_id) WHERE r.rank <= 10"""

STREAM_FREQUENT_ITEMS = _with(CLASSIFIED_LINES) + """,
h AS (SELECT stream_id, item, count(*) AS freq FROM items GROUP BY ALL),
n AS (SELECT stream_id, count(*) AS n_items FROM items GROUP BY ALL)
SELECT h.stream_id, h.item, h.freq, h.freq / n.n_items AS share
FROM h JOIN n USING (stream_id) WHERE h.freq >= 0.05::DOUBLE * n.n_items"""

GLOBAL_FREQUENT_ITEMS = _with(CLASSIFIED_LINES) + """,
h AS (SELECT stream_id, item, count(*) AS freq FROM items GROUP BY ALL),
n AS (SELECT stream_id, count(*) AS n_items FROM items GROUP BY ALL)
SELECT item, sum(freq)::BIGINT AS freq, count(*) AS streams,
       count_if(freq >= 0.01::DOUBLE * n_items) AS frequent_in
FROM h JOIN n USING (stream_id)
GROUP BY item HAVING sum(freq) >= 0.01::DOUBLE * (SELECT count(*) FROM items)"""

STREAM_PREFIX_BATCHES = _with(CLASSIFIED_LINES, CHECKED_RUNS, BATCH_PREFIX) + """
SELECT run_id, batch_id, items, items_before, last FROM admitted"""

STREAM_PREFIX_ITEMS = _with(CLASSIFIED_LINES, CHECKED_RUNS) + """,
ranked AS (
  SELECT v.run_id, v.n, i.seq, i.batch_id, i.item,
         row_number() OVER (PARTITION BY v.run_id ORDER BY i.seq) AS pos
  FROM items i JOIN vruns v ON v.stream_id = i.stream_id)
SELECT run_id, seq, batch_id, item FROM ranked WHERE pos <= n"""

PREFIX_HISTOGRAM = _with(CLASSIFIED_LINES, CHECKED_RUNS, BATCH_PREFIX) + """
SELECT run_id, item, freq FROM phist"""

EXACT_FREQUENT_ITEMS = _with(CLASSIFIED_LINES, CHECKED_RUNS, BATCH_PREFIX) + """
SELECT h.run_id, h.item, h.freq FROM phist h JOIN vruns v USING (run_id)
WHERE h.freq >= v.exact_threshold"""

COUNT_MIN_BUILD = _with(CLASSIFIED_LINES, CHECKED_RUNS, BATCH_PREFIX, ROW_COEFFS, SKETCH) + """
SELECT run_id, hash_row, bucket, cnt FROM sketch"""

COUNT_MIN_ESTIMATE = _with(CLASSIFIED_LINES, CHECKED_RUNS, BATCH_PREFIX, ROW_COEFFS, SKETCH,
                           PREFIX_ESTIMATES) + """
SELECT e.run_id, e.item, e.estimate, h.freq AS true_freq, e.estimate - h.freq AS excess
FROM estimates e JOIN phist h USING (run_id, item)"""

COUNT_MIN_LOOKUP = _with(CLASSIFIED_LINES, CHECKED_RUNS, BATCH_PREFIX, ROW_COEFFS, SKETCH) + f""",
keys AS (SELECT DISTINCT v.run_id, i.item FROM items i JOIN vruns v ON v.stream_id = i.stream_id),
kb AS (SELECT k.run_id, k.item, h.hash_row, {_bucket('k.item', 'h.a', 'h.b', 'h.w')} AS bucket
       FROM keys k JOIN hashes h ON h.run_id = k.run_id),
est AS (SELECT kb.run_id, kb.item, min(coalesce(s.cnt, 0))::BIGINT AS estimate
        FROM kb LEFT JOIN sketch s
          ON s.run_id = kb.run_id AND s.hash_row = kb.hash_row AND s.bucket = kb.bucket
        GROUP BY kb.run_id, kb.item)
SELECT e.run_id, e.item, e.estimate, h.item IS NOT NULL AS in_prefix
FROM est e LEFT JOIN phist h ON h.run_id = e.run_id AND h.item = e.item"""

COUNT_MIN_FREQUENT_ITEMS = _with(CLASSIFIED_LINES, CHECKED_RUNS, BATCH_PREFIX, ROW_COEFFS,
                                 CM_FREQUENT) + """
SELECT j.run_id, j.item, j.joined_batch, h.freq AS true_freq
FROM cm_joined j JOIN phist h USING (run_id, item)"""

COUNT_MIN_ACCURACY = _with(CLASSIFIED_LINES, CHECKED_RUNS, BATCH_PREFIX, ROW_COEFFS, SKETCH,
                           PREFIX_ESTIMATES, CM_FREQUENT) + """,
t AS (SELECT h.run_id, h.item FROM phist h JOIN vruns v USING (run_id) WHERE h.freq >= v.cm_threshold),
c AS (SELECT run_id, item FROM cm_joined),
ex AS (SELECT e.run_id, max(e.estimate - h.freq) AS max_excess, avg(e.estimate - h.freq) AS mean_excess
       FROM estimates e JOIN phist h USING (run_id, item) GROUP BY e.run_id)
SELECT v.run_id,
  (SELECT count(*) FROM t WHERE t.run_id = v.run_id) AS true_items,
  (SELECT count(*) FROM c WHERE c.run_id = v.run_id) AS reported,
  (SELECT count(*) FROM c WHERE c.run_id = v.run_id
     AND NOT EXISTS (SELECT 1 FROM t WHERE t.run_id = c.run_id AND t.item = c.item)) AS false_positives,
  (SELECT count(*) FROM t WHERE t.run_id = v.run_id
     AND NOT EXISTS (SELECT 1 FROM c WHERE c.run_id = t.run_id AND c.item = t.item)) AS false_negatives,
  ex.max_excess::BIGINT AS max_excess, ex.mean_excess
FROM vruns v LEFT JOIN ex ON ex.run_id = v.run_id"""

COUNT_MIN_MERGE = _with(CLASSIFIED_LINES, CHECKED_RUNS, ROW_COEFFS) + f""",
allh AS (SELECT item, count(*) AS freq FROM items GROUP BY item)
SELECT h.run_id, h.hash_row, {_bucket('a.item', 'h.a', 'h.b', 'h.w')} AS bucket,
       sum(a.freq)::BIGINT AS cnt
FROM allh a, hashes h GROUP BY ALL"""

COUNT_MIN_COLLISIONS = _with(CLASSIFIED_LINES, CHECKED_RUNS, BATCH_PREFIX, ROW_COEFFS) + f""",
sig AS (
  SELECT p.run_id, p.item, p.freq,
         list({_bucket('p.item', 'h.a', 'h.b', 'h.w')} ORDER BY h.hash_row) AS buckets
  FROM phist p JOIN hashes h ON h.run_id = p.run_id GROUP BY p.run_id, p.item, p.freq)
SELECT x.run_id, x.item, y.item AS other, y.freq AS other_freq,
       ((x.item % {PRIME}) + {PRIME}) % {PRIME} = ((y.item % {PRIME}) + {PRIME}) % {PRIME} AS congruent
FROM sig x JOIN vruns v ON v.run_id = x.run_id
JOIN sig y ON y.run_id = x.run_id AND y.buckets = x.buckets AND y.item <> x.item
WHERE x.freq >= v.cm_threshold"""

STICKY_SAMPLE = _with(CLASSIFIED_LINES, CHECKED_RUNS, BATCH_PREFIX, STICKY) + """
SELECT run_id, item, sampled_count FROM dict"""

STICKY_SAMPLE_ARRIVAL = _with(CLASSIFIED_LINES, CHECKED_RUNS, BATCH_PREFIX, STICKY) + """,
first AS (SELECT run_id, item, min(seq) AS s1 FROM tried WHERE success GROUP BY run_id, item)
SELECT t.run_id, t.item, count(*) AS sampled_count
FROM tried t JOIN first f ON f.run_id = t.run_id AND f.item = t.item
WHERE t.seq >= f.s1 GROUP BY t.run_id, t.item"""

STICKY_FREQUENT_ITEMS = _with(CLASSIFIED_LINES, CHECKED_RUNS, BATCH_PREFIX, STICKY) + """
SELECT run_id, item, sampled_count, true_freq FROM ss"""

STICKY_ACCURACY = _with(CLASSIFIED_LINES, CHECKED_RUNS, BATCH_PREFIX, STICKY) + """,
t AS (SELECT h.run_id, h.item FROM phist h JOIN vruns v USING (run_id) WHERE h.freq >= v.cm_threshold)
SELECT v.run_id,
  (SELECT count(*) FROM t WHERE t.run_id = v.run_id) AS true_items,
  (SELECT count(*) FROM dict d WHERE d.run_id = v.run_id) AS dict_size,
  (SELECT count(*) FROM ss WHERE ss.run_id = v.run_id) AS reported,
  (SELECT count(*) FROM t WHERE t.run_id = v.run_id
     AND NOT EXISTS (SELECT 1 FROM ss WHERE ss.run_id = t.run_id AND ss.item = t.item)) AS missed,
  (SELECT count(*) FROM ss WHERE ss.run_id = v.run_id
     AND NOT EXISTS (SELECT 1 FROM t WHERE t.run_id = ss.run_id AND t.item = ss.item)) AS below_phi
FROM vruns v"""

FREQUENT_ITEMS_REPORT = _with(CLASSIFIED_LINES, CHECKED_RUNS, BATCH_PREFIX, ROW_COEFFS,
                              CM_FREQUENT, STICKY) + """,
found AS (
  SELECT h.run_id, 'exact' AS method, h.item, h.freq AS true_freq
  FROM phist h JOIN vruns v USING (run_id) WHERE h.freq >= v.exact_threshold
  UNION ALL
  SELECT j.run_id, 'count_min', j.item, h.freq FROM cm_joined j JOIN phist h USING (run_id, item)
  UNION ALL
  SELECT run_id, 'sticky', item, true_freq FROM ss),
methods AS (SELECT v.run_id, m.method FROM vruns v,
            (VALUES ('exact'), ('count_min'), ('sticky')) m(method)),
rows_all AS (
  SELECT * FROM found
  UNION ALL
  SELECT m.run_id, m.method, NULL::BIGINT, NULL::BIGINT FROM methods m
  WHERE NOT EXISTS (SELECT 1 FROM found f WHERE f.run_id = m.run_id AND f.method = m.method))
SELECT r.run_id, r.method, r.item, r.true_freq,
  (SELECT count(*) FROM dict d WHERE d.run_id = r.run_id) AS dict_size,
  (SELECT count(*) FROM cm_joined c WHERE c.run_id = r.run_id) AS cm_size
FROM rows_all r"""

DISTINCT_ITEMS_REPORT = _with(CLASSIFIED_LINES, CHECKED_RUNS, BATCH_PREFIX) + """
SELECT v.run_id, count(p.item) AS items_processed, count(DISTINCT p.item) AS distinct_items,
       max(p.item) AS largest_item
FROM vruns v LEFT JOIN prefix p ON p.run_id = v.run_id GROUP BY v.run_id"""

BY_JOB = {
    "read_item_lines": READ_ITEM_LINES,
    "item_line_rejects": ITEM_LINE_REJECTS,
    "redelivered_lines": REDELIVERED_LINES,
    "late_lines": LATE_LINES,
    "stream_profile": STREAM_PROFILE,
    "batch_sizes": BATCH_SIZES,
    "validate_stream_runs": VALIDATE_STREAM_RUNS,
    "batch_item_counts": BATCH_ITEM_COUNTS,
    "item_histogram": ITEM_HISTOGRAM,
    "histogram_updates": HISTOGRAM_UPDATES,
    "distinct_items": DISTINCT_ITEMS,
    "distinct_growth": DISTINCT_GROWTH,
    "distinct_summary": DISTINCT_SUMMARY,
    "global_distinct_summary": GLOBAL_DISTINCT_SUMMARY,
    "top_frequent_items": TOP_FREQUENT_ITEMS,
    "stream_frequent_items": STREAM_FREQUENT_ITEMS,
    "global_frequent_items": GLOBAL_FREQUENT_ITEMS,
    "stream_prefix_batches": STREAM_PREFIX_BATCHES,
    "stream_prefix_items": STREAM_PREFIX_ITEMS,
    "prefix_histogram": PREFIX_HISTOGRAM,
    "exact_frequent_items": EXACT_FREQUENT_ITEMS,
    "count_min_build": COUNT_MIN_BUILD,
    "count_min_estimate": COUNT_MIN_ESTIMATE,
    "count_min_lookup": COUNT_MIN_LOOKUP,
    "count_min_frequent_items": COUNT_MIN_FREQUENT_ITEMS,
    "count_min_accuracy": COUNT_MIN_ACCURACY,
    "count_min_merge": COUNT_MIN_MERGE,
    "count_min_collisions": COUNT_MIN_COLLISIONS,
    "sticky_sample": STICKY_SAMPLE,
    "sticky_sample_arrival": STICKY_SAMPLE_ARRIVAL,
    "sticky_frequent_items": STICKY_FREQUENT_ITEMS,
    "sticky_accuracy": STICKY_ACCURACY,
    "frequent_items_report": FREQUENT_ITEMS_REPORT,
    "distinct_items_report": DISTINCT_ITEMS_REPORT,
}
