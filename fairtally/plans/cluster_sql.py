"""Plain-SQL statements of what the deterministic clustering jobs return.

DuckDB queries over views named after the input tables (``points``,
``point_lines``, ``clustering_runs``). Traversal results depend on every
earlier step and are checked against a brute-force traversal in the tests
instead. Distances sum squared differences left to right, then take the root,
exactly as the jobs do.
"""

from __future__ import annotations

from fairtally.functions.numbers import DECIMAL_NUMBER

# DuckDB's regex engine wants the bare pattern for a full match.
_DECIMAL = DECIMAL_NUMBER.removeprefix(r"\A").removesuffix(r"\z")


def _dist(a: str, b: str) -> str:
    return (f"sqrt(list_reduce(list_transform(list_zip({a}, {b}), "
            f"lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda s, v: s + v, 0.0::DOUBLE))")


CLASSIFIED_POINTS = """
lens AS (SELECT dataset, len(coords) AS length, count(*) AS c FROM points
         WHERE coords IS NOT NULL GROUP BY ALL),
dims AS (SELECT dataset, arg_min(length, (-c, length)) AS dimension FROM lens GROUP BY dataset),
classified AS (
  SELECT p.*, d.dimension,
    CASE WHEN p.coords IS NULL THEN 'null_coords'
         WHEN d.dimension IS NULL OR len(p.coords) <> d.dimension THEN 'wrong_dimension'
         WHEN list_bool_or(list_transform(p.coords, lambda x: x IS NULL)) THEN 'null_element'
         WHEN list_bool_or(list_transform(p.coords, lambda x: NOT isfinite(x))) THEN 'not_finite'
    END AS reason
  FROM points p LEFT JOIN dims d ON d.dataset = p.dataset),
valid AS (SELECT point_id, dataset, coords, grp FROM classified WHERE reason IS NULL)
"""

CLASSIFIED_LINES = f"""
fields AS (
  SELECT l.*, regexp_full_match(text, '\\s*') AS blank, string_split(text, ',') AS parts,
         len(string_split(text, ',')) AS n_fields
  FROM point_lines l),
fcounts AS (SELECT dataset, n_fields, count(*) AS c FROM fields WHERE NOT blank GROUP BY ALL),
fdims AS (SELECT dataset, arg_min(n_fields, (-c, n_fields)) - 1 AS dimension FROM fcounts
          GROUP BY dataset),
cells AS (
  SELECT f.*, d.dimension,
         list_transform(f.parts[1:greatest(d.dimension, 1)], lambda s: trim(s, ' ' || chr(9)))
           AS coord_text
  FROM fields f LEFT JOIN fdims d ON d.dataset = f.dataset),
lclassified AS (
  SELECT *,
    CASE WHEN blank THEN 'blank'
         WHEN dimension IS NULL OR n_fields <> dimension + 1 THEN 'field_count'
         WHEN NOT list_bool_and(list_transform(coord_text,
                                               lambda s: regexp_full_match(s, '{_DECIMAL}')))
           THEN 'not_a_number'
         WHEN NOT list_bool_and(list_transform(coord_text,
                                               lambda s: isfinite(try_cast(s AS DOUBLE))))
           THEN 'not_finite'
    END AS reason,
    list_transform(coord_text, lambda s: try_cast(s AS DOUBLE)) AS values,
    parts[len(parts)] AS label
  FROM cells),
lvalid AS (SELECT line_id AS point_id, dataset, values AS coords, label AS grp
           FROM lclassified WHERE reason IS NULL)
"""

CHECKED_RUNS = """
checked AS (
  SELECT r.*,
    CASE WHEN r.dataset IN (SELECT dataset FROM points) THEN 'points'
         WHEN r.dataset IN (SELECT dataset FROM point_lines) THEN 'point_lines' END AS source
  FROM clustering_runs r),
assessed AS (
  SELECT c.*,
    CASE WHEN k_a < 0 OR k_b < 0 OR k_a + k_b < 1 THEN 'quota'
         WHEN NOT (blocks >= 1) THEN 'blocks'
         WHEN source IS NULL THEN 'dataset'
         WHEN first_point_id IS NOT NULL AND NOT (
           (source = 'points' AND EXISTS (SELECT 1 FROM valid v WHERE v.dataset = c.dataset
                                           AND v.point_id = c.first_point_id))
           OR (source = 'point_lines' AND EXISTS (SELECT 1 FROM lvalid v
                                                  WHERE v.dataset = c.dataset
                                                    AND v.point_id = c.first_point_id)))
           THEN 'first_point'
    END AS reason
  FROM checked c)
"""

FIXED = f"""
ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset, grp ORDER BY point_id) AS pos
           FROM valid WHERE grp IN ('A', 'B')),
centers AS (SELECT dataset, point_id AS center_id, coords AS ccoords FROM ranked WHERE pos <= 5),
pairs AS (SELECT v.point_id, v.dataset, v.grp, c.center_id, {_dist('v.coords', 'c.ccoords')} AS distance
          FROM valid v JOIN centers c ON c.dataset = v.dataset),
nearest AS (SELECT point_id, dataset, any_value(grp) AS grp,
                   arg_min(center_id, (distance, center_id)) AS center_id,
                   min(distance) AS distance
            FROM pairs GROUP BY point_id, dataset),
flagged AS (SELECT n.*, n.point_id IN (SELECT center_id FROM centers c WHERE c.dataset = n.dataset)
                   AS is_center FROM nearest n)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


CLEAN_POINTS = _with(CLASSIFIED_POINTS) + "SELECT * FROM valid"

POINT_REJECTS = _with(CLASSIFIED_POINTS) + """
SELECT point_id, dataset, reason, CASE WHEN coords IS NOT NULL THEN len(coords) END::INTEGER AS length
FROM classified WHERE reason IS NOT NULL"""

GROUP_COUNTS = _with(CLASSIFIED_POINTS) + """
SELECT dataset, count(*) AS n_points, count_if(grp = 'A') AS n_a, count_if(grp = 'B') AS n_b,
       count_if(grp IS NULL OR grp NOT IN ('A', 'B')) AS n_other
FROM valid GROUP BY dataset"""

POINT_DIMENSIONS = _with(CLASSIFIED_POINTS) + """
SELECT dataset, CASE WHEN coords IS NOT NULL THEN len(coords) END::INTEGER AS length,
       count(*) AS points,
       count_if(coords IS NOT NULL AND list_bool_or(list_transform(coords,
                lambda x: x IS NULL OR NOT isfinite(x)))) AS with_bad_values,
       coalesce(CASE WHEN coords IS NOT NULL THEN len(coords) END = max(dimension), false)
         AS is_dimension
FROM classified GROUP BY dataset, CASE WHEN coords IS NOT NULL THEN len(coords) END"""

LABEL_PROFILE = _with(CLASSIFIED_POINTS) + """
SELECT dataset, grp, count(*) AS points, count_if(reason IS NULL) AS valid_points,
       coalesce(grp IN ('A', 'B'), false) AS quota_label
FROM classified GROUP BY dataset, grp"""

DUPLICATE_POINTS = _with(CLASSIFIED_POINTS) + """
SELECT dataset, list_transform(coords, lambda x: x + 0.0) AS coords, count(*) AS points,
       count(DISTINCT grp) AS labels, min(point_id) AS first_point_id
FROM valid GROUP BY dataset, list_transform(coords, lambda x: x + 0.0) HAVING count(*) >= 2"""

READ_POINT_LINES = _with(CLASSIFIED_LINES) + "SELECT point_id, dataset, coords, grp FROM lvalid"

POINT_LINE_REJECTS = _with(CLASSIFIED_LINES) + """
SELECT line_id, dataset, file, line_no, reason, text FROM lclassified WHERE reason IS NOT NULL"""

POINT_FILE_SUMMARY = _with(CLASSIFIED_LINES) + """
SELECT file, min(dataset) AS dataset, count(*) AS lines, count_if(reason IS NULL) AS valid,
       count_if(coalesce(reason = 'blank', false)) AS blank, count_if(coalesce(reason = 'field_count', false)) AS field_count,
       count_if(coalesce(reason = 'not_a_number', false)) AS not_a_number, count_if(coalesce(reason = 'not_finite', false)) AS not_finite,
       coalesce(bool_or(line_no = 1 AND reason = 'not_a_number'), false) AS header,
       count_if(reason IS NULL AND label = 'A') AS valid_a,
       count_if(reason IS NULL AND label = 'B') AS valid_b
FROM lclassified GROUP BY file"""

FILE_GROUP_COUNTS = _with(CLASSIFIED_LINES) + """
SELECT v.dataset, any_value(d.dimension)::INTEGER AS dimension, count(*) AS n_points,
       count_if(grp = 'A') AS n_a, count_if(grp = 'B') AS n_b,
       count_if(grp IS NULL OR grp NOT IN ('A', 'B')) AS n_other
FROM lvalid v JOIN fdims d ON d.dataset = v.dataset GROUP BY v.dataset"""

VALIDATE_CLUSTERING_RUNS = _with(CLASSIFIED_POINTS, CLASSIFIED_LINES, CHECKED_RUNS) + """
SELECT run_id, reason IS NULL AS valid, reason, source FROM assessed"""

ASSIGN_BLOCKS = _with(CLASSIFIED_POINTS, CLASSIFIED_LINES, CHECKED_RUNS) + """
SELECT j.run_id, v.point_id,
       ((('0x' || substr(md5(j.seed::VARCHAR || ':block/' || v.point_id::VARCHAR), 1, 8))::BIGINT)
        % j.blocks)::INTEGER AS block
FROM assessed j JOIN valid v ON v.dataset = j.dataset
WHERE j.reason IS NULL AND j.source = 'points'"""

NEAREST_CENTER = _with(CLASSIFIED_POINTS, FIXED) + """
SELECT point_id, dataset, center_id, distance FROM nearest"""

FARTHEST_ELIGIBLE = _with(CLASSIFIED_POINTS, FIXED) + """
SELECT dataset, arg_max(point_id, (distance, -point_id)) AS point_id,
       arg_max(grp, (distance, -point_id)) AS grp, max(distance) AS distance
FROM flagged WHERE grp IN ('A', 'B') AND NOT is_center GROUP BY dataset"""

K_CENTER_RADIUS = _with(CLASSIFIED_POINTS, FIXED) + """
SELECT dataset, max(distance) AS radius, arg_max(point_id, (distance, -point_id)) AS farthest_point_id,
       count_if(is_center)::INTEGER AS centers
FROM flagged GROUP BY dataset"""

BY_JOB = {
    "clean_points": CLEAN_POINTS,
    "point_rejects": POINT_REJECTS,
    "group_counts": GROUP_COUNTS,
    "point_dimensions": POINT_DIMENSIONS,
    "label_profile": LABEL_PROFILE,
    "duplicate_points": DUPLICATE_POINTS,
    "read_point_lines": READ_POINT_LINES,
    "point_line_rejects": POINT_LINE_REJECTS,
    "point_file_summary": POINT_FILE_SUMMARY,
    "file_group_counts": FILE_GROUP_COUNTS,
    "validate_clustering_runs": VALIDATE_CLUSTERING_RUNS,
    "assign_blocks": ASSIGN_BLOCKS,
    "nearest_center": NEAREST_CENTER,
    "farthest_eligible": FARTHEST_ELIGIBLE,
    "k_center_radius": K_CENTER_RADIUS,
}
