"""DuckDB definition of the query that matches uploaded files to editions by file name."""

RESOLVE_EDITION_FILES = """
WITH files AS (
    SELECT object_key AS path, regexp_replace(object_key, '[^/]*$', '') AS folder,
           lower(regexp_extract(object_key, '[^/]*$')) AS name
    FROM uploads
),
found AS (
    SELECT folder, survey_year, list(path) FILTER (ends_with(name, '.csv') AND contains(name, period)) AS paths
    FROM files CROSS JOIN (VALUES (2023, '2023-2024'), (2024, '2024-2025'), (2025, '2025-2026')) t(survey_year, period)
    GROUP BY ALL
)
SELECT folder, survey_year, coalesce(len(paths), 0)::INT AS candidates,
       CASE candidates WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'ambiguous' END AS status,
       CASE candidates WHEN 1 THEN paths[1] END AS object_key,
       bool_and(candidates = 1) OVER (PARTITION BY folder) AS folder_ready
FROM found
"""
