"""DuckDB SQL for delivery ingestion and data quality checks on the archive."""

from stargrove.plans.shared_sql import RATED_REVIEWS, WORD_COUNT, parse_decimal_sql

# DuckDB's parser also accepts trailing commas, NaN and infinity, which are not valid JSON.
_FIELDS_CTES = r"""
objects AS MATERIALIZED (
    SELECT line_no, line FROM review_lines
    WHERE json_valid(line) AND regexp_matches(line, '^\s*\{')
      AND NOT regexp_matches(regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'),
                             '(?i),\s*[\]}]|nan|inf')
),
fields AS (
    SELECT line_no, field.key AS name, field.type, field.value ->> '$' AS value
    FROM objects, json_each(line) field
    QUALIFY row_number() OVER (PARTITION BY line_no, field.key ORDER BY field.id DESC) = 1
)"""

# DuckDB re-serializes numbers, arrays and objects, so extract their raw text from the line.
_RAW_FIELD_VALUE = r"""CASE
    WHEN name NOT IN ('review_id', 'text') THEN NULL
    WHEN type IN ('ARRAY', 'OBJECT') THEN regexp_extract(line, array_to_string(
        list_transform(string_split(value, ''), lambda sign: regexp_escape(sign)), '\s*'))
    WHEN type = 'DOUBLE' THEN regexp_extract(line, '"' || name || '"\s*:\s*([-+.0-9eE]+)', 1)
    ELSE value END"""

_PARSED_CTES = f"""{_FIELDS_CTES},
records AS (
    SELECT line_no, true AS is_object,
           max({_RAW_FIELD_VALUE}) FILTER (name = 'review_id') AS review_id,
           max({_RAW_FIELD_VALUE}) FILTER (name = 'text') AS text,
           max(trim(value, ' ')) FILTER (name = 'stars') AS stars
    FROM objects LEFT JOIN fields USING (line_no) GROUP BY line_no
),
parsed AS (
    SELECT *, {parse_decimal_sql("stars")} AS label,
           CASE WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
                WHEN is_object IS NULL THEN 'malformed'
                WHEN text IS NULL THEN 'no_text'
                WHEN stars IS NULL THEN 'no_stars'
                WHEN label IS NULL THEN 'bad_stars'
                ELSE 'kept' END AS outcome
    FROM review_lines LEFT JOIN records USING (line_no)
)"""

# Valid delivery lines, with columns aliased to match the archive schema.
DELIVERED_REVIEWS = f"""(
WITH {_PARSED_CTES}
SELECT line_no AS record_no, file_name, text, label AS stars FROM parsed WHERE outcome = 'kept'
)"""

INGEST_REVIEW_LINES = f"""
WITH {_PARSED_CTES}
SELECT review_id, text, label FROM parsed WHERE outcome = 'kept'
"""

INGEST_REJECT_REPORT = f"""
WITH {_PARSED_CTES}
SELECT file_name, outcome, count(*) AS n_lines,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share,
       min(line_no) AS first_line_no
FROM parsed GROUP BY file_name, outcome
"""

INFER_REVIEW_FIELDS = f"""
WITH {_FIELDS_CTES}
SELECT name AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
            ELSE 'number' END AS json_type,
       count(*) AS n_lines, count(*) / (SELECT count(*) FROM objects) AS share,
       min(line_no) AS first_line_no
FROM fields GROUP BY 1, 2
"""

MERGE_REVIEW_DELIVERY = f"""
WITH {_PARSED_CTES},
archived AS (
    SELECT review_id, text, stars AS label FROM {RATED_REVIEWS} WHERE review_id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY review_id)
),
delivered AS (
    SELECT review_id, text, label FROM parsed WHERE outcome = 'kept' AND review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
)
SELECT review_id, coalesce(d.text, a.text) AS text, coalesce(d.label, a.label) AS label,
       CASE WHEN a.text IS NULL THEN 'inserted'
            WHEN d.text IS NULL THEN 'kept'
            WHEN a.text = d.text AND a.label = d.label THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM archived a FULL JOIN delivered d USING (review_id)
"""

REVIEW_ID_AUDIT = f"""
SELECT review_id, count(*) AS copies, count(DISTINCT (text, stars)) AS versions,
       min(stars) AS min_stars, max(stars) AS max_stars,
       min(record_no) AS first_record_no, max(record_no) AS last_record_no
FROM {RATED_REVIEWS} WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1
"""

RATING_TEXT_PROFILE = f"""
SELECT stars, stars IN (1, 2, 3, 4, 5) AS on_scale, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER () AS share, count(*) FILTER (n = 0) AS wordless,
       avg(n) AS mean_words, median(n::DOUBLE) AS median_words, max(n)::INT AS max_words
FROM (SELECT stars, {WORD_COUNT} AS n FROM {RATED_REVIEWS}) GROUP BY stars
"""
