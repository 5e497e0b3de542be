"""DuckDB SQL equivalent of the customer upload validation."""

UPLOADED_CUSTOMER_VALIDATION = r"""
WITH split AS (
    SELECT upload_id, line_no,
           [regexp_replace(trim(piece, ' '), '(?s)^"(.*)"$', '\1')
            FOR piece IN string_split(regexp_replace(line_text, '\r$', ''), ',')] AS fields
    FROM segment_uploads
    WHERE line_no > 1
),
checked AS (
    SELECT *, coalesce(
        len(fields) = 4 AND fields[1] <> '' AND NOT contains(fields[1], '"')
        AND regexp_full_match(fields[2], '[0-9]{1,9}') AND regexp_full_match(fields[3], '[0-9]{1,9}')
        AND regexp_full_match(fields[4], '[0-9]{1,12}(\.[0-9]+)?'), false) AS valid
    FROM split
)
SELECT upload_id, line_no, valid,
       CASE WHEN valid THEN fields[1] END AS customer_unique_id,
       CASE WHEN valid THEN TRY_CAST(fields[2] AS INTEGER) END AS recency,
       CASE WHEN valid THEN TRY_CAST(fields[3] AS BIGINT) END AS frequency,
       CASE WHEN valid THEN TRY_CAST(fields[4] AS DOUBLE) END AS monetary
FROM checked
"""
