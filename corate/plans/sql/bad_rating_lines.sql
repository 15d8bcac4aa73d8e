WITH classed AS (
    SELECT file_path, line_no, line, f,
           CASE WHEN regexp_full_match(line, '[ \t\n\x0B\f\r]*') THEN 'blank'
                WHEN f[1] = 'user_id' THEN 'header'
                WHEN len(f) < 3 THEN 'bad'
                WHEN NOT regexp_full_match(stars, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     OR NOT isfinite(TRY_CAST(stars AS DOUBLE)) THEN 'bad'
                ELSE 'good' END AS cls,
           CASE WHEN len(f) < 3 THEN 'too_few_fields' ELSE 'bad_rating' END AS why,
           TRY_CAST(stars AS DOUBLE) AS value
    FROM (
        SELECT *, regexp_replace(coalesce(f[3], ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS stars
        FROM (SELECT file_path, line_no, line, string_split(line, ',') AS f FROM rating_lines)
    )
),
good AS (
    SELECT file_path, line_no, f[1] AS user_id, f[2] AS business_id, value AS rating FROM classed WHERE cls = 'good'
)
SELECT file_path, line_no, line, why AS reason FROM classed WHERE cls = 'bad'
