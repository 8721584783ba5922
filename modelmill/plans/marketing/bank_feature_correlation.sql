WITH {{encoded_contacts}},
cells AS (
    SELECT *
    FROM encoded_contacts
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (contact_id))))
),
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
        if(b.v IS NULL, NULL, a.v) AS x, if(a.v IS NULL, NULL, b.v) AS y
    FROM cells a JOIN cells b USING (contact_id)
)
SELECT column_a, column_b, count(x) AS n_rows,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY column_a, column_b
