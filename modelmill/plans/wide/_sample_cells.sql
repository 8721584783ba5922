-- One row per sample and column. Values that are not finite are null.
sample_cells AS (
    SELECT sample_id, column_name, if(isfinite(v), v, NULL) AS v
    FROM wide_samples
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (sample_id))))
)
