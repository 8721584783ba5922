WITH {{prospect_records}}
SELECT file_id, line_no, prospect_id IS NOT NULL AS accepted,
    prospects.* EXCLUDE (file_id, line_no, received_at)
FROM data_lines LEFT JOIN prospects USING (file_id, line_no)
