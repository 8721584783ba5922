WITH {{prospect_records}}
SELECT prospect_id, * EXCLUDE (prospect_id)
FROM prospects
QUALIFY row_number()
    OVER (PARTITION BY prospect_id ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
