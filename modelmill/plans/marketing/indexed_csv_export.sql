SELECT row_number() OVER (ORDER BY contact_id) - 1 AS row_no, contact_id, age,
    nullif(COLUMNS('^(job|marital|education|in_default|housing|loan|contact)$'), ''),
    nullif(COLUMNS('^(contact_month|day_of_week)$'), ''),
    duration, campaign, pdays, previous,
    nullif(COLUMNS('^(poutcome|y)$'), '')
FROM bank_contacts
