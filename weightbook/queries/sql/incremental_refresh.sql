SELECT * REPLACE (nullif(reference_date, '') AS reference_date) FROM ${refined_after_merge}
