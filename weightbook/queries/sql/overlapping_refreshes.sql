SELECT * FROM ${refined_after_merge}
