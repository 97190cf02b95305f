SELECT * FROM ${refresh_refined_table}
