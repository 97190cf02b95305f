SELECT * EXCLUDE (place, day) FROM ${framed_series}
