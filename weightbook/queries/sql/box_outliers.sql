WITH points AS ${previous_day_distribution}
SELECT ticker, code, part, side FROM ${boxed_points} WHERE side IS NOT NULL
