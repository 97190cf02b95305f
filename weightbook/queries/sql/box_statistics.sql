WITH points AS ${previous_day_distribution}
SELECT * FROM ${box_figures}
