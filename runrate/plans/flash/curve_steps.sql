-- Each point of the supplied curves beside that of the month after it.
WITH points AS (
    SELECT geo, cadence AS term_cadence, term_type, month_index::BIGINT AS month_index,
           max(average_retention_rates_smoothed) AS now
    FROM external_curves WHERE isfinite(average_retention_rates_smoothed) GROUP BY ALL
)
SELECT *
FROM points
JOIN (SELECT geo, term_cadence, term_type, month_index - 1 AS month_index, now AS next FROM points)
     USING (geo, term_cadence, term_type, month_index)
