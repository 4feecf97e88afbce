-- The months that the flash reads from a cadence label.
SELECT * FROM (
    VALUES ('No trial', 1), ('Unclassified: 7 months', 1), ('day', 1), ('week', 1), ('2 week', 1), ('month', 1),
           ('quarter', 3), ('6 month', 6), ('7 month', 7), ('year', 12), ('3 year', 36)
) AS cadences (cadence, relevant_cadence_months)
