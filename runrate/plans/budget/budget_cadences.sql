-- The months that the budget reads from a cadence label.
SELECT * FROM (
    VALUES ('No trial', 0), ('Staging test', 0), ('day', 1), ('week', 1), ('2 week', 1), ('month', 1),
           ('quarter', 3), ('6 month', 6), ('year', 12), ('3 year', 36)
) AS cadences (cadence, cadence_months)
