SELECT * FROM (VALUES (1, 'flagged_by_source'), (2, 'unusual_hour_large_amount'), (3, 'round_large_amount'), (4, 'velocity')) r (place, rule)
