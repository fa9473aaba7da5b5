-- The intervals, by width in minutes or by calendar unit.
SELECT * FROM (VALUES
    ('1', 1, NULL), ('3', 3, NULL), ('5', 5, NULL), ('15', 15, NULL), ('30', 30, NULL),
    ('45', 45, NULL), ('1H', 60, NULL), ('2H', 120, NULL), ('3H', 180, NULL), ('4H', 240, NULL),
    ('1D', NULL, 'day'), ('1W', NULL, 'week'), ('1M', NULL, 'month')
) AS codes(interval_code, width, unit)
