WITH numbered AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY symbol, interval_code ORDER BY downloaded_at, download_id
    ) AS number
    FROM bars
), closes AS (
    SELECT * FROM numbered
    QUALIFY row_number() OVER (
        PARTITION BY symbol, interval_code, number, datetime ORDER BY pos DESC
    ) = 1 AND isfinite(close) AND close > 0
), compared AS (
    SELECT symbol, interval_code, later.downloaded_at, later.download_id,
           earlier.downloaded_at AS previous_at, count(*) AS shared_bars,
           median(earlier.close / later.close) AS observed_ratio
    FROM closes later JOIN closes earlier USING (symbol, interval_code, datetime)
    WHERE earlier.number = later.number - 1
    GROUP BY ALL
)
SELECT *, observed_ratio NOT BETWEEN 0.95 AND 1.05 AS restated, coalesce((
    SELECT product(ratio) FROM distinct_splits s
    WHERE s.symbol = c.symbol AND ex_date > previous_at::DATE AND ex_date <= downloaded_at::DATE
), 1) AS listed_ratio
FROM compared c
