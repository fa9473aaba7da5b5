-- The newest saved bars, with the product of the ratios of the splits after their download.
SELECT *, coalesce((
    SELECT product(ratio) FROM distinct_splits s
    WHERE s.symbol = b.symbol AND s.ex_date > b.downloaded_at::DATE
), 1) AS factor
FROM latest_bars b
