WITH named_trades AS (
    SELECT symbol AS name, t.* FROM trades t
    WHERE symbol NOT IN (SELECT series FROM contract_ranks WHERE contract_rank <= 9)
    UNION ALL
    SELECT series, t.* FROM trades t
    JOIN contract_ranks r ON r.contract = t.symbol AND r.trade_date = t.trade_date
    WHERE contract_rank <= 9
), placed AS (
    SELECT *, if(extended_session, ext_open, reg_open) AS anchor,
           time_bucket(to_minutes(width), ts, anchor) AS bucket,
           date_trunc(unit, trade_date) AS period
    FROM (SELECT DISTINCT name, interval_code, extended_session FROM calls)
    JOIN intervals USING (interval_code)
    JOIN named_trades USING (name)
    WHERE extended_session OR regular
), series AS (
    SELECT name, interval_code, extended_session, coalesce(bucket, min(anchor)) AS datetime,
           first(price / factor ORDER BY ts, seq) AS open, max(price / factor) AS high,
           min(price / factor) AS low, last(price / factor ORDER BY ts, seq) AS close,
           sum(coalesce(size * factor, 0)) AS volume
    FROM placed
    GROUP BY name, interval_code, extended_session, bucket, period
)
SELECT request_id, name AS symbol, datetime, open, high, low, close, volume
FROM calls JOIN series USING (name, interval_code, extended_session)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY datetime DESC) <= n_bars
