"""Declared schemas of the input tables. Timestamps are in UTC."""

SCHEMAS = {
    # One row per trade as received. Rows with the same (symbol, seq) are exact duplicates.
    "ticks": """
        symbol string, exchange string, ts timestamp_ntz, seq bigint,
        price double, size double, recv_ts timestamp_ntz
    """,
    # One row per bar and download. Rows with the same (download_id, pos) are exact duplicates.
    "bars": """
        symbol string, exchange string, interval_code string, datetime timestamp_ntz,
        open double, high double, low double, close double, volume double,
        download_id bigint, pos int, downloaded_at timestamp_ntz
    """,
    # One row per price history request, as entered. Null means the argument was omitted.
    "requests": """
        request_id bigint, symbol string, exchange string, interval_code string, n_bars int,
        fut_contract int, extended_session boolean, requested_at timestamp_ntz
    """,
    # One row per socket message. Rows with the same (request_id, msg_seq) are exact duplicates.
    "messages": """
        request_id bigint, symbol string, msg_seq bigint, recv_ts timestamp_ntz, payload string
    """,
    # One row per symbol search, with its raw response.
    "search_responses": """
        search_id bigint, text string, exchange string, body string, searched_at timestamp_ntz
    """,
    # One row per listed symbol.
    "instruments": """
        symbol string, ticker string, exchange string, description string,
        local_description string, language string, type string, currency_code string,
        short_name string, pro_name string, original_name string, update_mode string,
        fractional boolean, is_tradable boolean, minmov int, minmove2 int, pricescale int
    """,
    # One row per dated futures contract.
    "contracts": "symbol string, exchange string, root string, expiry date",
    # One row per stock split; ratio is new shares per old share. May contain duplicates.
    "splits": "symbol string, ex_date date, ratio double",
    # One row per exchange and trading day. An exchange's sessions do not overlap.
    "sessions": """
        exchange string, trade_date date, ext_open timestamp_ntz, reg_open timestamp_ntz,
        reg_close timestamp_ntz, ext_close timestamp_ntz
    """,
    # One row per exchange, with its IANA time zone.
    "exchanges": "exchange string, tz string",
}
