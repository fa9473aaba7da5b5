-- Every distinct tick in extended hours, with its session.
SELECT t.*, s.* EXCLUDE (exchange), t.ts >= s.reg_open AND t.ts < s.reg_close AS regular
FROM (SELECT DISTINCT * FROM ticks) t
JOIN sessions s ON s.exchange = t.exchange AND t.ts >= s.ext_open AND t.ts < s.ext_close
