-- Landed quotes from 2019-01-01 up to, not including, 2026-12-31.
SELECT seq, date, open, high, low, close, adj_close, volume
FROM market_quotes
WHERE date >= DATE '2019-01-01' AND date < DATE '2026-12-31'
