-- The first adjusted close since 2023-02-01 that is neither NULL nor 0, for each request with a non-blank VIN.
WITH firsts AS (
  SELECT date, arg_min(adj_close, seq) FILTER (WHERE adj_close IS NOT NULL) AS adj_close
  FROM market_quotes GROUP BY date
),
level AS (
  SELECT arg_min(adj_close, date) AS level FROM firsts WHERE adj_close <> 0 AND date >= DATE '2023-02-01'
),
objects AS (
  SELECT request_id, body FROM request_bodies WHERE json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT request_id, level AS adj_close FROM objects, level WHERE regexp_replace(body->>'$.vin', '\s', '', 'g') <> ''
