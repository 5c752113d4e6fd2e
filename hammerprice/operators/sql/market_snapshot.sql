-- Index level attached to each request with a non-blank VIN: the adjusted close of the latest date up to
-- 2026-12-31 whose first non-null adjusted close is neither NULL nor 0; a level supplied by the request wins.
WITH firsts AS (
  SELECT date, arg_min(adj_close, seq) FILTER (WHERE adj_close IS NOT NULL) AS adj_close
  FROM market_quotes GROUP BY date
),
level AS (
  SELECT arg_max(adj_close, date) AS level FROM firsts
  WHERE adj_close IS NOT NULL AND adj_close <> 0 AND date <= DATE '2026-12-31'
),
objects AS (
  SELECT request_id, body FROM request_bodies WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
fields AS (
  SELECT request_id, body->>'$.vin' AS vin,
    CASE WHEN json_type(body, '$.adj_close') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')
           THEN CAST(body->>'$.adj_close' AS DOUBLE)
         WHEN json_type(body, '$.adj_close') = 'VARCHAR'
           AND regexp_full_match(body->>'$.adj_close', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           THEN CAST(body->>'$.adj_close' AS DOUBLE)
    END AS supplied
  FROM objects
)
SELECT request_id, coalesce(supplied, level) AS adj_close
FROM fields, level
WHERE regexp_replace(vin, '\s', '', 'g') <> ''
