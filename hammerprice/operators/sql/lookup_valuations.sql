-- The 90-day, average-mileage valuation of each request with a non-blank VIN, from the latest reply
-- (highest seq) for that exact VIN; count_over_days is count / 90, unrounded.
WITH objects AS (
  SELECT request_id, body FROM request_bodies WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
requests AS (
  SELECT request_id, body->>'$.vin' AS vin FROM objects WHERE regexp_replace(body->>'$.vin', '\s', '', 'g') <> ''
),
replies AS (
  SELECT vin, arg_max(body, seq) AS body FROM valuation_responses
  WHERE mileage = 'average' AND num_days = 90 GROUP BY vin
),
valid AS (
  SELECT vin, body FROM replies WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
parsed AS (
  SELECT vin,
    json_exists(body, '$.vin') AND json_exists(body, '$.mean') AND json_exists(body, '$.stdev')
      AND json_exists(body, '$.count') AND coalesce(json_type(body, '$.count') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT'), false) AS found,
    CASE WHEN json_type(body, '$.mean') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(body->>'$.mean' AS DOUBLE) END AS mean,
    CASE WHEN json_type(body, '$.stdev') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(body->>'$.stdev' AS DOUBLE) END AS stdev,
    CASE WHEN json_type(body, '$.count') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(body->>'$.count' AS DOUBLE) END AS n
  FROM valid
)
SELECT r.request_id, r.vin,
  CASE WHEN p.found THEN p.mean END AS market_value_mean,
  CASE WHEN p.found THEN p.stdev END AS market_value_std,
  CASE WHEN p.found THEN p.n / 90.0 END AS count_over_days,
  coalesce(p.found, false) AS found
FROM requests r LEFT JOIN parsed p ON r.vin = p.vin
