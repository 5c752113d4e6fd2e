-- Usable ingest replies numbered after the stored maximum id in seq order.
WITH usable AS (
  SELECT *, CAST(body->>'$.count' AS DOUBLE) AS n FROM valuation_responses
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_exists(body, '$.vin') AND json_exists(body, '$.mean') AND json_exists(body, '$.stdev') AND json_exists(body, '$.count')
    AND json_type(body, '$.count') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')
),
loaded AS (
  SELECT seq, mileage AS lookup_mileage, coalesce(body->>'$.vin', 'None') AS vin,
    coalesce(body->>'$.mean', 'None') AS market_value_mean, coalesce(body->>'$.stdev', 'None') AS market_value_std,
    body->>'$.count' AS count, CAST(round(n / num_days, 3) AS VARCHAR) AS count_over_days
  FROM usable
)
SELECT (SELECT coalesce(max(id), 0) FROM valuations) + row_number() OVER (ORDER BY seq) AS id,
  vin, market_value_mean, market_value_std, count, count_over_days
FROM loaded WHERE lookup_mileage <> 'average'
