-- Count, stored rate and scoring rate of usable replies.
WITH usable AS (
  SELECT *, CAST(body->>'$.count' AS DOUBLE) AS n FROM valuation_responses
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_exists(body, '$.vin') AND json_exists(body, '$.mean') AND json_exists(body, '$.stdev') AND json_exists(body, '$.count')
    AND json_type(body, '$.count') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')
)
SELECT seq, CAST(n AS BIGINT) AS count, round(n / num_days, 3) AS stored_rate, n / 90.0 AS scoring_rate FROM usable
