-- Typed rows of the request bodies that are JSON objects. Text fields take a string verbatim or a number's
-- text; year and the market values take a JSON number or a string that reads as a decimal number.
WITH objects AS (
  SELECT request_id, body FROM request_bodies
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
SELECT request_id,
  body->>'$.make' AS make,
  body->>'$.model' AS model,
  body->>'$.mileage' AS mileage,
  body->>'$.title_status' AS title_status,
  body->>'$.engine' AS engine,
  body->>'$.drivetrain' AS drivetrain,
  body->>'$.transmission' AS transmission,
  body->>'$.body_style' AS body_style,
  body->>'$.y_n_reserve' AS y_n_reserve,
  CASE WHEN json_type(body, '$.year') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(body->>'$.year' AS DOUBLE)
         WHEN json_type(body, '$.year') = 'VARCHAR' AND regexp_full_match(body->>'$.year', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           THEN CAST(body->>'$.year' AS DOUBLE) END AS year,
  body->>'$.vin' AS vin,
  body->>'$.tree_model' AS tree_model,
  CASE WHEN json_type(body, '$.market_value_mean') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(body->>'$.market_value_mean' AS DOUBLE)
         WHEN json_type(body, '$.market_value_mean') = 'VARCHAR' AND regexp_full_match(body->>'$.market_value_mean', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           THEN CAST(body->>'$.market_value_mean' AS DOUBLE) END AS market_value_mean,
  CASE WHEN json_type(body, '$.market_value_std') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(body->>'$.market_value_std' AS DOUBLE)
         WHEN json_type(body, '$.market_value_std') = 'VARCHAR' AND regexp_full_match(body->>'$.market_value_std', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           THEN CAST(body->>'$.market_value_std' AS DOUBLE) END AS market_value_std,
  CASE WHEN json_type(body, '$.count_over_days') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(body->>'$.count_over_days' AS DOUBLE)
         WHEN json_type(body, '$.count_over_days') = 'VARCHAR' AND regexp_full_match(body->>'$.count_over_days', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           THEN CAST(body->>'$.count_over_days' AS DOUBLE) END AS count_over_days
FROM objects
