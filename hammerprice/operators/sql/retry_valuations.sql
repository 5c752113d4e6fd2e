-- The latest usable ingest reply of each stored vehicle that no valuation has, numbered in order of landing.
WITH waiting AS (
  SELECT DISTINCT vin FROM listings
  WHERE vin NOT IN ('', 'None') AND vin NOT IN (SELECT vin FROM valuations WHERE vin IS NOT NULL)
), usable AS (
  SELECT l.* FROM ({load_valuations}
  ) l JOIN valuation_responses r USING (seq) JOIN waiting w ON l.vin = w.vin
  WHERE r.mileage <> 'average' AND TRY_CAST(market_value_mean AS DOUBLE) IS NOT NULL AND TRY_CAST(market_value_std AS DOUBLE) IS NOT NULL
), latest AS (
  SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY vin ORDER BY seq DESC) = 1
)
SELECT row_number() OVER (ORDER BY seq) + (SELECT coalesce(max(id), 0) FROM valuations) AS id,
  vin, market_value_mean, market_value_std, count, count_over_days
FROM latest
