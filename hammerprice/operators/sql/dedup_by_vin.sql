-- Per VIN, the joined pair with the lowest listing id, then the lowest valuation id.
SELECT vin, id, valuation_id FROM (
  SELECT l.vin, l.id, v.id AS valuation_id,
    row_number() OVER (PARTITION BY l.vin ORDER BY l.id, v.id) AS rn
  FROM listings l JOIN valuations v ON l.vin = v.vin
) WHERE rn = 1
