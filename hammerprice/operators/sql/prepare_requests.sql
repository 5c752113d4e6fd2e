-- Prepared mileage and VIN of each request whose body is a JSON object:
-- blank mileage is 0, other mileage must read as a decimal number; a blank VIN is no VIN.
WITH objects AS (
  SELECT request_id, body FROM request_bodies WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
fields AS (
  SELECT request_id, body->>'$.mileage' AS mileage_text, body->>'$.vin' AS vin_text FROM objects
)
SELECT request_id,
  CASE WHEN mileage_text = '' THEN 0.0
       WHEN regexp_full_match(mileage_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(mileage_text AS DOUBLE)
  END AS mileage,
  CASE WHEN regexp_replace(vin_text, '\s', '', 'g') <> '' THEN vin_text END AS vin,
  coalesce(regexp_replace(vin_text, '\s', '', 'g') <> '', false) AS has_vin
FROM fields
