-- Listings and valuations behind each vehicle's training row.
WITH l AS (SELECT vin, count(*) AS num_listings, min(id) AS id FROM listings GROUP BY vin),
v AS (SELECT vin, count(*) AS num_valuations, min(id) AS valuation_id FROM valuations GROUP BY vin)
SELECT vin, num_listings, num_valuations, id, valuation_id, id IN (SELECT id FROM ({training_set_with_market}
)) AS kept
FROM l JOIN v USING (vin)
