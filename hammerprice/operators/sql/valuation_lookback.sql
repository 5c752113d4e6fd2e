-- Lookup parameters of listings with a VIN and a valid sale date; at least 90 days.
SELECT id, vin, mileage, CAST(greatest(90, date_diff('day', d, DATE '2026-12-31')) AS INTEGER) AS num_days
FROM (SELECT *, CASE WHEN regexp_matches(date, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(date, '%m-%d-%Y') AS DATE) END AS d FROM listings)
WHERE vin IS NOT NULL AND d IS NOT NULL
