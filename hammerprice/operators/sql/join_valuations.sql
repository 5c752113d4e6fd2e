-- Every (listing, valuation) pair of the same VIN.
SELECT l.id, v.id AS valuation_id, l.vin, v.market_value_mean, v.market_value_std, v.count, v.count_over_days
FROM listings l JOIN valuations v ON l.vin = v.vin
