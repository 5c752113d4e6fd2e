-- Sold auctions below the newest market value of their vehicle.
WITH auctions AS (
    SELECT * FROM listings WHERE id IN (SELECT min(id) FROM listings GROUP BY url)
), valued AS (
    SELECT vin, arg_max(CAST(market_value_mean AS DOUBLE), id) AS market_value
    FROM valuations
    WHERE vin <> 'None' AND regexp_full_match(market_value_mean, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    GROUP BY vin
), sales AS (
    SELECT id, vin, TRY_CAST(price AS DOUBLE) AS price FROM auctions WHERE sold_type = 'Sold For'
)
SELECT id, vin, price, market_value, market_value - price AS discount, (market_value - price) / market_value AS discount_share
FROM sales JOIN valued USING (vin)
WHERE price > 0 AND market_value > price
