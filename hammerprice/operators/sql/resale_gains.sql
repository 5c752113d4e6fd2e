-- Each sale of a vehicle next to the sale just before it.
WITH auctions AS (
  SELECT * FROM listings WHERE id IN (SELECT min(id) FROM listings GROUP BY url)
), sales AS (
  SELECT id, vin, TRY_CAST(price AS DOUBLE) AS price,
    CASE WHEN regexp_full_match(mileage, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(mileage AS DOUBLE) END AS mileage,
    CAST(try_strptime(date, '%m-%d-%Y') AS DATE) AS date
  FROM auctions
  WHERE sold_type = 'Sold For' AND vin NOT IN ('', 'None') AND regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
), paired AS (
  SELECT *, lag(id) OVER w AS previous_id, lag(price) OVER w AS p, lag(mileage) OVER w AS m, lag(date) OVER w AS d
  FROM sales WHERE price > 0 AND date IS NOT NULL WINDOW w AS (PARTITION BY vin ORDER BY date, id)
)
SELECT id, previous_id, vin, CAST(date - d AS INTEGER) AS days, price, price - p AS gain, (price - p) / p AS gain_share, mileage - m AS miles
FROM paired WHERE previous_id IS NOT NULL
