-- Auctions and exact median sale prices by make and month.
WITH auctions AS (
    SELECT nullif(make, 'None') AS make,
           CAST(date_trunc('month', TRY_CAST(try_strptime(date, '%m-%d-%Y') AS DATE)) AS DATE) AS month,
           coalesce(sold_type = 'Sold For', false) AS sold,
           TRY_CAST(price AS DOUBLE) AS price
    FROM listings WHERE id IN (SELECT min(id) FROM listings GROUP BY url)
)
SELECT make, month, count(*) AS auctions, count(*) FILTER (sold) AS sold,
       count(*) FILTER (sold) / count(*) AS sold_share,
       quantile_cont(price, 0.5) FILTER (sold) AS median_price
FROM auctions WHERE month IS NOT NULL GROUP BY make, month
