-- Every request against every sale of its make and model, the ten nearest kept.
WITH auctions AS (
  SELECT * FROM listings WHERE id IN (SELECT min(id) FROM listings GROUP BY url)
), sales AS (
  SELECT id, make, model, CAST(price AS DOUBLE) AS price, CAST(year AS DOUBLE) AS year, CAST(mileage AS DOUBLE) AS mileage FROM auctions
  WHERE sold_type = 'Sold For' AND make <> 'None' AND model <> 'None' AND regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(year, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_full_match(mileage, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
), gaps AS (
  SELECT r.request_id, s.id, s.price, abs(s.year - r.year) AS year_gap, abs(s.mileage - p.mileage) AS mileage_gap
  FROM ({load_requests}
  ) r JOIN ({prepare_requests}
  ) p USING (request_id) JOIN sales s ON r.make = s.make AND r.model = s.model
  WHERE r.year IS NOT NULL AND p.mileage IS NOT NULL AND s.price > 0
), ranked AS (
  SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY year_gap, mileage_gap, id DESC) AS INTEGER) AS rank,
    id, price, year_gap, mileage_gap
  FROM gaps
)
SELECT * FROM ranked WHERE rank <= 10
