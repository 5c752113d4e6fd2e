-- Stored listings as a typed table.
SELECT id, make, model,
  CASE WHEN regexp_matches(mileage, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(mileage AS DOUBLE) END AS mileage,
  vin, title_status, location, engine, drivetrain, transmission, body_style, exterior_color, interior_color,
  CASE WHEN regexp_matches(price, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(price AS DOUBLE) END AS price,
  sold_type,
  CASE WHEN regexp_matches(num_bids, '^[+-]?[0-9]+$') THEN TRY_CAST(num_bids AS INTEGER) END AS num_bids,
  y_n_reserve,
  CASE WHEN regexp_matches(year, '^[+-]?[0-9]+$') THEN TRY_CAST(year AS INTEGER) END AS year,
  CASE WHEN regexp_matches(date, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(date, '%m-%d-%Y') AS DATE) END AS date,
  url
FROM listings
