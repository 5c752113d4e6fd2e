-- Sorted distinct values of each categorical field, NULL last.
WITH v AS (
  SELECT DISTINCT 'make' AS facet, make AS value FROM listings
  UNION ALL SELECT DISTINCT 'model' AS facet, model AS value FROM listings
  UNION ALL SELECT DISTINCT 'engine' AS facet, engine AS value FROM listings
  UNION ALL SELECT DISTINCT 'title_status' AS facet, title_status AS value FROM listings
  UNION ALL SELECT DISTINCT 'drivetrain' AS facet, drivetrain AS value FROM listings
  UNION ALL SELECT DISTINCT 'transmission' AS facet, transmission AS value FROM listings
  UNION ALL SELECT DISTINCT 'body_style' AS facet, body_style AS value FROM listings
  UNION ALL SELECT DISTINCT 'y_n_reserve' AS facet, y_n_reserve AS value FROM listings
)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value ASC NULLS LAST) AS INTEGER) AS position
FROM v
