-- Slot of each row's category among the byte-ordered categories of each one-hot feature.
WITH training AS (
WITH picked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vin ORDER BY id) AS rn FROM listings) WHERE rn = 1
),
cleaned AS (SELECT id, nullif(make, 'None') AS make, nullif(model, 'None') AS model, nullif(engine, 'None') AS engine, nullif(title_status, 'None') AS title_status, nullif(drivetrain, 'None') AS drivetrain, nullif(transmission, 'None') AS transmission, nullif(body_style, 'None') AS body_style, nullif(y_n_reserve, 'None') AS y_n_reserve, nullif(mileage, 'None') AS mileage, nullif(year, 'None') AS year, nullif(price, 'None') AS price FROM picked),
complete AS (SELECT * FROM cleaned WHERE make IS NOT NULL AND model IS NOT NULL AND engine IS NOT NULL AND title_status IS NOT NULL AND drivetrain IS NOT NULL AND transmission IS NOT NULL AND body_style IS NOT NULL AND y_n_reserve IS NOT NULL AND mileage IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL),
typed AS (SELECT id, make, model, engine, title_status, drivetrain, transmission, body_style, y_n_reserve, TRY_CAST(mileage AS DOUBLE) AS mileage, TRY_CAST(year AS DOUBLE) AS year, TRY_CAST(price AS DOUBLE) AS price FROM complete)
SELECT id, make, model, engine, title_status, drivetrain, transmission, body_style, y_n_reserve, mileage, year, price FROM typed WHERE mileage IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL
),
long AS (
  SELECT id, 'make' AS feature, make AS category FROM training
  UNION ALL SELECT id, 'y_n_reserve' AS feature, y_n_reserve AS category FROM training
  UNION ALL SELECT id, 'body_style' AS feature, body_style AS category FROM training
  UNION ALL SELECT id, 'drivetrain' AS feature, drivetrain AS category FROM training
  UNION ALL SELECT id, 'title_status' AS feature, title_status AS category FROM training
  UNION ALL SELECT id, 'transmission' AS feature, transmission AS category FROM training
),
categories AS (SELECT DISTINCT feature, category FROM long),
slots AS (
  SELECT feature, category,
    CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INTEGER) AS slot,
    CAST(count(*) OVER (PARTITION BY feature) AS INTEGER) AS width
  FROM categories
)
SELECT id, feature, category, slot, width FROM long JOIN slots USING (feature, category)
