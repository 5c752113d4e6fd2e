-- Smoothed mean price per model and per engine over the without_market training rows.
-- w = 1 / (1 + exp(-(n - k) / f)) with k = 20 and f = 10; encoded = w * category mean + (1 - w) * global mean.
WITH training AS (
WITH picked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vin ORDER BY id) AS rn FROM listings) WHERE rn = 1
),
cleaned AS (SELECT id, nullif(make, 'None') AS make, nullif(model, 'None') AS model, nullif(engine, 'None') AS engine, nullif(title_status, 'None') AS title_status, nullif(drivetrain, 'None') AS drivetrain, nullif(transmission, 'None') AS transmission, nullif(body_style, 'None') AS body_style, nullif(y_n_reserve, 'None') AS y_n_reserve, nullif(mileage, 'None') AS mileage, nullif(year, 'None') AS year, nullif(price, 'None') AS price FROM picked),
complete AS (SELECT * FROM cleaned WHERE make IS NOT NULL AND model IS NOT NULL AND engine IS NOT NULL AND title_status IS NOT NULL AND drivetrain IS NOT NULL AND transmission IS NOT NULL AND body_style IS NOT NULL AND y_n_reserve IS NOT NULL AND mileage IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL),
typed AS (SELECT id, make, model, engine, title_status, drivetrain, transmission, body_style, y_n_reserve, TRY_CAST(mileage AS DOUBLE) AS mileage, TRY_CAST(year AS DOUBLE) AS year, TRY_CAST(price AS DOUBLE) AS price FROM complete)
SELECT id, make, model, engine, title_status, drivetrain, transmission, body_style, y_n_reserve, mileage, year, price FROM typed WHERE mileage IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL
),
overall AS (SELECT avg(price) AS g FROM training),
stats AS (
  SELECT 'model' AS feature, model AS category, count(*) AS n, avg(price) AS mean FROM training GROUP BY model
  UNION ALL
  SELECT 'engine' AS feature, engine AS category, count(*) AS n, avg(price) AS mean FROM training GROUP BY engine
),
weighted AS (SELECT feature, category, n, mean, g, 1.0 / (1.0 + exp(-(n - 20.0) / 10.0)) AS w FROM stats, overall)
SELECT feature, category, CAST(n AS BIGINT) AS n, w * mean + (1 - w) * g AS encoded FROM weighted
