-- Keys of the with_market feature rows, tagged with the variant.
WITH training AS (
WITH first_per_day AS (
  SELECT date,
    arg_min(open, seq) FILTER (WHERE open IS NOT NULL) AS open,
    arg_min(high, seq) FILTER (WHERE high IS NOT NULL) AS high,
    arg_min(low, seq) FILTER (WHERE low IS NOT NULL) AS low,
    arg_min(close, seq) FILTER (WHERE close IS NOT NULL) AS close,
    arg_min(adj_close, seq) FILTER (WHERE adj_close IS NOT NULL) AS adj_close,
    arg_min(volume, seq) FILTER (WHERE volume IS NOT NULL) AS volume
  FROM market_quotes
  WHERE date BETWEEN DATE '2019-01-01' AND DATE '2026-12-31'
  GROUP BY date
),
days AS (
  SELECT CAST(range AS DATE) AS date FROM range(DATE '2019-01-01', DATE '2027-01-01', INTERVAL 1 DAY)
),
calendar AS (
  SELECT d.date,
    CASE WHEN f.date IS NULL THEN 0.0 ELSE f.open END AS open,
    CASE WHEN f.date IS NULL THEN 0.0 ELSE f.high END AS high,
    CASE WHEN f.date IS NULL THEN 0.0 ELSE f.low END AS low,
    CASE WHEN f.date IS NULL THEN 0.0 ELSE f.close END AS close,
    CASE WHEN f.date IS NULL THEN 0.0 ELSE f.adj_close END AS adj_close,
    CASE WHEN f.date IS NULL THEN CAST(0 AS BIGINT) ELSE f.volume END AS volume
  FROM days d LEFT JOIN first_per_day f ON d.date = f.date
),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY date) AS day_no,
    lead(open, 1) OVER (ORDER BY date) AS open1, lead(volume, 1) OVER (ORDER BY date) AS vol1,
    lead(open, 2) OVER (ORDER BY date) AS open2, lead(volume, 2) OVER (ORDER BY date) AS vol2
  FROM calendar
),
seeded AS (
  SELECT date,
    CASE WHEN seed THEN seed_price ELSE open END AS open,
    CASE WHEN seed THEN seed_price ELSE high END AS high,
    CASE WHEN seed THEN seed_price ELSE low END AS low,
    CASE WHEN seed THEN seed_price ELSE close END AS close,
    CASE WHEN seed THEN seed_price ELSE adj_close END AS adj_close,
    CASE WHEN seed THEN seed_volume ELSE volume END AS volume
  FROM (
    SELECT *,
      day_no = 1 AND (adj_close IS NULL OR adj_close = 0) AS seed,
      CASE WHEN open1 IS NOT NULL AND open1 <> 0 THEN open1 ELSE open2 END AS seed_price,
      CASE WHEN open1 IS NOT NULL AND open1 <> 0 THEN vol1 ELSE vol2 END AS seed_volume
    FROM ordered
  )
),
marked AS (
  SELECT *, (row_number() OVER (ORDER BY date) = 1) OR NOT (adj_close IS NULL OR adj_close = 0) AS is_real
  FROM seeded
),
carried AS (
  SELECT *, last_value(CASE WHEN is_real THEN {'p': adj_close, 'v': volume} END IGNORE NULLS)
    OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_real
  FROM marked
),
daily AS (
  SELECT date,
    CASE WHEN is_real THEN open ELSE last_real.p END AS open,
    CASE WHEN is_real THEN high ELSE last_real.p END AS high,
    CASE WHEN is_real THEN low ELSE last_real.p END AS low,
    CASE WHEN is_real THEN close ELSE last_real.p END AS close,
    CASE WHEN is_real THEN adj_close ELSE last_real.p END AS adj_close,
    CASE WHEN is_real THEN volume ELSE last_real.v END AS volume
  FROM carried
),
pairs AS (
  SELECT l.*, v.id AS valuation_id, v.market_value_mean, v.market_value_std, v.count_over_days,
    row_number() OVER (PARTITION BY l.vin ORDER BY l.id, v.id) AS rn
  FROM listings l JOIN valuations v ON l.vin = v.vin
),
picked AS (
  SELECT p.*, d.adj_close FROM pairs p
  LEFT JOIN daily d ON d.date = CASE WHEN regexp_matches(p.date, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(p.date, '%m-%d-%Y') AS DATE) END
  WHERE p.rn = 1
),
cleaned AS (SELECT id, nullif(make, 'None') AS make, nullif(model, 'None') AS model, nullif(engine, 'None') AS engine, nullif(title_status, 'None') AS title_status, nullif(drivetrain, 'None') AS drivetrain, nullif(transmission, 'None') AS transmission, nullif(body_style, 'None') AS body_style, nullif(y_n_reserve, 'None') AS y_n_reserve, nullif(mileage, 'None') AS mileage, nullif(year, 'None') AS year, nullif(market_value_mean, 'None') AS market_value_mean, nullif(market_value_std, 'None') AS market_value_std, nullif(count_over_days, 'None') AS count_over_days, nullif(price, 'None') AS price, adj_close FROM picked),
complete AS (SELECT * FROM cleaned WHERE make IS NOT NULL AND model IS NOT NULL AND engine IS NOT NULL AND title_status IS NOT NULL AND drivetrain IS NOT NULL AND transmission IS NOT NULL AND body_style IS NOT NULL AND y_n_reserve IS NOT NULL AND mileage IS NOT NULL AND year IS NOT NULL AND market_value_mean IS NOT NULL AND market_value_std IS NOT NULL AND count_over_days IS NOT NULL AND price IS NOT NULL AND adj_close IS NOT NULL),
typed AS (SELECT id, make, model, engine, title_status, drivetrain, transmission, body_style, y_n_reserve, TRY_CAST(mileage AS DOUBLE) AS mileage, TRY_CAST(year AS DOUBLE) AS year, TRY_CAST(market_value_mean AS DOUBLE) AS market_value_mean, TRY_CAST(market_value_std AS DOUBLE) AS market_value_std, TRY_CAST(count_over_days AS DOUBLE) AS count_over_days, TRY_CAST(price AS DOUBLE) AS price, adj_close FROM complete)
SELECT id, make, model, engine, title_status, drivetrain, transmission, body_style, y_n_reserve, mileage, year, market_value_mean, market_value_std, count_over_days, adj_close, price FROM typed WHERE mileage IS NOT NULL AND year IS NOT NULL AND market_value_mean IS NOT NULL AND market_value_std IS NOT NULL AND count_over_days IS NOT NULL AND price IS NOT NULL
)
SELECT id, 'with_market' AS variant FROM training
