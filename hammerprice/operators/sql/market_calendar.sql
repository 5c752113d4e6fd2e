-- Every day of 2019-01-01..2026-12-31; zeros on days without a quote.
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
)
SELECT date, open, high, low, close, adj_close, volume FROM calendar
