-- Per date, each column from the lowest seq where it is not NULL.
WITH first_per_day AS (
  SELECT date,
    arg_min(open, seq) FILTER (WHERE open IS NOT NULL) AS open,
    arg_min(high, seq) FILTER (WHERE high IS NOT NULL) AS high,
    arg_min(low, seq) FILTER (WHERE low IS NOT NULL) AS low,
    arg_min(close, seq) FILTER (WHERE close IS NOT NULL) AS close,
    arg_min(adj_close, seq) FILTER (WHERE adj_close IS NOT NULL) AS adj_close,
    arg_min(volume, seq) FILTER (WHERE volume IS NOT NULL) AS volume
  FROM market_quotes
  GROUP BY date
)
SELECT date, open, high, low, close, adj_close, volume FROM first_per_day
