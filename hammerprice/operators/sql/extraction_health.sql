-- Pages of each month that lack a field.
WITH fetched AS (
  SELECT DISTINCT fetch_id, CAST(date_trunc('month', fetched_at) AS DATE) AS month FROM listing_fragments
), fields AS (
  SELECT month, fetch_id, p.* EXCLUDE (fetch_id, url) FROM fetched JOIN ({parse_listings}
  ) p USING (fetch_id)
), long AS (
  UNPIVOT (SELECT month, coalesce(COLUMNS(* EXCLUDE (month, fetch_id)), '') FROM fields) ON COLUMNS(* EXCLUDE (month)) INTO NAME field VALUE value
), counted AS (
  SELECT month, field, count(*) AS pages, count(*) FILTER (value = '') AS missing FROM long GROUP BY ALL
)
SELECT month, field, pages, missing, missing / pages AS missing_share,
  missing / pages - lag(missing / pages) OVER (PARTITION BY field ORDER BY month) AS change
FROM counted
