WITH latest AS (
  SELECT url, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM listing_fragments GROUP BY url
), parsed AS (
  SELECT latest.url, nullif(location, '') AS location, nullif(exterior_color, '') AS exterior_color, nullif(interior_color, '') AS interior_color
  FROM latest JOIN ({parse_listings}
  ) p USING (fetch_id)
)
SELECT l.* REPLACE (
  coalesce(p.location, l.location) AS location, coalesce(p.exterior_color, l.exterior_color) AS exterior_color,
  coalesce(p.interior_color, l.interior_color) AS interior_color)
FROM listings l JOIN parsed p ON l.url = p.url
WHERE coalesce(p.location, l.location) IS DISTINCT FROM l.location
  OR coalesce(p.exterior_color, l.exterior_color) IS DISTINCT FROM l.exterior_color
  OR coalesce(p.interior_color, l.interior_color) IS DISTINCT FROM l.interior_color
