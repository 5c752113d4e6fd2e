SELECT p.* REPLACE (
  CAST(NULL AS VARCHAR) AS exterior_color, CAST(NULL AS VARCHAR) AS interior_color, l.location AS location)
FROM ({parse_listings}
) p JOIN (
  SELECT fetch_id, nullif(regexp_extract(any_value(details), '[0-9]{5}'), '') AS location FROM listing_fragments GROUP BY fetch_id
) l USING (fetch_id)
