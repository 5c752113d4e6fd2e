-- The first five consecutive digits anywhere in the details of each fetched page.
SELECT fetch_id, nullif(regexp_extract(any_value(details), '[0-9]{5}'), '') AS location
FROM listing_fragments GROUP BY fetch_id
