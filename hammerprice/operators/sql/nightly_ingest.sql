-- Listings appended by the nightly run of the newest crawl: its new URLs up to the first page with nothing new,
-- each parsed from its latest fetch (highest fetched_at, then fetch_id) when that fetch has all five fragments,
-- numbered after the stored maximum id in URL byte order.
WITH urls AS (
  SELECT page_id, crawl_id, page_number, CAST(generate_subscripts(q, 1) AS INTEGER) AS position,
    'https://bids.example.test' || unnest(q) AS url
  FROM (
    SELECT page_id, crawl_id, page_number,
      regexp_extract_all(array_to_string(list_filter(string_split(html, ' '), lambda x: contains(x, 'href=')), ''), '"([^"]*)"', 1) AS q
    FROM index_pages
  )
),
new_urls AS (SELECT * FROM urls WHERE url NOT IN (SELECT url FROM listings WHERE url IS NOT NULL)),
stops AS (
  SELECT p.crawl_id, min(p.page_number) AS stop FROM index_pages p
  WHERE p.page_id NOT IN (SELECT page_id FROM new_urls) GROUP BY p.crawl_id
),
kept AS (
  SELECT n.* FROM new_urls n LEFT JOIN stops s ON n.crawl_id = s.crawl_id
  WHERE s.stop IS NULL OR n.page_number < s.stop
),
firsts AS (SELECT crawl_id, url, min(page_number) AS page_number FROM kept GROUP BY crawl_id, url),
candidates AS (SELECT url FROM firsts WHERE crawl_id = (SELECT max(crawl_id) FROM index_pages)),
latest AS (
  SELECT f.* FROM (SELECT DISTINCT * FROM listing_fragments) f JOIN candidates c ON f.url = c.url
  QUALIFY row_number() OVER (PARTITION BY f.url ORDER BY f.fetched_at DESC, f.fetch_id DESC) = 1
),
fetches AS (
  SELECT * FROM latest
  WHERE details IS NOT NULL AND price_html IS NOT NULL AND notes_html IS NOT NULL AND title_html IS NOT NULL
    AND date_text IS NOT NULL
),
f AS (
  SELECT *,
    (CASE WHEN regexp_matches(details, 'Make([^\n]*?)</dd><dt>') THEN regexp_extract(details, 'Make([^\n]*?)</dd><dt>', 1) END) AS f_make, (CASE WHEN regexp_matches(details, 'Model([^\n]*?)</dd><dt>') THEN regexp_extract(details, 'Model([^\n]*?)</dd><dt>', 1) END) AS f_model, (CASE WHEN regexp_matches(details, 'Mileage([^\n]*?)</dd><dt>') THEN regexp_extract(details, 'Mileage([^\n]*?)</dd><dt>', 1) END) AS f_mileage, (CASE WHEN regexp_matches(details, 'VIN([^\n]*?)</dd><dt>') THEN regexp_extract(details, 'VIN([^\n]*?)</dd><dt>', 1) END) AS f_vin,
    (CASE WHEN regexp_matches(details, 'Title Status([^\n]*?)</dd><dt>') THEN regexp_extract(details, 'Title Status([^\n]*?)</dd><dt>', 1) END) AS f_title, (CASE WHEN regexp_matches(details, 'Location([^\n]*?)</dd><dt>') THEN regexp_extract(details, 'Location([^\n]*?)</dd><dt>', 1) END) AS f_location, (CASE WHEN regexp_matches(details, 'Engine([^\n]*?)</dd><dt>') THEN regexp_extract(details, 'Engine([^\n]*?)</dd><dt>', 1) END) AS f_engine,
    (CASE WHEN regexp_matches(details, 'Drivetrain([^\n]*?)</dd><dt>') THEN regexp_extract(details, 'Drivetrain([^\n]*?)</dd><dt>', 1) END) AS f_drivetrain, (CASE WHEN regexp_matches(details, 'Transmission([^\n]*?)</dd><dt>') THEN regexp_extract(details, 'Transmission([^\n]*?)</dd><dt>', 1) END) AS f_transmission, (CASE WHEN regexp_matches(details, 'Body Style([^\n]*?)</dd><dt>') THEN regexp_extract(details, 'Body Style([^\n]*?)</dd><dt>', 1) END) AS f_body,
    (CASE WHEN regexp_matches(price_html, 'Sold([^\n]*?)</span></span>') THEN regexp_extract(price_html, 'Sold([^\n]*?)</span></span>', 1) END) AS sold_m, (CASE WHEN regexp_matches(price_html, 'Bid([^\n]*?)</span></span>') THEN regexp_extract(price_html, 'Bid([^\n]*?)</span></span>', 1) END) AS bid_m,
    string_split(date_text, ' ') AS tok
  FROM fetches
),
g AS (
  SELECT *, (CASE WHEN regexp_matches((CASE WHEN strpos(f_make, '">') > 0 THEN substr(f_make, strpos(f_make, '">') + 2) END), '^([^\n]*)</a>') THEN regexp_extract((CASE WHEN strpos(f_make, '">') > 0 THEN substr(f_make, strpos(f_make, '">') + 2) END), '^([^\n]*)</a>', 1) END) AS make_raw,
    regexp_replace(regexp_extract(f_title, '([^>]*)$', 1), '\([^)]*\)', '', 'g') AS title_x,
    regexp_extract(f_engine, '([^>]*)$', 1) AS tail_engine, regexp_extract(f_transmission, '([^>]*)$', 1) AS tail_trans
  FROM f
),
parsed AS (
  SELECT fetch_id, url,
    CASE WHEN make_raw = 'Stewart &amp; Stevenson' THEN 'Stewart and Stevenson' ELSE make_raw END AS make,
    (CASE WHEN regexp_matches((CASE WHEN strpos(f_model, 'href') > 0 THEN substr(f_model, strpos(f_model, 'href') + 4) END), '^[^>]*>([^\n]*?)</a><') THEN regexp_extract((CASE WHEN strpos(f_model, 'href') > 0 THEN substr(f_model, strpos(f_model, 'href') + 4) END), '^[^>]*>([^\n]*?)</a><', 1) END) AS model,
    replace((CASE WHEN regexp_matches(f_mileage, '([0-9]+[,.]?[0-9]+)') THEN regexp_extract(f_mileage, '([0-9]+[,.]?[0-9]+)', 1) END), ',', '') AS mileage,
    regexp_extract(f_vin, '([^>]*)$', 1) AS vin,
    CASE WHEN f_title IS NULL THEN NULL WHEN contains(title_x, 'Salvage') THEN 'Salvage' WHEN contains(title_x, 'Clean') THEN 'Clean' ELSE 'Other' END AS title_status,
    (CASE WHEN regexp_matches(f_location, '([0-9]{5})') THEN regexp_extract(f_location, '([0-9]{5})', 1) END) AS location,
    CASE WHEN f_engine IS NULL THEN NULL ELSE coalesce((CASE WHEN regexp_matches(tail_engine, '([VWI][0-9]{1,2})') THEN regexp_extract(tail_engine, '([VWI][0-9]{1,2})', 1) END), (CASE WHEN regexp_matches(tail_engine, '(Flat-[0-9])') THEN regexp_extract(tail_engine, '(Flat-[0-9])', 1) END),
      CASE WHEN contains(tail_engine, 'Electric') THEN 'Electric' END, 'I' || (CASE WHEN regexp_matches(tail_engine, 'Inline-([0-9])') THEN regexp_extract(tail_engine, 'Inline-([0-9])', 1) END), 'I' || (CASE WHEN regexp_matches(tail_engine, 'Inline\s([0-9])') THEN regexp_extract(tail_engine, 'Inline\s([0-9])', 1) END),
      CASE WHEN contains(tail_engine, 'Single Motor') THEN 'Single Motor' END, CASE WHEN contains(tail_engine, 'Dual Motor') THEN 'Dual Motor' END,
      CASE WHEN contains(tail_engine, 'Triple Motor') THEN 'Triple Motor' END, CASE WHEN contains(tail_engine, 'Rotary') THEN 'Rotary' END, 'Other') END AS engine,
    regexp_extract(f_drivetrain, '([^>]*)$', 1) AS drivetrain,
    CASE WHEN f_transmission IS NULL THEN NULL WHEN contains(tail_trans, 'Automatic') THEN 'Automatic' WHEN contains(tail_trans, 'Manual') THEN 'Manual' ELSE 'Other' END AS transmission,
    regexp_extract(f_body, '([^>]*)$', 1) AS body_style,
    regexp_replace(regexp_extract((CASE WHEN regexp_matches(details, 'Exterior Color([^\n]*?)</dd>') THEN regexp_extract(details, 'Exterior Color([^\n]*?)</dd>', 1) END), '([^>]*)$', 1), '^\s+|\s+$', '', 'g') AS exterior_color,
    regexp_replace(regexp_extract((CASE WHEN regexp_matches(details, 'Interior Color([^\n]*?)</dd>') THEN regexp_extract(details, 'Interior Color([^\n]*?)</dd>', 1) END), '([^>]*)$', 1), '^\s+|\s+$', '', 'g') AS interior_color,
    regexp_replace(regexp_extract(coalesce(sold_m, bid_m), '([^>]*)$', 1), '[^0-9]', '', 'g') AS price,
    CASE WHEN sold_m IS NOT NULL THEN 'Sold For' WHEN bid_m IS NOT NULL THEN 'Bid To' END AS sold_type,
    regexp_extract((CASE WHEN regexp_matches(price_html, 'Bids([^\n]*?)</span></li>') THEN regexp_extract(price_html, 'Bids([^\n]*?)</span></li>', 1) END), '([^>]*)$', 1) AS num_bids,
    CASE WHEN notes_html IS NULL THEN NULL WHEN contains(notes_html, 'no reserve') THEN 'No Reserve' ELSE 'Reserve' END AS y_n_reserve,
    (CASE WHEN regexp_matches(title_html, '([0-9]{4})') THEN regexp_extract(title_html, '([0-9]{4})', 1) END) AS year,
    (CASE tok[1] WHEN 'Jan' THEN '1' WHEN 'Feb' THEN '2' WHEN 'Mar' THEN '3' WHEN 'Apr' THEN '4' WHEN 'May' THEN '5' WHEN 'Jun' THEN '6' WHEN 'Jul' THEN '7' WHEN 'Aug' THEN '8' WHEN 'Sep' THEN '9' WHEN 'Oct' THEN '10' WHEN 'Nov' THEN '11' WHEN 'Dec' THEN '12' END) || '-' || (CASE WHEN regexp_matches(tok[2], '([0-9]{1,2})') THEN regexp_extract(tok[2], '([0-9]{1,2})', 1) END) || '-' || tok[3] AS date
  FROM g
)
SELECT (SELECT coalesce(max(id), 0) FROM listings) + row_number() OVER (ORDER BY url) AS id,
  make, model, mileage, vin, title_status, location, engine, drivetrain, transmission, body_style, exterior_color, interior_color, price, sold_type, num_bids, y_n_reserve, year, date, url
FROM parsed
