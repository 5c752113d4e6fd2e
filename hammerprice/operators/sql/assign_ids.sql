-- New URLs of the newest crawl numbered after the stored maximum id, in URL byte order.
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
firsts AS (SELECT crawl_id, url, min(page_number) AS page_number FROM kept GROUP BY crawl_id, url)
SELECT url, (SELECT coalesce(max(id), 0) FROM listings) + row_number() OVER (ORDER BY url) AS id
FROM firsts WHERE crawl_id = (SELECT max(crawl_id) FROM index_pages)
