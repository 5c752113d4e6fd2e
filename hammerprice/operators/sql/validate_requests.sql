-- Every (request, field, problem) of the request bodies, with 2026-12-31 as today: missing required fields,
-- mileage that is not a number or is negative, years outside 1980 to this year, categories no listing has,
-- and bodies that are not JSON objects.
WITH objects AS (
  SELECT request_id, body FROM request_bodies
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
requests AS (
  SELECT request_id,
    body->>'$.make' AS make,
    body->>'$.model' AS model,
    body->>'$.mileage' AS mileage,
    body->>'$.title_status' AS title_status,
    body->>'$.engine' AS engine,
    body->>'$.drivetrain' AS drivetrain,
    body->>'$.transmission' AS transmission,
    body->>'$.body_style' AS body_style,
    body->>'$.y_n_reserve' AS y_n_reserve,
    CASE WHEN json_type(body, '$.year') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(body->>'$.year' AS DOUBLE)
         WHEN json_type(body, '$.year') = 'VARCHAR' AND regexp_full_match(body->>'$.year', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           THEN CAST(body->>'$.year' AS DOUBLE) END AS year
  FROM objects
),
prepared AS (
  SELECT *,
    CASE WHEN mileage = '' THEN 0.0
         WHEN regexp_full_match(mileage, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(mileage AS DOUBLE) END AS mileage_number
  FROM requests
)
SELECT request_id, field, problem FROM (
  SELECT request_id, 'make' AS field, 'missing' AS problem FROM prepared WHERE make IS NULL
  UNION ALL SELECT request_id, 'model' AS field, 'missing' AS problem FROM prepared WHERE model IS NULL
  UNION ALL SELECT request_id, 'mileage' AS field, 'missing' AS problem FROM prepared WHERE mileage IS NULL
  UNION ALL SELECT request_id, 'title_status' AS field, 'missing' AS problem FROM prepared WHERE title_status IS NULL
  UNION ALL SELECT request_id, 'engine' AS field, 'missing' AS problem FROM prepared WHERE engine IS NULL
  UNION ALL SELECT request_id, 'drivetrain' AS field, 'missing' AS problem FROM prepared WHERE drivetrain IS NULL
  UNION ALL SELECT request_id, 'transmission' AS field, 'missing' AS problem FROM prepared WHERE transmission IS NULL
  UNION ALL SELECT request_id, 'body_style' AS field, 'missing' AS problem FROM prepared WHERE body_style IS NULL
  UNION ALL SELECT request_id, 'y_n_reserve' AS field, 'missing' AS problem FROM prepared WHERE y_n_reserve IS NULL
  UNION ALL SELECT request_id, 'year' AS field, 'missing' AS problem FROM prepared WHERE year IS NULL
  UNION ALL SELECT request_id, 'mileage' AS field, 'not_number' AS problem FROM prepared
    WHERE mileage IS NOT NULL AND mileage_number IS NULL
  UNION ALL SELECT request_id, 'mileage' AS field, 'negative' AS problem FROM prepared WHERE mileage_number < 0
  UNION ALL SELECT request_id, 'year' AS field, 'out_of_range' AS problem FROM prepared
    WHERE year < 1980 OR year > 2026
  UNION ALL SELECT request_id, 'make' AS field, 'unseen' AS problem FROM prepared
    WHERE make IS NOT NULL AND make NOT IN (SELECT make FROM listings WHERE make IS NOT NULL)
  UNION ALL SELECT request_id, 'model' AS field, 'unseen' AS problem FROM prepared
    WHERE model IS NOT NULL AND model NOT IN (SELECT model FROM listings WHERE model IS NOT NULL)
  UNION ALL SELECT request_id, 'engine' AS field, 'unseen' AS problem FROM prepared
    WHERE engine IS NOT NULL AND engine NOT IN (SELECT engine FROM listings WHERE engine IS NOT NULL)
  UNION ALL SELECT request_id, 'title_status' AS field, 'unseen' AS problem FROM prepared
    WHERE title_status IS NOT NULL AND title_status NOT IN (SELECT title_status FROM listings WHERE title_status IS NOT NULL)
  UNION ALL SELECT request_id, 'drivetrain' AS field, 'unseen' AS problem FROM prepared
    WHERE drivetrain IS NOT NULL AND drivetrain NOT IN (SELECT drivetrain FROM listings WHERE drivetrain IS NOT NULL)
  UNION ALL SELECT request_id, 'transmission' AS field, 'unseen' AS problem FROM prepared
    WHERE transmission IS NOT NULL AND transmission NOT IN (SELECT transmission FROM listings WHERE transmission IS NOT NULL)
  UNION ALL SELECT request_id, 'body_style' AS field, 'unseen' AS problem FROM prepared
    WHERE body_style IS NOT NULL AND body_style NOT IN (SELECT body_style FROM listings WHERE body_style IS NOT NULL)
  UNION ALL SELECT request_id, 'y_n_reserve' AS field, 'unseen' AS problem FROM prepared
    WHERE y_n_reserve IS NOT NULL AND y_n_reserve NOT IN (SELECT y_n_reserve FROM listings WHERE y_n_reserve IS NOT NULL)
  UNION ALL SELECT request_id, '' AS field, 'bad_json' AS problem FROM request_bodies
    WHERE NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
