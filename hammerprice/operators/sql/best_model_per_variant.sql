-- Per environment, the lowest numeric score; ties to the lowest id; non-numbers rank last.
WITH s AS (
  SELECT *, CASE WHEN isnan(TRY_CAST(test_score AS DOUBLE)) THEN NULL ELSE TRY_CAST(test_score AS DOUBLE) END AS score
  FROM model_scores
)
SELECT environment, id, path, score FROM (
  SELECT *, row_number() OVER (PARTITION BY environment ORDER BY score ASC NULLS LAST, id) AS rn FROM s
) WHERE rn = 1
