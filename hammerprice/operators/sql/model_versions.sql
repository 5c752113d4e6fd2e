-- Distinct version labels.
SELECT DISTINCT path FROM model_scores
