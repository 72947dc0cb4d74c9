-- The serving table after a baseline run has replaced its earlier ones.
-- uses: baseline_run
SELECT * FROM past_recommendations WHERE model_version != '0.0'
UNION ALL BY NAME
SELECT * FROM baseline_run
