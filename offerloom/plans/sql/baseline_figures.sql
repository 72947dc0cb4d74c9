-- The rows of the baseline's tables, in all and of the kinds that are watched.
-- uses: user_contacts, cheapest_offers, top_copurchased, baseline_run
UNPIVOT (
    SELECT 'user_contacts' AS table_name, count(*) AS n_rows,
           count(*) FILTER (channel = 'whatsapp') AS n_whatsapp, count(*) FILTER (channel = 'email') AS n_email
    FROM user_contacts
    UNION ALL BY NAME
    SELECT 'cheapest_offers' AS table_name, count(*) AS n_rows, count(*) FILTER (offered_price IS NULL) AS n_unpriced,
           count(*) FILTER (canonical_course_id IS NULL) AS n_unknown_course
    FROM cheapest_offers
    UNION ALL BY NAME
    SELECT 'top_copurchased' AS table_name, count(*) AS n_rows, count(*) FILTER (qtd = 1) AS n_single_purchase,
           count(*) FILTER (searched = buy) AS n_same_course
    FROM top_copurchased
    UNION ALL BY NAME
    SELECT 'published' AS table_name, count(*) AS n_rows, count(*) FILTER (prob = 0.01) AS n_default_prob,
           count(*) FILTER (channel = 'whatsapp') AS n_whatsapp
    FROM baseline_run
) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME figure VALUE value
