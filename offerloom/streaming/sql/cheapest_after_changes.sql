-- The cheapest offers once all changes have taken effect.
-- uses: cheapest_periods
SELECT id_offer, city, canonical_course_id, offered_price FROM cheapest_periods WHERE valid_to IS NULL
