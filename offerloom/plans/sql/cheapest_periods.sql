-- The cheapest offers at every moment at which their market changes, with adjacent moments at one price merged.
WITH placed AS (
    SELECT DISTINCT offers.id AS id_offer, cities.name AS city, canonical_course_id
    FROM offers
    JOIN courses ON courses.id = offers.course_id
    JOIN campuses ON campuses.id = courses.campus_id
    JOIN cities ON cities.name = campuses.city AND cities.state = campuses.state
), states AS (
    SELECT * FROM placed JOIN (
        SELECT id AS id_offer, TIMESTAMPTZ '-infinity' AS since, 0 AS change_id, offered_price,
               enabled AND visible AND NOT restricted AS active
        FROM offers
        UNION ALL
        SELECT offer_id, changed_at, id, offered_price, enabled AND visible AND NOT restricted
        FROM offer_changes WHERE changed_at IS NOT NULL
    ) USING (id_offer)
), moments AS (
    SELECT *, row_number() OVER market AS tick, lead(moment) OVER market AS next_moment
    FROM (SELECT DISTINCT city, canonical_course_id, since AS moment FROM states)
    WINDOW market AS (PARTITION BY city, canonical_course_id ORDER BY moment)
), standing AS (
    SELECT m.*, id_offer, offered_price, active
    FROM moments m
    JOIN states s ON s.city = m.city AND s.canonical_course_id IS NOT DISTINCT FROM m.canonical_course_id
    WHERE since <= moment
    QUALIFY row_number() OVER (PARTITION BY id_offer, tick ORDER BY since DESC, change_id DESC) = 1
), leading_offers AS (
    SELECT * FROM standing WHERE active
    QUALIFY rank() OVER (PARTITION BY city, canonical_course_id, tick ORDER BY offered_price NULLS LAST) = 1
), stretches AS (
    SELECT *, tick - row_number() OVER (PARTITION BY id_offer, offered_price ORDER BY tick) AS stretch
    FROM leading_offers
)
SELECT id_offer, city, canonical_course_id, offered_price,
       nullif(min(moment), TIMESTAMPTZ '-infinity') AS valid_from,
       CASE WHEN count(next_moment) = count(*) THEN max(next_moment) END AS valid_to
FROM stretches
GROUP BY id_offer, city, canonical_course_id, offered_price, stretch
