-- Rows, nulls and orphans of each id column that the jobs follow.
WITH checks(table_name, column_name, n_rows, n_given, n_found) AS (
    SELECT 'leads', 'global_user_id', count(*), count(global_user_id),
           count(*) FILTER (global_user_id IN (SELECT global_user_id FROM users)) FROM leads
    UNION ALL
    SELECT 'wishes', 'global_user_id', count(*), count(global_user_id),
           count(*) FILTER (global_user_id IN (SELECT global_user_id FROM users)) FROM wishes
    UNION ALL
    SELECT 'interests', 'base_user_id', count(*), count(base_user_id),
           count(*) FILTER (base_user_id IN (SELECT base_user_id FROM users)) FROM interests
    UNION ALL
    SELECT 'course_orders', 'base_user_id', count(*), count(base_user_id),
           count(*) FILTER (base_user_id IN (SELECT base_user_id FROM users)) FROM course_orders
    UNION ALL
    SELECT 'interests', 'canonical_course_id', count(*), count(canonical_course_id),
           count(*) FILTER (canonical_course_id IN (SELECT id FROM canonical_courses)) FROM interests
    UNION ALL
    SELECT 'wishes', 'canonical_course_id', count(*), count(canonical_course_id),
           count(*) FILTER (canonical_course_id IN (SELECT id FROM canonical_courses)) FROM wishes
    UNION ALL
    SELECT 'courses', 'canonical_course_id', count(*), count(canonical_course_id),
           count(*) FILTER (canonical_course_id IN (SELECT id FROM canonical_courses)) FROM courses
    UNION ALL
    SELECT 'wishes', 'city_id', count(*), count(city_id),
           count(*) FILTER (city_id IN (SELECT id FROM cities)) FROM wishes
    UNION ALL
    SELECT 'line_items', 'order_id', count(*), count(order_id),
           count(*) FILTER (order_id IN (SELECT id FROM course_orders)) FROM line_items
    UNION ALL
    SELECT 'line_items', 'offer_id', count(*), count(offer_id),
           count(*) FILTER (offer_id IN (SELECT id FROM offers)) FROM line_items
    UNION ALL
    SELECT 'offers', 'course_id', count(*), count(course_id),
           count(*) FILTER (course_id IN (SELECT id FROM courses)) FROM offers
    UNION ALL
    SELECT 'courses', 'campus_id', count(*), count(campus_id),
           count(*) FILTER (campus_id IN (SELECT id FROM campuses)) FROM courses
)
SELECT table_name, column_name, n_rows, n_rows - n_given AS n_null, n_given - n_found AS n_orphan FROM checks
