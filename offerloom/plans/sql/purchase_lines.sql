-- Each paid line with its listed course, once per users row of the buyer.
-- uses: paid_orders
SELECT global_user_id, base_user_id, canonical_course_id AS buy, created_at
FROM paid_orders
JOIN users USING (base_user_id)
JOIN line_items USING (order_id)
JOIN offers ON offers.id = offer_id
JOIN courses ON courses.id = course_id
WHERE canonical_course_id IN (SELECT id FROM canonical_courses)
