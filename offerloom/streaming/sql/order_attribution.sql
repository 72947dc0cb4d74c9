-- Each paid order with its user's last search in the week before.
-- uses: paid_orders, valid_searches
SELECT order_id, o.base_user_id, s.id AS search_id, canonical_course_id AS searched
FROM paid_orders o
LEFT JOIN valid_searches s
       ON s.base_user_id = o.base_user_id
      AND epoch_us(o.created_at) - epoch_us(s.created_at) BETWEEN 0 AND 168 * 3600000000
WHERE o.base_user_id IS NOT NULL AND o.created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY s.created_at DESC, s.id DESC) = 1
