-- Orders that are paid and reliable.
SELECT id AS order_id, base_user_id, created_at FROM course_orders WHERE checkout_step = 'paid' AND NOT dirty
