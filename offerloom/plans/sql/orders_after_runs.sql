-- Each served row with each line of its user's paid orders in the following 30 days.
-- uses: paid_orders
SELECT p.*, o.order_id, offer_id = id_offer AS bought
FROM past_recommendations p
LEFT JOIN paid_orders o
       ON o.base_user_id = p.base_user_id
      AND epoch_us(o.created_at) - epoch_us(last_update_recommendation) BETWEEN 0 AND 720 * 3600000000 - 1
LEFT JOIN line_items l ON l.order_id = o.order_id
