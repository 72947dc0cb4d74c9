-- Every purchase with every course that its user searched.
-- uses: purchases, search_history
SELECT global_user_id, base_user_id, searched, buy FROM purchases JOIN search_history USING (base_user_id)
