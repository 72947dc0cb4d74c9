-- The courses that each user paid for, per identity.
-- uses: purchase_lines
SELECT DISTINCT global_user_id, base_user_id, buy FROM purchase_lines
