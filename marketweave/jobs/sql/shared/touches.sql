-- The distinct pairs of a user and a product.
SELECT DISTINCT user_id, product_id FROM interactions
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
