WITH spellings AS (
    SELECT field, spelling, count(*) AS cnt
    FROM (
        SELECT unnest(['user_city', 'product_cat', 'action_type']) AS field,
            unnest([user_city, product_cat, action_type]) AS spelling
        FROM interactions)
    WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT *, first_value(spelling) OVER (
    PARTITION BY field, lower(nfc_normalize(trim(spelling, ' '))) ORDER BY cnt DESC, spelling
) AS usual
FROM spellings QUALIFY spelling <> usual
