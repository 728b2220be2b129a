SELECT src, dst, relationship, price,
    CASE relationship
        WHEN 'AIME' THEN 'aime'
        WHEN 'VOUT' THEN 'vouloir acheter'
        WHEN 'ACHAT' THEN 'achat (' || CASE
            WHEN price IS NULL THEN 'null'
            WHEN price = 0 THEN '0'
            WHEN isnan(price) THEN 'NaN'
            ELSE replace(regexp_replace(price::VARCHAR, '\.0$', ''), 'inf', 'Infinity')
        END || ' €)'
        WHEN 'PROPOSE' THEN 'propose'
        ELSE ''
    END AS label
FROM edge_mentions
QUALIFY row_number() OVER (PARTITION BY src, dst, relationship
    ORDER BY event_time DESC NULLS LAST, price DESC NULLS LAST) = 1
