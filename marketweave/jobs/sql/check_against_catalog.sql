SELECT i.product_id, count(*) AS cnt, count(l.product_id) > 0 AS listed,
    count(*) FILTER (i.seller_id <> l.seller_id) AS other_seller,
    count(*) FILTER (i.product_cat <> l.product_cat) AS other_category,
    count(*) FILTER (i.price <> l.price) AS other_price,
    count(*) FILTER (b.product_cat IS NULL) AS unknown_category,
    count(*) FILTER (i.price NOT BETWEEN min_price AND max_price AND NOT isnan(i.price))
        AS outside_band
FROM interactions i
LEFT JOIN listings l ON l.product_id = i.product_id
LEFT JOIN price_bands b ON b.product_cat = i.product_cat
WHERE i.product_id IS NOT NULL GROUP BY ALL
