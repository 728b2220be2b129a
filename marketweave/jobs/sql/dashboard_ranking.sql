SELECT poll_id, board_id,
    row_number() OVER (PARTITION BY poll_id ORDER BY coalesce(v.degree, 0) DESC, entry_no)::INTEGER
        AS rank,
    id,
    CASE type WHEN 'User' THEN 'Acheteur' WHEN 'Seller' THEN 'Vendeur' ELSE 'Produit'
    END AS type_label,
    coalesce(v.degree, 0) AS degree
FROM polled_vertices v QUALIFY rank <= 5
