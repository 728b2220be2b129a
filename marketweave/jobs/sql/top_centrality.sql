SELECT
    row_number() OVER (ORDER BY degree DESC, id NULLS LAST, label NULLS LAST, type)::INTEGER AS rank,
    id,
    CASE type WHEN 'User' THEN 'Acheteur' WHEN 'Seller' THEN 'Vendeur' ELSE 'Produit'
    END AS type_label,
    label, degree
FROM all_vertices QUALIFY rank <= 5
