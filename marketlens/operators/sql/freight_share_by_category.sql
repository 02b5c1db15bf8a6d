SELECT t.product_category_name_english AS category, CAST(count(*) AS BIGINT) AS items,
  coalesce(sum(i.price), 0.0) AS price, coalesce(sum(i.freight_value), 0.0) AS freight_value,
  avg(i.freight_value) AS mean_freight,
  CASE WHEN coalesce(sum(i.price), 0.0) <> 0 THEN coalesce(sum(i.freight_value), 0.0) / coalesce(sum(i.price), 0.0) END AS freight_share
FROM order_items i JOIN products p ON p.product_id = i.product_id
JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name
GROUP BY 1
