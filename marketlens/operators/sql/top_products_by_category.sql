WITH s AS (
  SELECT t.product_category_name_english AS category, p.product_id, coalesce(sum(i.price), 0.0) AS sales
  FROM products p JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name
  JOIN order_items i ON i.product_id = p.product_id
  GROUP BY 1, 2
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, sales FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY sales DESC, product_id ASC) AS rank FROM s
) WHERE rank <= 10
