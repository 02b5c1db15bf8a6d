SELECT p.product_id, p.product_name_lenght AS product_name_length,
  p.product_description_lenght AS product_description_length, p.product_photos_qty,
  p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
  t.product_category_name_english AS category
FROM products p JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name
