SELECT supplier,
       external_id,
       row_number() OVER (ORDER BY supplier, external_id) AS row_no,
       payload ->> 'sku' AS sku,
       payload ->> 'manufacturer_sku' AS manufacturer_sku,
       payload ->> 'name' AS name,
       payload ->> 'brand' AS brand,
       CAST(payload ->> 'price' AS DECIMAL(38, 9)) AS price,
       payload ->> 'currency' AS currency,
       CAST(payload ->> 'stock' AS DECIMAL(38, 9)) AS stock,
       payload ->> 'unit' AS unit,
       payload ->> 'url' AS url,
       payload ->> 'source_updated_at' AS source_updated_at,
       payload ->> 'price' AS price_text,
       payload ->> 'stock' AS stock_text,
       missing
FROM stored_products
