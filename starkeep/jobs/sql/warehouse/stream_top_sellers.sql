-- Online lines per product of the last extract over the whole feed.
WITH feed AS (
  SELECT d.sales_order_detail_id, h.customer_id, d.product_id, h.order_date, d.order_qty AS quantity,
         CAST(d.line_total AS DECIMAL(20,6)) AS line_total
  FROM (SELECT * FROM order_detail
        QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY modified_date) = 1) d
  JOIN (SELECT * FROM order_header
        QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1) h
    USING (sales_order_id)
  WHERE h.online_order_flag
    AND d.product_id IN (SELECT product_id FROM product_extract WHERE extract_no = 3))
SELECT product_id, count(*) AS lines FROM feed GROUP BY 1
