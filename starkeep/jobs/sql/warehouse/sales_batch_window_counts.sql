-- Online lines per load window: candidates as seen at load time versus in the final feed.
WITH prev AS (SELECT k, t, lag(t) OVER (ORDER BY k) AS mark FROM sched),
hdr_k AS (
  SELECT s.k, h.sales_order_id, h.customer_id, h.order_date, h.online_order_flag
  FROM prev s JOIN order_header h ON h.modified_date <= s.t
  QUALIFY row_number() OVER (PARTITION BY s.k, h.sales_order_id ORDER BY h.revision_number DESC) = 1),
dtl_k AS (
  SELECT s.k, d.sales_order_detail_id, any_value(d.sales_order_id) AS sales_order_id,
         any_value(d.product_id) AS product_id
  FROM prev s JOIN order_detail d ON d.modified_date <= s.t GROUP BY 1, 2),
at_load AS (
  SELECT d.k, count(*) AS n
  FROM dtl_k d JOIN hdr_k h ON h.k = d.k AND h.sales_order_id = d.sales_order_id JOIN prev s ON s.k = d.k
  WHERE h.online_order_flag AND (s.mark IS NULL OR h.order_date > s.mark) AND h.order_date <= s.t
    AND EXISTS (SELECT 1 FROM customer_extract c WHERE c.extract_no = d.k AND c.customer_id = h.customer_id)
    AND EXISTS (SELECT 1 FROM product_extract p WHERE p.extract_no = d.k AND p.product_id = d.product_id)
  GROUP BY 1),
hdr AS (
  SELECT * FROM order_header
  QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1),
dtl AS (
  SELECT sales_order_detail_id, any_value(sales_order_id) AS sales_order_id, any_value(product_id) AS product_id
  FROM order_detail GROUP BY 1),
final_lines AS (
  SELECT d.product_id, h.customer_id, (SELECT min(s.k) FROM sched s WHERE h.order_date <= s.t) AS k
  FROM dtl d JOIN hdr h USING (sales_order_id) WHERE h.online_order_flag),
in_final AS (
  SELECT l.k, count(*) AS n FROM final_lines l
  WHERE l.k IS NOT NULL
    AND EXISTS (SELECT 1 FROM customer_extract c WHERE c.extract_no = l.k AND c.customer_id = l.customer_id)
    AND EXISTS (SELECT 1 FROM product_extract p WHERE p.extract_no = l.k AND p.product_id = l.product_id)
  GROUP BY 1)
SELECT CAST(s.k AS INTEGER) AS load_no, CAST(coalesce(a.n, 0) AS BIGINT) AS seen_at_load,
       CAST(coalesce(f.n, 0) AS BIGINT) AS seen_in_final
FROM prev s LEFT JOIN at_load a ON a.k = s.k LEFT JOIN in_final f ON f.k = s.k
