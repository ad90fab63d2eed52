-- Pairs of products in the same order, with the number of orders and the lift over chance.
WITH bought AS (
  SELECT DISTINCT d.sales_order_id, v.product_id FROM cycle_view v JOIN order_detail d USING (sales_order_detail_id)),
having_product AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT sales_order_id) FROM bought)
         / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id
JOIN having_product x ON x.product_id = a.product_id JOIN having_product y ON y.product_id = b.product_id
GROUP BY 1, 2
