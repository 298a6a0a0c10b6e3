-- uses: orders, reviews
, fo_flags AS (
  SELECT order_id IS NOT NULL AS valid_order_id, order_timestamp IS NOT NULL AS valid_order_timestamp,
    customer_id IS NOT NULL AS valid_customer_id, restaurant_id IS NOT NULL AS valid_restaurant_id,
    coalesce(item_count > 0, false) AS valid_item_count, coalesce(total_amount > 0, false) AS valid_total_amount,
    coalesce(order_status IN ('completed', 'pending', 'ready', 'delivered', 'preparing', 'confirm', 'confirmed'), false) AS valid_order_status,
    coalesce(payment_method IN ('cash', 'card', 'wallet'), false) AS valid_payment_method
  FROM fo_cand
),
fi_flags AS (
  SELECT order_id IS NOT NULL AS valid_order_id, item_id IS NOT NULL AS valid_item_id,
    restaurant_id IS NOT NULL AS valid_restaurant_id, order_timestamp IS NOT NULL AS valid_order_timestamp,
    coalesce(quantity > 0, false) AS valid_quantity, coalesce(unit_price > 0, false) AS valid_unit_price,
    coalesce(subtotal > 0, false) AS valid_subtotal
  FROM fi_cand
),
fr_flags AS (
  SELECT coalesce(sentiment IN ('positive', 'neutral', 'negative'), false) AS valid_sentiment, coalesce(rating > 0, false) AS valid_rating
  FROM rev_cand
),
fo_all AS (SELECT *, valid_order_id AND valid_order_timestamp AND valid_customer_id AND valid_restaurant_id AND valid_item_count AND valid_total_amount AND valid_order_status AND valid_payment_method AS _all FROM fo_flags),
fi_all AS (SELECT *, valid_order_id AND valid_item_id AND valid_restaurant_id AND valid_order_timestamp AND valid_quantity AND valid_unit_price AND valid_subtotal AS _all FROM fi_flags),
fr_all AS (SELECT *, valid_sentiment AND valid_rating AS _all FROM fr_flags)
SELECT 'fact_orders' AS dataset, rule, count(*) AS rows, count(*) FILTER (WHERE ok) AS passed, count(*) FILTER (WHERE NOT ok) AS failed
FROM (UNPIVOT fo_all ON COLUMNS(*) INTO NAME rule VALUE ok) GROUP BY rule
UNION ALL
SELECT 'fact_order_items', rule, count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok)
FROM (UNPIVOT fi_all ON COLUMNS(*) INTO NAME rule VALUE ok) GROUP BY rule
UNION ALL
SELECT 'fact_reviews', rule, count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok)
FROM (UNPIVOT fr_all ON COLUMNS(*) INTO NAME rule VALUE ok) GROUP BY rule
