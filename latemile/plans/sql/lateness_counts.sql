SELECT
    CASE is_late WHEN true THEN 'Late' WHEN false THEN 'On Time' ELSE 'Not Delivered' END AS delivery_status,
    count(*) AS order_count,
    count(*) / sum(count(*)) OVER () AS share_of_all,
    nullif(count(is_late), 0) / sum(count(is_late)) OVER () AS share_of_delivered,
    (row_number() OVER (ORDER BY count(*) DESC, delivery_status))::INTEGER AS count_rank
FROM order_lateness
GROUP BY delivery_status
