SELECT is_late, count(*) AS order_count, count(*) / (SELECT count(*) FROM order_features) AS share
FROM order_features
GROUP BY is_late
