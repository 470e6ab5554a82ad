-- Each distinct change row once.
SELECT DISTINCT * FROM order_changes
