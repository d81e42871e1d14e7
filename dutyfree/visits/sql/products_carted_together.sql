WITH members AS (SELECT *, count(*) OVER (PARTITION BY pid) AS baskets FROM ${basket_members})
SELECT a.pid AS pid_a, b.pid AS pid_b, count(*) AS pair_baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT (ip_address, basket_hour)) FROM members) / (a.baskets * b.baskets) AS lift
FROM members AS a
JOIN members AS b ON a.ip_address = b.ip_address AND a.basket_hour = b.basket_hour AND a.pid < b.pid
GROUP BY a.pid, b.pid, a.baskets, b.baskets
HAVING count(*) >= 2
