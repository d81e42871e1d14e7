WITH RECURSIVE links AS (
    SELECT unnest([pid_a, pid_b]) AS pid, unnest([pid_b, pid_a]) AS neighbour
    FROM ${products_carted_together}
    WHERE 10 * pair_baskets >= baskets_a + baskets_b - pair_baskets
),
reachable (pid, origin) AS (
    SELECT DISTINCT pid, pid FROM ${basket_members}
    UNION
    SELECT neighbour, origin FROM reachable JOIN links USING (pid) WHERE origin < neighbour
)
SELECT pid, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY pid
