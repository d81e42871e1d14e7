WITH pages AS (
    SELECT category, type, count(DISTINCT sub_cat) AS candidates, any_value(sub_cat) AS candidate
    FROM visit_archive
    GROUP BY category, type
)
SELECT category, date_time, type, pid, state, coalesce(visits.sub_cat, if(candidates = 1, candidate, NULL)) AS sub_cat,
       ip_address,
       CASE WHEN visits.sub_cat IS NOT NULL THEN 'present' WHEN candidates = 1 THEN 'filled'
            WHEN candidates > 1 THEN 'ambiguous' ELSE 'unknown' END AS outcome
FROM ${archived_visits} AS visits LEFT JOIN pages USING (category, type)
