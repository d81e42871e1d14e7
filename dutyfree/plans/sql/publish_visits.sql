SELECT date_time, state, ip_address, category, sub_cat, type, pid,
       json_object('category', category, 'date_time', date_time, 'type', type, 'pid', pid, 'state', state,
                   'sub_cat', sub_cat, 'ip_address', ip_address)::VARCHAR AS value
FROM (SELECT * REPLACE (strftime(date_time, '%Y-%m-%d %H:%M:%S') AS date_time) FROM ${parse_visit_uri})
