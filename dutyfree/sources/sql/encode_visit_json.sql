SELECT json_object('category', category, 'date_time', strftime(date_time, '%Y-%m-%d %H:%M:%S'), 'type', type,
                   'pid', pid, 'state', state, 'sub_cat', sub_cat, 'ip_address', ip_address)::VARCHAR AS value
FROM ${archived_visits}
