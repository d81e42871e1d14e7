SELECT message_id, category, date_time, type, pid, state, sub_cat, ip_address FROM ${parsed_messages}
