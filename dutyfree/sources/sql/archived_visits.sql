-- The archive with its times in UTC and their dates.
SELECT * REPLACE (make_timestamp(epoch_us(date_time)) AS date_time),
       make_timestamp(epoch_us(date_time))::DATE AS event_date
FROM visit_archive
