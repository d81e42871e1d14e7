SELECT count(*) AS row_count FROM visit_archive
