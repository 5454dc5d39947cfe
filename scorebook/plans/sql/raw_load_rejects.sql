SELECT file_name, file_row, reason, modified_ts FROM (${checked_documents}) WHERE reason IS NOT NULL
