SELECT h.id, h.passout_year, h.upload_type, h.file_name, h.records_added, h.records_skipped, h.errors,
  h.uploaded_by, h.uploaded_at, u.username, u.full_name AS uploaded_by_name
FROM upload_history h LEFT JOIN app_users u ON u.id = h.uploaded_by
ORDER BY h.uploaded_at DESC NULLS LAST, h.id DESC
