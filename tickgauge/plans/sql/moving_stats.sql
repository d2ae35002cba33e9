SELECT * EXCLUDE (size) FROM {{archive_windows}}
