SELECT *
FROM crosswalk
WHERE export_id > (SELECT min(export_id) FROM crosswalk)
QUALIFY row_number() OVER (PARTITION BY export_id, seq ORDER BY entry_id) = 1
