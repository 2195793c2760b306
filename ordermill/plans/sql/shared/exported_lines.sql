-- uses: record_texts
-- The lines of all stored runs and of all waiting deliveries.
SELECT {kind: 'source', source_id: run_id, line_no: ds_id} AS line_key, text FROM record_texts
UNION ALL SELECT {kind: 'delivery', source_id: export_id, line_no: line_no}, line FROM outbox_lines
