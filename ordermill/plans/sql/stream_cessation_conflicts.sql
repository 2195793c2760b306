-- uses: landed_lines as source_lines, line_records as stored_records, notes
SELECT n.run_id AS note_run_id, n.ds_id AS note_ds_id, p.run_id, p.ds_id, p.panr, p.prnr, p.amount,
       p.sent_at > n.sent_at AS after_note
FROM notes n JOIN stored_records p ON p.panr = n.named_panr AND p.prnr = n.named_prnr
WHERE p.f['61.zlbt'] IS NOT NULL AND [p.run_id, p.ds_id] <> [n.run_id, n.ds_id]
    AND abs(epoch_us(p.sent_at) - epoch_us(n.sent_at)) <= 7 * 86400 * 1000000::BIGINT
