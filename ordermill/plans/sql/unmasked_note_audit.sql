-- uses: delivered_orders, stored_records
SELECT export_id, line_no, d.f['91.panr'] AS named_panr, d.f['91.prnr'] AS named_prnr
FROM delivered_orders d SEMI JOIN stored_records r ON r.panr = d.f['91.panr'] AND r.prnr = d.f['91.prnr']
WHERE length(named_prnr) = 14
