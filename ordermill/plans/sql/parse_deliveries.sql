-- uses: delivered_orders
SELECT export_id, line_no, tag_list, well_formed, seq, running_total, stated_length, voat, panr, prnr,
       f['11.zunameZUNAME'] AS surname, amount
FROM delivered_orders
