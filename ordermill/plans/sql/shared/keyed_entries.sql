SELECT *, translate(panr_old || prnr_old, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS case_key
FROM crosswalk
