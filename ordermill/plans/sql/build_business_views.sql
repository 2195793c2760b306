-- uses: last_segments
WITH RECURSIVE views(view_name, tags) AS (
    VALUES ('v_voat_21', ['11', '13', '14', '15', '61', '65', '71', '72', '74']),
           ('v_names', ['11', '36B', '36E']),
           ('v_status', ['ST01', 'SO01', '61'])
), joined AS (
    SELECT view_name, tags, run_id, ds_id, '' AS seg_nos, raw AS row_text FROM views, last_segments WHERE tag = 'FT'
    UNION ALL
    SELECT view_name, tags[2:], j.run_id, j.ds_id, seg_nos || ',' || coalesce(seg_no::VARCHAR, '-'),
           row_text || '|' || coalesce(raw, '')
    FROM joined j LEFT JOIN segments s ON s.run_id = j.run_id AND s.ds_id = j.ds_id AND s.tag = tags[1]
    WHERE len(tags) > 0
)
SELECT view_name, run_id, ds_id, substr(seg_nos, 2) AS seg_nos, row_text FROM joined WHERE len(tags) = 0
