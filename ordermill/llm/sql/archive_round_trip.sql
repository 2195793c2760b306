-- What each page's record must be: its payload's size and digest, and the page whose payload it revisits.
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < highest, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', highest, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS highest FROM pages)
