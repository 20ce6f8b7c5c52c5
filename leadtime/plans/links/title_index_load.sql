SELECT split_part(line, chr(9), 2)::BIGINT AS page_id, min(split_part(line, chr(9), 1)) AS title
FROM title_lines
WHERE regexp_full_match(split_part(line, chr(9), 2), '[0-9]{1,18}')
GROUP BY 1
