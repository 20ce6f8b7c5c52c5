-- The well-formed lines of the link file.
SELECT regexp_extract(line, '^[0-9]+')::BIGINT AS src, regexp_extract_all(line, '[0-9]+'': [0-9]+') AS entries
FROM link_lines
WHERE regexp_full_match(
    line, '[0-9]{1,18}\t\{(''[0-9]{1,18}'': [1-9][0-9]{0,8}(, ''[0-9]{1,18}'': [1-9][0-9]{0,8})*)?\}')
