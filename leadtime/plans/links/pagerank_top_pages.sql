SELECT (row_number() OVER (ORDER BY round(page_rank, 12) DESC, page_id))::INT AS position, page_id, title, page_rank
FROM $pagerank LEFT JOIN $title_index_load USING (page_id)
QUALIFY position <= 20
