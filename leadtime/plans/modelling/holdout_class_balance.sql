WITH counts AS (
    SELECT if(year < 2019, 'train', 'test') AS split, dep_del15::INT AS label, count(*) AS row_count
    FROM $kept_flights
    WHERE dep_del15 IN (0, 1) AND year <= 2019
    GROUP BY 1, 2
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY split) AS label_share,
       sum(row_count) OVER (PARTITION BY split) / sum(row_count) OVER () AS split_share
FROM counts
