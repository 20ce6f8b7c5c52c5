SELECT fold_number // 2 AS block_no, count(*) FILTER (dep_del15 = 0) AS tn, count(*) FILTER (dep_del15 = 1) AS fn,
       tn / (tn + fn) AS accuracy, 0::DOUBLE AS f_beta_score
FROM $folded_flights
WHERE fold_number % 2 = 1
GROUP BY 1
