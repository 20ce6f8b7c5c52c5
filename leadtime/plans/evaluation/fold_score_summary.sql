SELECT * EXCLUDE (squared_error) FROM $candidate_scores
