SELECT session_id, client_id, prediction, probability_of_1 FROM $new_scores
