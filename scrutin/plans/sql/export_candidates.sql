SELECT candidate_id, candidate_name, party, political_block FROM candidates
