SELECT id, title, release_date, budget, status, vote_count FROM films WHERE budget > 0 AND revenue = 0
