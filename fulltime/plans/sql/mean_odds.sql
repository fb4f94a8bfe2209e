SELECT * FROM mean_recent
