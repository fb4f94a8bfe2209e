SELECT * FROM latest_recent
