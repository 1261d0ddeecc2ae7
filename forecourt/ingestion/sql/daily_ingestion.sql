SELECT * EXCLUDE (rows_loaded_again) FROM ${load_summaries}
