"""Lake pipeline jobs: CSV files to Bronze, Bronze to Silver, Silver to Gold."""
