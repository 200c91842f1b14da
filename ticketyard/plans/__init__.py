"""Whole jobs and reports: each public function takes a session and a data folder and returns a DataFrame."""
