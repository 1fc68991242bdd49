"""Structured Streaming jobs: incremental revenue totals, geocoded pings and
cleaned feedback.  Each keeps its progress (and state) in a checkpoint, so a
stopped stream resumes without loss or double counting."""
