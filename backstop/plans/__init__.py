"""End-to-end jobs: the exposure report, its SQL front end and its sinks."""
