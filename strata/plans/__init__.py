"""Layer models, reports, checks and end-to-end jobs built from the operators."""
