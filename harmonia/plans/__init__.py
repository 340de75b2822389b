"""End-to-end jobs: the curation and harmonisation stages and the reports built on them."""
