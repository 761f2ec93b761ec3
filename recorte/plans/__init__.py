"""End-to-end jobs: extraction, dry-run planning and output validation."""
