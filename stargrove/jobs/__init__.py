"""End-to-end jobs that read input paths and write to output directories."""
