"""Data-quality audits of the raw inputs."""
