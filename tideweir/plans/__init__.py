"""End-to-end jobs built on operators and storage: loading a source, running models and exporting results."""
