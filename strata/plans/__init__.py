"""The warehouse jobs: layers, quality checks, analyses, reports and the pipeline."""
