"""End-to-end pipelines, from reading the inputs to publishing the reports."""
